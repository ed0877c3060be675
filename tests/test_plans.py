"""Physical plans stay JVM-side, avoid pair products and push filters to the scans."""

import re

import pytest

from loanlens import jobs
from loanlens.operators.retention import borrower_loan_chains
from loanlens.sources.load import source_summary
from loanlens.sources.schemas import SCHEMAS
from loanlens.sources.tables import read_table
from rows import table

REPORTS = [jobs.report_core, jobs.report_line_of_credit, jobs.report_plus, jobs.report_snapshot,
           jobs.report_retention, jobs.report_as_of_history, jobs.cohort_rollup_all_products,
           jobs.bitemporal_overlaps, jobs.vintage_curves, jobs.delinquency_roll_rates]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_blocks(df, table: str) -> list[str]:
    """The formatted-explain blocks of the Parquet scans of ``table``."""
    jvm = df.sparkSession._jvm
    text = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_udfs_or_pair_products(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("job", [jobs.report_core, jobs.report_plus, jobs.receivables_by_loan],
                         ids=["report_core", "report_plus", "receivables_by_loan"])
def test_snapshot_date_range_reaches_the_scan(spark, small_dir, job):
    scans = scan_blocks(job(spark, small_dir), "loan_snapshots")
    assert scans
    assert all("GreaterThanOrEqual(date,2014-12-31)" in s and "LessThanOrEqual(date,2020-02-29)" in s
               for s in scans), scans


def test_application_scan_reads_only_needed_columns(spark, small_dir):
    scans = scan_blocks(jobs.report_retention(spark, small_dir), "applications")
    assert scans
    for s in scans:
        schema = [line for line in s.splitlines() if line.startswith("ReadSchema")][0]
        assert "loan_expected_npv_initial" not in schema and "latest_campaign" not in schema


@pytest.mark.parametrize("job", [jobs.report_reconciliation, jobs.vintage_curves, jobs.delinquency_roll_rates,
                                 jobs.snapshot_coverage, jobs.loan_tape, jobs.principal_runoff_forecast], ids=lambda job: job.__name__)
def test_archive_is_read_at_most_once(spark, small_dir, job):
    assert len(scan_blocks(job(spark, small_dir), "loan_snapshots")) <= 1


@pytest.mark.parametrize("job", [jobs.report_core, jobs.report_line_of_credit], ids=lambda job: job.__name__)
def test_loan_base_is_staged_once(spark, small_dir, job):
    """What is left of the application table's scans is the lead funnel's."""
    assert len(scan_blocks(job(spark, small_dir), "/applications")) == 1


def test_archive_rows_for_first_payments_are_bounded_by_their_dates(spark, small_dir):
    text = plan_text(jobs.first_payment_default_90(spark, small_dir))
    assert re.search(r"date#\d+ >= (Reused)?Subquery", text) and re.search(r"date#\d+ <= (Reused)?Subquery", text)


def test_overlaps_compare_ranges_without_the_rest_of_the_rows(spark, small_dir):
    text = plan_text(jobs.bitemporal_overlaps(spark, small_dir))
    assert "json" not in text.lower()
    assert not [line for line in text.splitlines() if "Generate explode" in line and "reject_reason" in line]


def test_repeated_source_rows_are_looked_for_after_dealing_out(spark, small_dir):
    text = plan_text(source_summary(spark, small_dir))
    assert text.count("REPARTITION_BY_COL") == len(SCHEMAS)


def test_tables_by_month_are_written_without_sorting(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_month (id bigint, month date) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_month SELECT id, date_add(DATE '2020-01-31', id::int) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE by_month")
    assert "InsertIntoHadoopFs" in plan and "Sort" not in plan


def test_loan_chains_hold_no_joins_of_earlier_rounds(spark):
    """However long the chains are, the last plan has the same joins."""
    def joins(links):
        rows = [{"lms": "LP", "loan_num": n, "retention_lms": "LP", "retention_loan_num": n + 1} for n in range(links)]
        return len(re.findall(r"\w+Join", plan_text(borrower_loan_chains(table(spark, "retention_links", rows)))))

    assert joins(2) == joins(3)
