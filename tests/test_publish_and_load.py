"""Publishing replaces only its own partition; loading checks schemas and quarantines."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.config import RunParams
from loanlens.plans import publish_sql
from loanlens.plans.publish import read_report
from loanlens.sources.load import SourceSchemaError, check_schema
from loanlens.sources.schemas import SCHEMAS
import oracle


def test_publish_is_rerunnable_and_keeps_other_dates(spark, small_dir):
    root = tempfile.mkdtemp(prefix="loanlens-publish-")
    older = RunParams(report_date=dt.date(2019, 12, 31))
    jobs.publish_monthly_reports(spark, small_dir, root=root, params=older,
                                 snapshot_params=RunParams(report_date=dt.date(2019, 11, 30)))
    first = oracle.spark_rows(jobs.publish_monthly_reports(spark, small_dir, root=root))
    again = oracle.spark_rows(jobs.publish_monthly_reports(spark, small_dir, root=root))
    assert sorted(first) == sorted(again)
    con = oracle.duckdb_connection(small_dir)
    assert sorted(first) == sorted(oracle.sql_rows(con, publish_sql.PUBLISH_MONTHLY_REPORTS_SQL))
    core = read_report(spark, root, "report_core")
    dates = {r[0] for r in core.select("report_date").distinct().collect()}
    assert dates == {dt.date(2019, 12, 31), dt.date(2020, 2, 29)}
    n_new = core.where(F.col("report_date") == "2020-02-29").count()
    assert n_new == dict((r[0], r[2]) for r in first)["report_core"]


def test_one_bad_file_among_several_fails(spark, small_dir):
    work = _copy_with(small_dir, "mailings", lambda t: t)
    whole = os.path.join(work, "mailings.parquet")
    rows = pq.read_table(whole)
    folder = tempfile.mkdtemp(prefix="loanlens-parts-")
    os.makedirs(os.path.join(folder, "mailings.parquet"))
    pq.write_table(rows, os.path.join(folder, "mailings.parquet", "part-0.parquet"))
    check_schema(spark, folder, "mailings")
    pq.write_table(rows.drop(["mailed"]), os.path.join(folder, "mailings.parquet", "part-1.parquet"))
    with pytest.raises(SourceSchemaError, match="mailings.*mailed"):
        check_schema(spark, folder, "mailings")


def test_load_sources_matches_expected_sql(spark, odd_dir):
    con = oracle.duckdb_connection(odd_dir)
    problem = oracle.diff(jobs.load_sources(spark, odd_dir), con, publish_sql.LOAD_SOURCES_SQL)
    assert problem is None, problem


def _copy_with(source_dir, table, transform):
    work = tempfile.mkdtemp(prefix="loanlens-badsrc-")
    for name in SCHEMAS:
        if name != table:
            shutil.copy(os.path.join(source_dir, f"{name}.parquet"), work)
    t = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    pq.write_table(transform(t), os.path.join(work, f"{table}.parquet"))
    return work


def test_missing_column_fails_with_table_name(spark, small_dir):
    work = _copy_with(small_dir, "mailings", lambda t: t.drop(["mailed"]))
    with pytest.raises(SourceSchemaError, match="mailings"):
        check_schema(spark, work, "mailings")


def test_mistyped_column_fails_with_table_name(spark, small_dir):
    import pyarrow as pa

    work = _copy_with(small_dir, "legacy_loans",
                      lambda t: t.set_column(1, "annualpercentrate", pa.array([str(x) for x in t.column(1)])))
    with pytest.raises(SourceSchemaError, match="legacy_loans"):
        check_schema(spark, work, "legacy_loans")


def test_sources_on_another_file_system(spark, odd_dir):
    """A mounted address that only Hadoop's file systems understand."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.lending.link./raw", f"file://{odd_dir}")
    con = oracle.duckdb_connection(odd_dir)
    assert oracle.diff(jobs.load_sources(spark, "viewfs://lending/raw"), con, publish_sql.LOAD_SOURCES_SQL) is None
