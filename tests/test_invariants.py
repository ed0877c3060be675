"""Invariants of the published reports that any correct run satisfies."""

from pyspark.sql import functions as F

from loanlens import jobs


def test_core_report_reconciles(spark, odd_dir):
    rows = jobs.report_reconciliation(spark, odd_dir).collect()
    assert {r.check_name for r in rows} == {"apps", "loans", "balances", "letters", "funnel_rows", "funnel_looks"}
    assert all(r.ok for r in rows), [r for r in rows if not r.ok]


def test_history_last_date_equals_core_report(spark, small_dir):
    hist = jobs.report_as_of_history(spark, small_dir).where(F.col("report_date") == "2020-02-29").drop("report_date")
    core = jobs.report_core(spark, small_dir).select(*hist.columns)
    assert sorted(map(tuple, hist.collect()), key=repr) == sorted(map(tuple, core.collect()), key=repr)


def test_all_products_rollup_contains_core(spark, small_dir):
    everything = jobs.cohort_rollup_all_products(spark, small_dir).where(F.col("product") == "Core")
    core = jobs.report_core(spark, small_dir).select(*everything.columns)
    assert sorted(map(tuple, everything.collect()), key=repr) == sorted(map(tuple, core.collect()), key=repr)


def test_returns_never_exceed_payoffs(spark, odd_dir):
    r = jobs.report_retention(spark, odd_dir).agg(F.sum("total_paid_off"), F.sum("total_retention")).first()
    assert r[1] <= r[0]


def test_vintage_curves_are_monotone(spark, small_dir):
    rows = jobs.vintage_curves(spark, small_dir).orderBy("funding_month", "k").collect()
    last = {}
    for r in rows:
        prev = last.get(r.funding_month)
        if prev is not None:
            assert r.cum_paid_off >= prev.cum_paid_off and r.cum_charge_off >= prev.cum_charge_off
        last[r.funding_month] = r


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = sorted(map(tuple, jobs.report_core(spark, small_dir).collect()), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.report_core(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
