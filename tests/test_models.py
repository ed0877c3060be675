"""Learned and projected outcomes checked on held-out loans."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from loanlens import jobs
from rows import table


def test_fpd_model_ranks_defaults_on_later_loans(spark):
    scored = jobs.fpd_risk_model(spark, os.path.join(data_root(), "sf0.1")).cache()
    assert scored.count() >= 2000
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.62


def test_fpd_model_scores_repeated_rows_identically(spark, odd_dir):
    scored = jobs.fpd_risk_model(spark, odd_dir)
    per_app = scored.groupBy("application_number").agg(F.countDistinct("score").alias("n"))
    assert per_app.where(F.col("n") > 1).count() == 0


ORIGIN = dt.date(2019, 2, 28)


def test_backtest_stays_close_to_what_followed(spark):
    rows = jobs.payoff_timing_backtest(spark, os.path.join(data_root(), "sf0.1")).orderBy("month").collect()
    assert len(rows) == 12 and rows[0].loans >= 2000
    for before, now in zip([None, *rows], rows):
        assert abs(now.forecast_paid_off - now.paid_off) <= 0.04 * now.loans, now
        assert abs(now.forecast_charged_off - now.charged_off) <= 0.04 * now.loans, now
        assert now.forecast_paid_off + now.forecast_charged_off <= now.loans + 1e-6
        assert before is None or now.forecast_paid_off >= before.forecast_paid_off


def test_calibrated_chances_come_true(spark):
    rows = jobs.payoff_timing_calibration(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert all(abs(r.came_true / r.loans - r.forecast) <= 0.1 for r in rows if r.loans >= 500)
    segments = {(r.month, r.product, r.age_group, r.outcome) for r in rows}
    assert len(rows) == 10 * len(segments) and {r.age_group for r in rows} == {"over 36 months", "up to 36 months"}
    assert sum(r.loans for r in rows) == sum(r.segment_loans for r in rows) / 10
