"""Invariant checks of the Core report against its inputs.

Each side is one global aggregate (a single row); the checks are unpivoted
to (check, side, value) rows and paired by a grouped aggregate, so no join
of the two sides is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CORE, RunParams
from ..frames import conform
from ..operators import events as ev
from ..operators.loan_base import loan_base_rows
from ..sources import Tables
from . import cohort


def _sum0(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,6)")


def _long_form(df: DataFrame, side: str) -> DataFrame:
    cols = df.columns
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as (check_name, value)").withColumn("side", F.lit(side))


def report_reconciliation(tables: Tables, params: RunParams) -> DataFrame:
    """One row per check with its expected and its reported figure.

    Cohorts and funnel, a few rows per month, are checkpointed, so that every
    check reads the same ones and the archive is read once.
    """
    cohorts = cohort.core_cohorts(tables, params).checkpoint()
    funnel = cohort.lead_funnel(tables, params).checkpoint()
    report = cohort.attach_funnel(cohorts, funnel)
    actual = report.agg(
        _sum0("total_apps").alias("apps"),
        _sum0("total_loans").alias("loans"),
        _sum0(F.coalesce("total_current_principal", F.lit(0)) + F.coalesce("total_30dpd_principal", F.lit(0))
              + F.coalesce("total_60dpd_principal", F.lit(0))).alias("balances"),
        _sum0("total_letters").alias("letters"),
        F.count(F.lit(1)).cast("decimal(38,6)").alias("funnel_rows"),
        _sum0("valid_looks").alias("funnel_looks"),
    )
    base = loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, CORE, params)
    from_base = base.agg(_sum0("applied").alias("apps"), _sum0("loan_funded").alias("loans"))
    from_report = cohorts.agg(
        _sum0("total_principal").alias("balances"), F.count(F.lit(1)).cast("decimal(38,6)").alias("funnel_rows")
    )
    mail = ev.mail_events(tables.mailings, tables.business_calendar, params, CORE).where(
        F.col("product") == CORE.product
    ).agg(_sum0("total_letters").alias("letters"))
    landed = (
        cohorts.where(
            (F.col("cust_type") == "New") & (F.col("loan_type") == "base loan") & (F.col("source") == "Lead")
            & (F.col("trans_month") == 1) & (F.col("state_adj") == "Non-CSO")
            & (F.col("funding_month") == F.col("app_month"))
        ).select(F.col("app_month").alias("lead_created_month")).distinct()
    )
    looks = funnel.join(landed, "lead_created_month", "left_semi").agg(_sum0("valid_looks").alias("funnel_looks"))
    sides = _long_form(actual, "actual")
    for part in (from_base, from_report, mail, looks):
        sides = sides.unionByName(_long_form(part, "expected"))
    out = sides.groupBy("check_name").agg(
        F.sum(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.sum(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))
    return conform(out, "check_name string, expected decimal(38,6), actual decimal(38,6), ok boolean")
