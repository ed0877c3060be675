"""Line-of-credit draws read as of one instant from their bitemporal versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunParams
from ..frames import conform
from ..functions.dates import elapsed_months_sql, month_end_sql
from ..functions.versions import current_at

FUNDED_DRAW_STATUS = 2
OPENING_DRAW_TYPE = "origination"


def current_draws(draws: DataFrame, params: RunParams) -> DataFrame:
    return conform(
        draws.where(current_at(params.as_of)),
        "draw_id bigint, loan_pro_loan_id bigint, draw_status_id int, draw_effective_date date, "
        "draw_amount decimal(18,2), product string, transaction_type string",
    )


def later_draws(draws: DataFrame, params: RunParams) -> DataFrame:
    """Current, funded, dated draws other than the opening draw of a line."""
    return draws.where(
        current_at(params.as_of)
        & F.col("transaction_type").isNotNull()
        & (F.col("transaction_type") != OPENING_DRAW_TYPE)
        & (F.col("draw_status_id") == FUNDED_DRAW_STATUS)
        & F.col("draw_effective_date").isNotNull()
    )


def draws_with_lines(draws: DataFrame, loc_base: DataFrame, params: RunParams) -> DataFrame:
    """Later draws left-joined to the line's loan base row on the loan number.

    Unknown loans keep NULL cohort columns; several base rows multiply.
    """
    lines = loc_base.where(F.col("loan_num").isNotNull()).select(
        F.col("loan_num").alias("_line_num"), "application_date", "funding_date",
        "cust_type", "state_adj", "source",
    )
    d = later_draws(draws, params).select("loan_pro_loan_id", "draw_effective_date", "draw_amount")
    return d.join(lines, d["loan_pro_loan_id"] == lines["_line_num"], "left").drop("_line_num")


def draw_event_keys() -> dict[str, str]:
    """Cohort keys of a later draw as SQL expressions."""
    return {
        "app_month": month_end_sql("application_date"),
        "funding_month": month_end_sql("funding_date"),
        "draw_month": month_end_sql("draw_effective_date"),
        "cust_type": "cust_type",
        "product": "'LOC'",
        "loan_type": "'draw'",
        "state_adj": "state_adj",
        "source": "source",
        "trans_month": f"{elapsed_months_sql(month_end_sql('funding_date'), month_end_sql('draw_effective_date'))} + 1",
    }


def draw_events(draws: DataFrame, loc_base: DataFrame, params: RunParams) -> DataFrame:
    keys = draw_event_keys()
    rows = draws_with_lines(draws, loc_base, params).selectExpr(
        *[f"{c} AS {k}" for k, c in keys.items()], "loan_pro_loan_id AS loan_num", "draw_amount",
    )
    out = rows.groupBy(
        "app_month", "funding_month", "draw_month", "loan_num", "cust_type", "product",
        "loan_type", "state_adj", "source", "trans_month",
    ).agg(F.sum("draw_amount").alias("subsequent_draws"))
    return conform(
        out,
        "app_month date, funding_month date, draw_month date, loan_num bigint, cust_type string, "
        "product string, loan_type string, state_adj string, source string, "
        "subsequent_draws decimal(38,2), trans_month int",
    )
