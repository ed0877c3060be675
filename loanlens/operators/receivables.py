"""Month-end receivables from the daily status archive.

The archive is the largest input (loans x days, with a placeholder loan that
holds a large share of all rows).  It is cut to month-end days inside the
report window and to countable statuses at the scan, joined row by row to the
loan base row by row, with the placeholder loan's rows salted over many join
keys so the hot key never lands whole in one join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MONTH_END_START, SUB_STATUS_CHARGED_OFF, SUB_STATUS_RESCINDED, RunParams
from ..frames import conform
from ..functions.dates import elapsed_months_sql, month_end
from ..functions.numeric import cents_sql, from_units

# Status texts whose balances count as receivables.
RECEIVABLE_STATUSES = ("Active", "Closed")
MAX_RECEIVABLE_DPD = 60


def month_end_calendar(calendar: DataFrame, params: RunParams) -> DataFrame:
    """Calendar dates that end a month, from 2014-12-31 to the report date."""
    d = F.col("date")
    return conform(
        calendar.where(
            d.between(F.lit(MONTH_END_START), F.lit(params.report_date)) & (d == F.last_day(d))
        ),
        "date date",
    )


def aging_bucket_sql(dpd: str) -> str:
    """0 for current, 30-day steps up to 300, 330 beyond; NULL if negative or NULL."""
    return (f"CASE WHEN {dpd} = 0 THEN 0 WHEN {dpd} BETWEEN 1 AND 300 THEN (({dpd} + 29) DIV 30) * 30 "
            f"WHEN {dpd} > 300 THEN 330 END")


def aging_bucket(dpd: str) -> Column:
    return F.expr(f"CAST({aging_bucket_sql(dpd)} AS INT)")


def aging_buckets(snapshots: DataFrame) -> DataFrame:
    return conform(
        snapshots.select("loan_id", "date", "days_past_due", aging_bucket("days_past_due").alias("aging_bucket")),
        "loan_id bigint, date date, days_past_due int, aging_bucket int",
    )


def countable_snapshots(snapshots: DataFrame, calendar: DataFrame, params: RunParams) -> DataFrame:
    """Snapshot rows on report month ends that may hold receivables.

    The date range reaches the Parquet scan as a pushed filter; the month-end
    calendar has one row per month of a fixed range and is broadcast.
    """
    month_ends = F.broadcast(month_end_calendar(calendar, params))
    statuses = ", ".join(f"'{s}'" for s in RECEIVABLE_STATUSES)
    return snapshots.where(
        f"date BETWEEN DATE '{MONTH_END_START.isoformat()}' AND DATE '{params.report_date.isoformat()}' "
        f"AND date = last_day(date) AND loan_status_text IN ({statuses}) "
        f"AND loan_sub_status_id IS NOT NULL "
        f"AND loan_sub_status_id NOT IN ({SUB_STATUS_RESCINDED}, {SUB_STATUS_CHARGED_OFF}) "
        f"AND days_past_due <= {MAX_RECEIVABLE_DPD}"
    ).join(month_ends, "date", "left_semi")


# The archive's placeholder loan id; it holds a large share of all rows.
PLACEHOLDER_LOAN = 0
BALANCE_CENTS = ("current_cents", "t30dpd_cents", "t60dpd_cents", "principal_cents")


def balance_rows(snapshots: DataFrame, calendar: DataFrame, params: RunParams) -> DataFrame:
    """Countable month-end rows with their balance in cents per bucket column.

    A row adds its balance to the buckets it belongs to and 0 to the others;
    a NULL balance adds NULL, which sums skip.
    """
    b, bal = aging_bucket_sql("days_past_due"), cents_sql("principal_balance")
    return countable_snapshots(snapshots, calendar, params).selectExpr(
        "loan_id", "date",
        f"CASE WHEN {b} = 0 THEN {bal} ELSE 0 END AS current_cents",
        f"CASE WHEN {b} = 30 THEN {bal} ELSE 0 END AS t30dpd_cents",
        f"CASE WHEN {b} = 60 THEN {bal} ELSE 0 END AS t60dpd_cents",
        f"CASE WHEN {b} <= 60 THEN {bal} ELSE 0 END AS principal_cents",
    )


# The placeholder loan's rows are spread over this many join keys.
PLACEHOLDER_SALTS = 32


def receivable_pairs(base: DataFrame, snapshots: DataFrame, calendar: DataFrame, params: RunParams) -> DataFrame:
    """LP loan-base rows joined to their countable month-end snapshot rows.

    Archive rows join row by row in a single scan, so the only shuffle of
    archive-sized data is the join itself (none when adaptive execution finds
    the base small enough to broadcast).  The placeholder loan is salted: its
    rows carry one of ``PLACEHOLDER_SALTS`` salts taken from a hash of the row
    and a loan-base row with that number is repeated once per salt, so the hot
    key is spread over many join partitions instead of landing in one.
    """
    loans = base.where((F.col("lms") == "LP") & F.col("loan_num").isNotNull())
    salts = F.when(
        F.col("loan_num") == PLACEHOLDER_LOAN, F.sequence(F.lit(0), F.lit(PLACEHOLDER_SALTS - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_loans = loans.withColumn("_salt", F.explode(salts))
    rows = balance_rows(snapshots, calendar, params)
    row_salt = F.when(
        F.col("loan_id") == PLACEHOLDER_LOAN, F.pmod(F.xxhash64(*rows.columns), F.lit(PLACEHOLDER_SALTS))
    ).otherwise(F.lit(0))
    salted_rows = rows.withColumn("_row_salt", row_salt.cast("int"))
    pairs = salted_loans.join(
        salted_rows,
        (salted_loans["loan_num"] == salted_rows["loan_id"]) & (salted_loans["_salt"] == salted_rows["_row_salt"]),
    )
    return pairs.drop("loan_id", "_salt", "_row_salt")


RECEIVABLE_KEYS = (
    "date", "application_date", "funding_date", "lms", "loan_num", "cust_type", "product",
    "state_adj", "loan_type", "source",
)
BALANCES = ("current_principal", "t30dpd_principal", "t60dpd_principal", "principal")


def _balance_sums(names) -> list[Column]:
    return [from_units(F.sum(c), 2).alias(n) for c, n in zip(BALANCE_CENTS, names)]


def receivables_by_loan(base: DataFrame, snapshots: DataFrame, calendar: DataFrame, params: RunParams) -> DataFrame:
    pairs = receivable_pairs(base, snapshots, calendar, params)
    out = pairs.groupBy(*RECEIVABLE_KEYS).agg(*_balance_sums(BALANCES))
    return conform(
        out,
        "date date, application_date date, funding_date date, lms string, loan_num bigint, "
        "cust_type string, product string, state_adj string, loan_type string, source string, "
        "current_principal decimal(38,2), t30dpd_principal decimal(38,2), "
        "t60dpd_principal decimal(38,2), principal decimal(38,2)",
    )


RECEIVABLE_TRANS_MONTH = f"{elapsed_months_sql('funding_date', 'date')} + 1"


def receivable_trans_month() -> Column:
    return F.expr(RECEIVABLE_TRANS_MONTH)


def receivable_events(base: DataFrame, snapshots: DataFrame, calendar: DataFrame, params: RunParams) -> DataFrame:
    pairs = receivable_pairs(base, snapshots, calendar, params)
    keyed = pairs.select(
        month_end("application_date").alias("app_month"),
        month_end("funding_date").alias("funding_month"),
        "lms", "loan_num", "cust_type", "product", "state_adj", "loan_type", "source",
        receivable_trans_month().alias("trans_month"),
        *BALANCE_CENTS,
    )
    out = keyed.groupBy(
        "app_month", "funding_month", "lms", "loan_num", "cust_type", "product", "state_adj",
        "loan_type", "source", "trans_month",
    ).agg(*_balance_sums(("total_current", "total_30dpd", "total_60dpd", "total_principal_ar")))
    return conform(
        out,
        "app_month date, funding_month date, lms string, loan_num bigint, cust_type string, "
        "product string, state_adj string, loan_type string, source string, trans_month int, "
        "total_current decimal(38,2), total_30dpd decimal(38,2), total_60dpd decimal(38,2), "
        "total_principal_ar decimal(38,2)",
    )
