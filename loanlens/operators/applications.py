"""Per-application rules shared by every cohort report.

Segments, report eligibility, the APR fallback, the normalised monthly
payment, lifecycle dates and term months.  Each is a narrow projection of the
applications table, or a join with one small side table keyed like it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CORE, LOC, PLUS, Profile, RunParams
from ..frames import conform, left_join_spread_nulls
from ..functions import segments as seg
from ..functions.numeric import cents_sql, from_units_sql, half_up_quotient_sql, round_half_up_int
from ..functions.dates import div_toward_zero

SEGMENT_COLUMNS = (
    "application_number bigint, cust_type string, cust_type_3way string, product string, "
    "state_adj string, state_adj_2 string, loan_type string, source string, source_plus string"
)


def application_segments(apps: DataFrame) -> DataFrame:
    """Every application with all report segment labels (repeated rows repeat)."""
    return conform(
        apps.select(
            "application_number",
            seg.cust_type_two_way("previous_customer").alias("cust_type"),
            seg.cust_type_three_way("previous_customer").alias("cust_type_3way"),
            seg.product_of_state("state_code").alias("product"),
            seg.state_group("state_code", CORE.named_states).alias("state_adj"),
            seg.state_group("state_code", PLUS.named_states).alias("state_adj_2"),
            seg.loan_type("refinance_loan_flag").alias("loan_type"),
            seg.channel_source("customer_type", True).alias("source"),
            seg.channel_source("customer_type", False).alias("source_plus"),
        ),
        SEGMENT_COLUMNS,
    )


def state_filter(profile: Profile) -> Column:
    """Which application states enter the profile's report."""
    if profile.states is None:
        return F.col("state_code").isNotNull()
    return F.col("state_code").isin(*profile.states)


def apply_duplicate_rule(rows: DataFrame, flags: DataFrame, key: str = "application_number") -> DataFrame:
    """Drop rows flagged duplicate.

    Every flag row with a false flag yields the row once; a true or NULL flag
    yields nothing; a row with no flag row at all is kept once.
    """
    marked = flags.select(
        F.col("application_number").alias(key),
        F.col("duplicate_application_flg").alias("_dup_flag"),
        F.lit(True).alias("_dup_matched"),
    )
    return (
        rows.join(marked, on=key, how="left")
        .where(F.col("_dup_matched").isNull() | F.col("_dup_flag").eqNullSafe(False))
        .drop("_dup_flag", "_dup_matched")
    )


def eligible_rows(apps: DataFrame, flags: DataFrame, params: RunParams, profile: Profile) -> DataFrame:
    """Application rows of a profile's report, dated on or before the report date."""
    dated = apps.where(
        (F.to_date(F.col("applicant_transaction_datetime")) <= F.lit(params.report_date))
        & state_filter(profile)
    )
    return apply_duplicate_rule(dated, flags)


def eligible_applications(apps: DataFrame, flags: DataFrame, params: RunParams) -> DataFrame:
    """(profile, application_number) per qualifying row, for Core, LOC and Plus."""
    parts = [
        eligible_rows(apps.select("application_number", "applicant_transaction_datetime", "state_code"),
                      flags, params, p).select(F.lit(p.name).alias("profile"), "application_number")
        for p in (CORE, LOC, PLUS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "profile string, application_number bigint")


def funded() -> Column:
    return F.col("loan_funded") == 1


def with_resolved_apr(apps: DataFrame, legacy: DataFrame) -> DataFrame:
    """Add ``loan_apr``: the effective APR, with the legacy rate for EPIC loans.

    Unfunded rows and funded rows without a servicing system get 0.  The
    legacy table is reduced to one row per id first; an id with several rows
    fails the job only when a loan actually needs its fallback.  Only rows
    that need the fallback carry a join key; the others (most rows) are
    spread over many partitions instead of meeting on a NULL key.
    """
    fallback = legacy.groupBy("id").agg(
        F.first("annualpercentrate", ignorenulls=False).alias("_legacy_apr"),
        F.count(F.lit(1)).alias("_legacy_rows"),
    )
    needs = funded() & (F.col("lms") == "EPIC") & F.col("effective_apr").isNull()
    keyed = apps.withColumn("_apr_key", F.when(needs, F.col("loan_num")))
    joined = left_join_spread_nulls(keyed, fallback, ["_apr_key"], ["id"], ["application_number"]).drop("id", "_apr_key")
    legacy_apr = F.when(
        needs & (F.col("_legacy_rows") > 1),
        F.raise_error(F.lit("several legacy loan rows match one EPIC loan")),
    ).otherwise(F.col("_legacy_apr"))
    apr = (
        F.when(funded() & (F.col("lms") == "EPIC"), F.coalesce(F.col("effective_apr"), legacy_apr))
        .when(funded() & F.col("lms").isNotNull(), F.col("effective_apr"))
        .otherwise(F.lit(0))
    )
    return joined.withColumn("loan_apr", apr.cast("decimal(9,4)")).drop("_legacy_apr", "_legacy_rows")


def resolve_apr(apps: DataFrame, legacy: DataFrame) -> DataFrame:
    return conform(with_resolved_apr(apps, legacy), "application_number bigint, loan_apr decimal(9,4)")


# Payments x payment x 30 / term days, in millionths of the currency unit.
_PMT_MICROS_NUMERATOR = f"CAST(loan_number_of_payments AS BIGINT) * {cents_sql('payment_amount')} * 300000"
MONTHLY_PMT_MICROS_SQL = (
    "CASE WHEN loan_funded = 1 AND loan_number_of_payments IS NOT NULL AND payment_amount IS NOT NULL "
    "AND loan_term_in_days IS NOT NULL "
    f"THEN {half_up_quotient_sql(_PMT_MICROS_NUMERATOR, 'CAST(loan_term_in_days AS BIGINT)')} ELSE 0 END"
)


def monthly_payment_column() -> Column:
    """The normalised monthly payment as decimal(38,6)."""
    return F.expr(from_units_sql(MONTHLY_PMT_MICROS_SQL, 6))


def stated_payment_column() -> Column:
    """The stated payment of funded lines (NULL stays NULL), else 0."""
    return F.expr("CAST(CASE WHEN loan_funded = 1 THEN payment_amount ELSE 0 END AS DECIMAL(18,2))")


def monthly_payment(apps: DataFrame) -> DataFrame:
    return conform(
        apps.select(
            "application_number",
            monthly_payment_column().alias("monthly_pmt"),
            stated_payment_column().alias("monthly_pmt_loc"),
        ),
        "application_number bigint, monthly_pmt decimal(38,6), monthly_pmt_loc decimal(18,2)",
    )


def funded_only(col: str) -> Column:
    return F.expr(f"CASE WHEN loan_funded = 1 THEN {col} END")


def lifecycle_columns() -> dict[str, Column]:
    return {
        "funding_date": funded_only("loan_funded_date"),
        "funding_date_loc": funded_only("loan_contract_date"),
        "fpd": funded_only("first_payment_default"),
        "paid_off_date": F.expr("CASE WHEN loan_funded = 1 AND refinance_payoff_flag = 0 THEN loan_paid_off_date END"),
        "refi_date": F.expr("CASE WHEN loan_funded = 1 AND refinance_payoff_flag = 1 THEN loan_paid_off_date END"),
        "paid_off_date_any": funded_only("loan_paid_off_date"),
        "charge_off_date": funded_only("loan_charge_off_date"),
    }


def lifecycle_dates(apps: DataFrame) -> DataFrame:
    cols = lifecycle_columns()
    return conform(
        apps.select("application_number", *[c.alias(n) for n, c in cols.items()]),
        "application_number bigint, funding_date date, funding_date_loc date, fpd int, "
        "paid_off_date date, refi_date date, paid_off_date_any date, charge_off_date date",
    )


def term_months(apps: DataFrame) -> DataFrame:
    term = F.col("loan_term_in_days")
    return conform(
        apps.where(funded() & term.isNotNull()).select(
            "application_number",
            "loan_term_in_days",
            round_half_up_int("loan_term_in_days", 30).alias("term_months_rounded"),
            div_toward_zero("loan_term_in_days", 30).alias("term_months_truncated"),
        ),
        "application_number bigint, loan_term_in_days int, term_months_rounded int, "
        "term_months_truncated int",
    )
