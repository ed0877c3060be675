"""The loan base: one enriched row per eligible application of a report.

Every cohort event (origination, payoff, charge-off, refinance, receivables,
draws) is read off this table.  It is a filtered scan of applications joined
to the duplicate flags and, for EPIC loans, to the legacy APR table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import Profile, RunParams
from ..frames import conform
from ..functions import segments as seg
from ..functions.numeric import from_units_sql
from .applications import MONTHLY_PMT_MICROS_SQL, eligible_rows, with_resolved_apr

CORE_COLUMNS = (
    "application_number bigint, lms string, loan_num bigint, application_date date, "
    "funding_date date, fpd int, paid_off_date date, charge_off_date date, refi_date date, "
    "applied int, loan_funded int, cust_type string, product string, state_adj string, "
    "loan_type string, source string, loan_amount decimal(18,2), loan_apr decimal(9,4), "
    "loan_term int, monthly_pmt decimal(38,6), loan_npv decimal(18,2)"
)
LOC_COLUMNS = (
    "application_number bigint, lms string, loan_num bigint, application_date date, "
    "funding_date date, fpd int, paid_off_date date, charge_off_date date, refi_date date, "
    "applied int, loan_funded int, cust_type string, product string, state_adj string, "
    "loan_type string, source string, initial_draw_amount decimal(18,2), "
    "line_amount decimal(18,2), loan_apr decimal(9,4), loan_term int, "
    "monthly_pmt decimal(18,2), loan_npv decimal(18,2)"
)
PLUS_COLUMNS = (
    "application_number bigint, lms string, loan_num bigint, application_date date, "
    "funding_date date, fpd int, paid_off_date date, charge_off_date date, applied int, "
    "loan_funded int, cust_type string, product string, state_adj string, source string, "
    "loan_amount decimal(18,2), loan_apr decimal(9,4), loan_term int, "
    "monthly_pmt decimal(38,6), loan_npv decimal(18,2)"
)


def enrich(rows: DataFrame, legacy: DataFrame, profile: Profile) -> DataFrame:
    """Classify and measure application rows under a profile's rules.

    The result carries every column any profile needs: ``loan_amount`` is
    the funded amount (the initial draw for lines of credit), ``line_amount``
    the approved line, ``monthly_pmt`` the normalised or stated payment.
    """
    pc = "previous_customer"
    cust = seg.cust_type_three_way_sql(pc) if profile.three_way_customers else seg.cust_type_two_way_sql(pc)
    funding_col = "loan_contract_date" if profile.funding_column == "loan_contract_date" else "loan_funded_date"
    if profile.split_refinance:
        paid_off = "CASE WHEN loan_funded = 1 AND refinance_payoff_flag = 0 THEN loan_paid_off_date END"
        refi = "CASE WHEN loan_funded = 1 AND refinance_payoff_flag = 1 THEN loan_paid_off_date END"
    else:
        paid_off, refi = "CASE WHEN loan_funded = 1 THEN loan_paid_off_date END", "CAST(NULL AS DATE)"
    if profile.stated_payment:
        payment = "CAST(CASE WHEN loan_funded = 1 THEN payment_amount ELSE 0 END AS DECIMAL(18,2))"
        payment_micros = "CAST(CASE WHEN loan_funded = 1 THEN payment_amount ELSE 0 END * 1000000 AS BIGINT)"
    else:
        payment = from_units_sql(MONTHLY_PMT_MICROS_SQL, 6)
        payment_micros = f"CAST({MONTHLY_PMT_MICROS_SQL} AS BIGINT)"

    def funded_or_zero(col: str, dtype: str) -> str:
        return f"CAST(CASE WHEN loan_funded = 1 THEN {col} ELSE 0 END AS {dtype})"

    return with_resolved_apr(rows, legacy).selectExpr(
        "application_number",
        "lms",
        "loan_num",
        "CAST(applicant_transaction_datetime AS DATE) AS application_date",
        f"CASE WHEN loan_funded = 1 THEN {funding_col} END AS funding_date",
        "CASE WHEN loan_funded = 1 THEN first_payment_default END AS fpd",
        f"{paid_off} AS paid_off_date",
        "CASE WHEN loan_funded = 1 THEN loan_charge_off_date END AS charge_off_date",
        f"{refi} AS refi_date",
        "applied",
        "loan_funded",
        f"{cust} AS cust_type",
        f"{seg.product_of_state_sql('state_code')} AS product",
        f"{seg.state_group_sql('state_code', profile.named_states)} AS state_adj",
        f"{seg.loan_type_sql('refinance_loan_flag')} AS loan_type",
        f"{seg.channel_source_sql('customer_type', profile.missing_source_other)} AS source",
        f"{funded_or_zero('loan_actual_amount', 'DECIMAL(18,2)')} AS loan_amount",
        f"{funded_or_zero('loan_approved_amount', 'DECIMAL(18,2)')} AS line_amount",
        "loan_apr",
        f"{funded_or_zero('loan_term_in_days', 'INT')} AS loan_term",
        f"{payment} AS monthly_pmt",
        f"{payment_micros} AS pmt_micros",
        f"{funded_or_zero('loan_expected_roi_adjusted', 'DECIMAL(18,2)')} AS loan_npv",
    )


def loan_base_rows(
    apps: DataFrame, flags: DataFrame, legacy: DataFrame, profile: Profile, params: RunParams,
    keep_product: bool = True,
) -> DataFrame:
    """Wide loan base of a profile, optionally kept to the profile's own product."""
    base = enrich(eligible_rows(apps, flags, params, profile), legacy, profile)
    if keep_product:
        base = base.where(F.col("product") == profile.product)
    return base


def loan_base_core(apps, flags, legacy, params: RunParams, profile: Profile) -> DataFrame:
    return conform(loan_base_rows(apps, flags, legacy, profile, params), CORE_COLUMNS)


def loan_base_line_of_credit(apps, flags, legacy, params: RunParams, profile: Profile) -> DataFrame:
    base = loan_base_rows(apps, flags, legacy, profile, params).withColumnRenamed(
        "loan_amount", "initial_draw_amount"
    )
    return conform(base, LOC_COLUMNS)


def loan_base_plus(apps, flags, legacy, params: RunParams, profile: Profile) -> DataFrame:
    return conform(loan_base_rows(apps, flags, legacy, profile, params), PLUS_COLUMNS)
