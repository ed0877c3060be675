"""Cohort events read off a loan base, plus direct-mail letters.

Every event carries the cohort keys (application and funding month ends and
the segments) and its own measures; measures it does not own are typed zeros
so all events stack by name into one roll-up.  Loan events are emitted in a
single pass over the loan base: each row yields an array of event structs
that is inlined, instead of re-reading the base once per event type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    CAMPAIGN_MONTHS_2016,
    CAMPAIGN_MONTHS_2019,
    CHARGE_OFF_LAG_MONTHS,
    MAIL_RESPONSE_DAYS,
    TEST_CAMPAIGN_PREFIX,
    Profile,
    RunParams,
)
from ..frames import conform
from ..functions import segments as seg
from ..functions.dates import (
    calendar_months_sql,
    div_toward_zero_sql,
    elapsed_months_sql,
    month_end_sql,
)
from ..functions.numeric import cents_sql, half_up_quotient_sql, units_sql

KEYS = (
    "app_month", "funding_month", "draw_month", "cust_type", "product", "loan_type",
    "state_adj", "source", "trans_month",
)
KEY_TYPES = {
    "app_month": "date", "funding_month": "date", "draw_month": "date", "cust_type": "string",
    "product": "string", "loan_type": "string", "state_adj": "string", "source": "string",
    "trans_month": "int",
}
# Measures of one event.  Amounts travel as exact bigint counts of
# 10**-scale units (cents, or millionths for rate x amount and payments) so the
# roll-up sums bigints; the report converts each sum back to a decimal once.
MEASURES = {
    "letters": "bigint",
    "apps": "int",
    "loans": "int",
    "amount": "bigint",
    "line": "bigint",
    "draws": "bigint",
    "apr_amount": "bigint",
    "term_months": "int",
    "pmt": "bigint",
    "npv": "bigint",
    "fpd_amount": "bigint",
    "paid_off": "int",
    "charge_off": "int",
    "refi": "int",
    "current": "bigint",
    "dpd30": "bigint",
    "dpd60": "bigint",
    "principal": "bigint",
}
MEASURE_SCALES = {
    "amount": 2, "line": 2, "draws": 2, "apr_amount": 6, "pmt": 6, "npv": 2, "fpd_amount": 2,
    "current": 2, "dpd30": 2, "dpd60": 2, "principal": 2,
}
EVENT_DDL = ", ".join(f"{k} {t}" for k, t in {**KEY_TYPES, **MEASURES}.items())


def event_columns(keys: dict[str, str], measures: dict[str, str]) -> list[str]:
    """SQL select items of all key and measure columns, typed; zeros for measures not given."""
    out = [f"CAST({keys.get(k, 'NULL')} AS {t}) AS {k}" for k, t in KEY_TYPES.items()]
    out += [f"CAST({measures.get(m, '0')} AS {t}) AS {m}" for m, t in MEASURES.items()]
    return out


def event_struct(keys: dict[str, str], measures: dict[str, str]) -> str:
    """One event as a SQL ``named_struct`` in the shared event schema."""
    fields = [f"'{k}', CAST({keys.get(k, 'NULL')} AS {t})" for k, t in KEY_TYPES.items()]
    fields += [f"'{m}', CAST({measures.get(m, '0')} AS {t})" for m, t in MEASURES.items()]
    return "named_struct(" + ", ".join(fields) + ")"


def cohort_keys(loan_type: bool = True) -> dict[str, str]:
    """Cohort keys of a loan base row (month ends of application and funding)."""
    return {
        "app_month": month_end_sql("application_date"),
        "funding_month": month_end_sql("funding_date"),
        "cust_type": "cust_type",
        "product": "product",
        "loan_type": "loan_type" if loan_type else "NULL",
        "state_adj": "state_adj",
        "source": "source",
    }


ORIGINATION_TRANS_MONTH = "CASE WHEN funding_date IS NOT NULL THEN 1 END"
PAYOFF_TRANS_MONTH = f"{elapsed_months_sql('funding_date', 'paid_off_date')} + 1"
CHARGE_OFF_TRANS_MONTH = f"{elapsed_months_sql('funding_date', 'charge_off_date')} + 1 - {CHARGE_OFF_LAG_MONTHS}"
REFINANCE_TRANS_MONTH = calendar_months_sql("funding_date", "refi_date")
HAS_PAYOFF = "paid_off_date IS NOT NULL AND charge_off_date IS NULL"
HAS_CHARGE_OFF = "charge_off_date IS NOT NULL"
HAS_REFINANCE = "refi_date IS NOT NULL"


def term_months_sql(profile: Profile) -> str:
    if profile.round_term_months:
        return f"CAST({half_up_quotient_sql('CAST(loan_term AS BIGINT)', '30')} AS INT)"
    return div_toward_zero_sql("loan_term", 30)


def origination_measures(profile: Profile) -> dict[str, str]:
    """Origination measures in units (see ``MEASURE_SCALES``)."""
    amount = cents_sql("loan_amount")
    return {
        "apps": "applied",
        "loans": "loan_funded",
        "amount": amount,
        "line": cents_sql("line_amount"),
        "apr_amount": f"{units_sql('loan_apr', 4)} * {amount}",
        "term_months": term_months_sql(profile),
        "pmt": "pmt_micros",
        "npv": cents_sql("loan_npv"),
        "fpd_amount": f"fpd * {amount}",
    }


def inline_events(df: DataFrame, candidates: list[tuple[str | None, str]]) -> DataFrame:
    """Explode each row into the events whose condition holds (None: always)."""
    items = [s if cond is None else f"CASE WHEN {cond} THEN {s} END" for cond, s in candidates]
    return df.selectExpr(f"inline(filter(array({', '.join(items)}), e -> e IS NOT NULL))")


def loan_events(base: DataFrame, profile: Profile) -> DataFrame:
    """Origination, payoff, charge-off and refinance events of every base row."""
    keys = cohort_keys(loan_type=True)
    candidates = [
        (None, event_struct({**keys, "trans_month": ORIGINATION_TRANS_MONTH}, origination_measures(profile))),
        (HAS_PAYOFF, event_struct({**keys, "trans_month": PAYOFF_TRANS_MONTH}, {"paid_off": "1"})),
        (HAS_CHARGE_OFF, event_struct({**keys, "trans_month": CHARGE_OFF_TRANS_MONTH}, {"charge_off": "1"})),
    ]
    if profile.split_refinance:
        candidates.append((HAS_REFINANCE, event_struct({**keys, "trans_month": REFINANCE_TRANS_MONTH}, {"refi": "1"})))
    return inline_events(base, candidates)


# Columns of the single-event tables (Core loan base).
_COHORT_COLS = (
    "app_month date, funding_month date, lms string, loan_num bigint, cust_type string, "
    "product string, loan_type string, state_adj string, source string"
)
_COHORT_SELECT = (
    f"{month_end_sql('application_date')} AS app_month", f"{month_end_sql('funding_date')} AS funding_month",
    "lms", "loan_num", "cust_type", "product", "loan_type", "state_adj", "source",
)


def origination_events(base: DataFrame, profile: Profile) -> DataFrame:
    out = base.selectExpr(
        *_COHORT_SELECT, "applied", "loan_funded", "loan_amount", "monthly_pmt", "loan_npv",
        "loan_apr * loan_amount AS loan_apr", "fpd * loan_amount AS loan_fpd",
        f"{term_months_sql(profile)} AS loan_term_months", f"{ORIGINATION_TRANS_MONTH} AS trans_month",
    )
    return conform(
        out,
        "app_month date, funding_month date, lms string, loan_num bigint, cust_type string, "
        "product string, loan_type string, state_adj string, source string, applied int, "
        "loan_funded int, loan_amount decimal(18,2), monthly_pmt decimal(38,6), "
        "loan_npv decimal(18,2), loan_apr decimal(28,6), loan_fpd decimal(28,2), "
        "loan_term_months int, trans_month int",
    )


def _single_event(base: DataFrame, condition: str, measure: str, trans_month: str) -> DataFrame:
    out = base.where(condition).selectExpr(*_COHORT_SELECT, f"1 AS {measure}", f"{trans_month} AS trans_month")
    return conform(out, _COHORT_COLS + f", {measure} int, trans_month int")


def payoff_events(base: DataFrame) -> DataFrame:
    return _single_event(base, HAS_PAYOFF, "paid_off", PAYOFF_TRANS_MONTH)


def charge_off_events(base: DataFrame) -> DataFrame:
    return _single_event(base, HAS_CHARGE_OFF, "charge_off", CHARGE_OFF_TRANS_MONTH)


def refinance_events(base: DataFrame) -> DataFrame:
    return _single_event(base, HAS_REFINANCE, "refi", REFINANCE_TRANS_MONTH)


# ---------------------------------------------------------------- direct mail


def mail_app_month_sql(campaign: str, offer_date: str, pin_2019: bool = True) -> str:
    """Response month of a drop: pinned for some campaigns, else offer + 9 days."""
    (c16, m16), (c19, m19) = CAMPAIGN_MONTHS_2016, CAMPAIGN_MONTHS_2019
    pinned = f"WHEN {campaign} IN ({', '.join(repr(c) for c in c16)}) THEN DATE '{m16}' "
    if pin_2019:
        pinned += f"WHEN {campaign} IN ({', '.join(repr(c) for c in c19)}) THEN DATE '{m19}' "
    return month_end_sql(f"CASE {pinned}ELSE date_add({offer_date}, {MAIL_RESPONSE_DAYS}) END")


def mail_app_month(campaign: str, offer_date: str, pin_2019: bool = True) -> Column:
    return F.expr(mail_app_month_sql(campaign, offer_date, pin_2019))


def mail_rows(
    mailings: DataFrame,
    calendar: DataFrame,
    params: RunParams,
    cutoff_days: int,
) -> DataFrame:
    """Countable drops: dated on a calendar day, within the cut-off, not a test.

    The calendar holds one row per day of a fixed range, so it is broadcast;
    the semi-join keeps each drop once.
    """
    days = F.broadcast(calendar.selectExpr("date AS offer_date"))
    return mailings.where(
        f"date_add(offer_date, {cutoff_days}) <= DATE '{params.report_date.isoformat()}' "
        f"AND campaign IS NOT NULL AND NOT startswith(campaign, '{TEST_CAMPAIGN_PREFIX}')"
    ).join(days, "offer_date", "left_semi")


def mail_letters(
    mailings: DataFrame,
    calendar: DataFrame,
    params: RunParams,
    cutoff_days: int,
    named_states: tuple[str, ...],
    constant_product: str | None = None,
    pin_2019: bool = True,
) -> DataFrame:
    """Letters per (app_month, product, state_adj)."""
    rows = mail_rows(mailings, calendar, params, cutoff_days)
    product = f"'{constant_product}'" if constant_product else seg.product_of_state_sql("state")
    return (
        rows.selectExpr(
            f"{mail_app_month_sql('campaign', 'offer_date', pin_2019)} AS app_month",
            f"{product} AS product",
            f"{seg.state_group_sql('state', named_states)} AS state_adj",
            "mailed",
        )
        .groupBy("app_month", "product", "state_adj")
        .agg(F.sum("mailed").alias("total_letters"))
    )


def mail_events(mailings, calendar, params: RunParams, profile: Profile) -> DataFrame:
    letters = mail_letters(mailings, calendar, params, profile.mail_cutoff_days, profile.named_states)
    out = letters.select(
        "app_month",
        F.lit(None).alias("funding_month"),
        F.lit("New").alias("cust_type"),
        "product",
        F.lit("Base Loan").alias("loan_type"),
        "state_adj",
        F.lit("DM").alias("source"),
        "total_letters",
        F.lit(None).alias("trans_month"),
    )
    return conform(
        out,
        "app_month date, funding_month date, cust_type string, product string, loan_type string, "
        "state_adj string, source string, total_letters bigint, trans_month int",
    )


def mail_event_rows(letters: DataFrame, with_loan_type: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Letters as cohort events (customer 'New', channel 'DM')."""
    keys = {
        "app_month": "app_month",
        "cust_type": "'New'",
        "product": "product",
        "loan_type": "'Base Loan'" if with_loan_type else "NULL",
        "state_adj": "state_adj",
        "source": "'DM'",
    }
    return letters.selectExpr(*extra, *event_columns(keys, {"letters": "total_letters"}))
