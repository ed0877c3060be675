"""The monthly cohort reports.

Each report stacks its events, keeps one product and sums by cohort and
month on book: one partial aggregate per task, one shuffle on the cohort
keys, one final aggregate.  The lead funnel, one row per month, is then
broadcast onto the qualifying cohort rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CORE, LOC, PLUS, Profile, RunParams
from ..frames import conform
from ..functions.dates import div_toward_zero_sql
from ..functions.numeric import cents_sql, from_units_sql, units_sql
from ..operators import events as ev
from ..operators.draws import draw_event_keys, draws_with_lines
from ..operators.leads import FUNNEL_COLUMNS, lead_funnel_monthly
from ..operators.loan_base import loan_base_rows
from ..operators.platform import SNAPSHOT_NAMED_STATES, snapshot_loan_base
from ..operators.receivables import RECEIVABLE_TRANS_MONTH, receivable_pairs
from ..session import staged
from ..sources import Tables

CORE_KEYS = ("app_month", "funding_month", "cust_type", "product", "loan_type", "state_adj", "source", "trans_month")
LOC_KEYS = ("app_month", "funding_month", "draw_month", "cust_type", "product", "loan_type", "state_adj",
            "source", "trans_month")
PLUS_KEYS = ("app_month", "funding_month", "cust_type", "product", "state_adj", "source", "trans_month")

_KEY_TYPES = ev.KEY_TYPES

CORE_MEASURES = (
    ("total_letters", "letters", "bigint"),
    ("total_apps", "apps", "bigint"),
    ("total_loans", "loans", "bigint"),
    ("total_amount_funded", "amount", "decimal(38,2)"),
    ("total_apr", "apr_amount", "decimal(38,6)"),
    ("total_loan_term", "term_months", "bigint"),
    ("total_pmt", "pmt", "decimal(38,6)"),
    ("total_npv", "npv", "decimal(38,2)"),
    ("total_fpd_count", "fpd_amount", "decimal(38,2)"),
    ("total_paid_off", "paid_off", "bigint"),
    ("total_charge_off", "charge_off", "bigint"),
    ("total_refi", "refi", "bigint"),
    ("total_current_principal", "current", "decimal(38,2)"),
    ("total_30dpd_principal", "dpd30", "decimal(38,2)"),
    ("total_60dpd_principal", "dpd60", "decimal(38,2)"),
    ("total_principal", "principal", "decimal(38,2)"),
)
LOC_MEASURES = (
    ("total_letters", "letters", "bigint"),
    ("total_apps", "apps", "bigint"),
    ("total_loans", "loans", "bigint"),
    ("total_initial_draws_funded", "amount", "decimal(38,2)"),
    ("subsequent_draws", "draws", "decimal(38,2)"),
    ("total_line_approved", "line", "decimal(38,2)"),
    ("total_apr", "apr_amount", "decimal(38,6)"),
    ("total_loan_term", "term_months", "bigint"),
    ("total_pmt", "pmt", "decimal(38,2)"),
    ("total_npv", "npv", "decimal(38,2)"),
    ("total_fpd_count", "fpd_amount", "decimal(38,2)"),
    ("total_paid_off", "paid_off", "bigint"),
    ("total_charge_off", "charge_off", "bigint"),
    ("total_refi", "refi", "bigint"),
    ("total_current_principal", "current", "decimal(38,2)"),
    ("total_30dpd_principal", "dpd30", "decimal(38,2)"),
    ("total_60dpd_principal", "dpd60", "decimal(38,2)"),
    ("total_principal", "principal", "decimal(38,2)"),
)
PLUS_MEASURES = tuple(
    m for m in CORE_MEASURES if m[0] not in ("total_refi", "total_60dpd_principal", "total_principal")
)
SNAPSHOT_MEASURES = tuple(
    m for m in CORE_MEASURES
    if m[0] in ("total_letters", "total_apps", "total_loans", "total_amount_funded", "total_apr",
                "total_loan_term", "total_fpd_count", "total_paid_off", "total_charge_off")
)
FUNNEL_NAMES = ("lead_created_month", "valid_looks", "purchased", "funded_count", "loans_due")


def _ddl(keys, measures) -> str:
    parts = [f"{k} {_KEY_TYPES[k]}" for k in keys] + [f"{name} {t}" for name, _, t in measures]
    return ", ".join(parts)


def rollup(events: DataFrame, keys, measures) -> DataFrame:
    """Sum stacked events by cohort keys; NULL keys group together."""
    sums = []
    for name, src, _ in measures:
        total = f"sum({src})"
        if src in ev.MEASURE_SCALES:
            total = from_units_sql(total, ev.MEASURE_SCALES[src])
        sums.append(F.expr(f"{total} AS {name}"))
    out = events.groupBy(*keys).agg(*sums)
    return conform(out, _ddl(keys, measures))


def receivable_event_rows(base: DataFrame, tables: Tables, params: RunParams, buckets) -> DataFrame:
    """Month-end balances of LP base loans as cohort events at their month on book."""
    pairs = receivable_pairs(base, tables.loan_snapshots, tables.business_calendar, params)
    keys = {**ev.cohort_keys(), "trans_month": RECEIVABLE_TRANS_MONTH}
    measures = {"current": "current_cents", "dpd30": "t30dpd_cents"}
    if 60 in buckets:
        measures.update(dpd60="t60dpd_cents", principal="principal_cents")
    return pairs.selectExpr(*ev.event_columns(keys, measures))


def draw_event_rows(base: DataFrame, tables: Tables, params: RunParams) -> DataFrame:
    rows = draws_with_lines(tables.draws, base, params)
    return rows.selectExpr(*ev.event_columns(draw_event_keys(), {"draws": cents_sql("draw_amount")}))


def stacked_events(
    tables: Tables, profile: Profile, params: RunParams, keep_product: bool = True
) -> DataFrame:
    """Every event of a profile's report, in the shared event schema.

    The loan base is staged when this is called: loans, receivables and draws all
    read it, and none repeats its joins.
    """
    base = staged(loan_base_rows(
        tables.applications, tables.duplicate_flags, tables.legacy_loans, profile, params,
        keep_product=keep_product,
    ), "loan-base")
    letters = ev.mail_letters(
        tables.mailings, tables.business_calendar, params, profile.mail_cutoff_days, profile.named_states
    )
    parts = [
        ev.loan_events(base, profile),
        ev.mail_event_rows(letters),
        receivable_event_rows(base, tables, params, profile.receivable_buckets),
    ]
    if profile.name == LOC.name:
        parts.append(draw_event_rows(base, tables, params))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if keep_product:
        out = out.where(F.col("product") == profile.product)
    return out


# The one cohort row a month's lead funnel belongs on: new borrowers from
# leads, base loans outside the named states, funded in their application
# month, at month on book 1.
FUNNEL_ROW_SQL = (
    "cust_type = 'New' AND loan_type = 'base loan' AND source = 'Lead' AND trans_month = 1 "
    "AND state_adj = 'Non-CSO' AND funding_month = app_month"
)


def _funnel_gate(cohort: DataFrame) -> Column:
    return (cohort["app_month"] == F.col("lead_created_month")) & F.expr(FUNNEL_ROW_SQL)


def attach_funnel(cohort: DataFrame, funnel: DataFrame) -> DataFrame:
    """Put each month's funnel on its one qualifying cohort row.

    The funnel holds one row per lead creation month, a bound set by the
    calendar rather than by data volume, so it is broadcast.
    """
    f = F.broadcast(funnel)
    return cohort.join(f, _funnel_gate(cohort), "left")


def lead_funnel(tables: Tables, params: RunParams) -> DataFrame:
    return lead_funnel_monthly(tables.leads, tables.lead_applications, tables.applications, params)


def core_cohorts(tables: Tables, params: RunParams) -> DataFrame:
    return rollup(stacked_events(tables, CORE, params), CORE_KEYS, CORE_MEASURES)


def report_core(tables: Tables, params: RunParams) -> DataFrame:
    out = attach_funnel(core_cohorts(tables, params), lead_funnel(tables, params))
    return conform(out, _ddl(CORE_KEYS, CORE_MEASURES) + ", " + FUNNEL_COLUMNS)


def report_line_of_credit(tables: Tables, params: RunParams) -> DataFrame:
    cohorts = rollup(stacked_events(tables, LOC, params), LOC_KEYS, LOC_MEASURES)
    out = attach_funnel(cohorts, lead_funnel(tables, params))
    return conform(out, _ddl(LOC_KEYS, LOC_MEASURES) + ", " + FUNNEL_COLUMNS)


def sort_all(df: DataFrame, keys) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def report_plus(tables: Tables, params: RunParams) -> DataFrame:
    cohorts = rollup(stacked_events(tables, PLUS, params), PLUS_KEYS, PLUS_MEASURES)
    return sort_all(cohorts, PLUS_KEYS)


def cohort_rollup_all_products(tables: Tables, params: RunParams) -> DataFrame:
    """Core-rule events of every product in one roll-up, no product filter or funnel."""
    return rollup(stacked_events(tables, CORE, params, keep_product=False), CORE_KEYS, CORE_MEASURES)


# ------------------------------------------------------------ snapshot report

def snapshot_events(tables: Tables, params: RunParams) -> DataFrame:
    base = snapshot_loan_base(
        tables.snapshot_applications, tables.duplicate_flags, tables.loan_snapshots,
        tables.installments, tables.business_calendar, params,
    )
    keys = ev.cohort_keys(loan_type=False)
    amount = cents_sql("loan_amount")
    orig = {
        "apps": "applied",
        "loans": "loan_funded",
        "amount": amount,
        "apr_amount": f"{units_sql('loan_apr', 4)} * {amount}",
        "fpd_amount": f"fpd * {amount}",
        "term_months": div_toward_zero_sql("loan_term", 30),
    }
    loans = ev.inline_events(base, [
        (None, ev.event_struct({**keys, "trans_month": ev.ORIGINATION_TRANS_MONTH}, orig)),
        ("paid_off = 1 AND charge_off IS NULL",
         ev.event_struct({**keys, "trans_month": ev.PAYOFF_TRANS_MONTH}, {"paid_off": "1"})),
        ("charge_off = 1", ev.event_struct(keys, {"charge_off": "1"})),
    ])
    letters = ev.mail_letters(
        tables.mailings, tables.business_calendar, params, 0, SNAPSHOT_NAMED_STATES,
        constant_product="Core", pin_2019=False,
    )
    return loans.unionByName(ev.mail_event_rows(letters, with_loan_type=False))


def report_snapshot(tables: Tables, params: RunParams) -> DataFrame:
    cohorts = rollup(snapshot_events(tables, params), PLUS_KEYS, SNAPSHOT_MEASURES)
    return sort_all(cohorts, PLUS_KEYS)
