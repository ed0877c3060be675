"""The Core report re-run for a series of report dates, in one plan.

A report date R only limits which applications (dated on or before R), mail
drops (offer date + 9 days on or before R) and month-end snapshots (dated on
or before R) enter.  Instead of running the report once per date, events are
summed by cohort and the first report date that they belong to; those sums,
few beside the rows, are then repeated for every later date and added up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CORE, MAIL_RESPONSE_DAYS, RunParams
from ..frames import conform
from ..functions import segments as seg
from ..functions.dates import month_end
from ..functions.numeric import from_units_sql
from ..operators import events as ev
from ..operators.loan_base import loan_base_rows
from ..operators.receivables import RECEIVABLE_TRANS_MONTH, receivable_pairs
from ..sources import Tables
from . import cohort

HISTORY_MEASURES = (
    ("total_letters", "letters", "bigint"),
    ("total_apps", "apps", "bigint"),
    ("total_loans", "loans", "bigint"),
    ("total_amount_funded", "amount", "decimal(38,2)"),
    ("total_paid_off", "paid_off", "bigint"),
    ("total_charge_off", "charge_off", "bigint"),
    ("total_refi", "refi", "bigint"),
    ("total_current_principal", "current", "decimal(38,2)"),
    ("total_principal", "principal", "decimal(38,2)"),
)


def month_ends_between(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        if d > last:
            return out
        if d >= first:
            out.append(d)
        y, m = nxt.year, nxt.month


def _first_date(report_dates: list[dt.date], earliest: Column) -> Column:
    """The first report date on or after ``earliest``; null if there is none."""
    dates = F.array(*[F.lit(d) for d in sorted(report_dates)])
    return F.get(F.filter(dates, lambda r: r >= earliest), F.lit(0)).alias("first_date")


def history_events(tables: Tables, report_dates: list[dt.date], params: RunParams) -> DataFrame:
    """Every event of the last report date, with the ``first_date`` whose report holds it."""
    last = params.with_report_date(max(report_dates))
    base = loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, CORE, last)
    loans = ev.loan_events(base, CORE)
    loans = loans.select(_first_date(report_dates, F.col("app_month")), *loans.columns)

    mail = ev.mail_rows(tables.mailings, tables.business_calendar, last, CORE.mail_cutoff_days)
    letters = (
        mail.select(
            _first_date(report_dates, F.date_add(F.col("offer_date"), MAIL_RESPONSE_DAYS)),
            ev.mail_app_month("campaign", "offer_date").alias("app_month"),
            seg.product_of_state("state").alias("product"),
            seg.state_group("state", CORE.named_states).alias("state_adj"),
            "mailed",
        )
        .groupBy("first_date", "app_month", "product", "state_adj")
        .agg(F.sum("mailed").alias("total_letters"))
    )
    mail_df = ev.mail_event_rows(letters, extra=("first_date",))

    pairs = receivable_pairs(base, tables.loan_snapshots, tables.business_calendar, last)
    keys = {**ev.cohort_keys(), "trans_month": RECEIVABLE_TRANS_MONTH}
    receivables = pairs.withColumn(
        "first_date", _first_date(report_dates, F.greatest(F.col("date"), month_end("application_date")))
    ).selectExpr("first_date", *ev.event_columns(keys, {"current": "current_cents", "principal": "principal_cents"}))
    return loans.unionByName(mail_df).unionByName(receivables).where(
        (F.col("product") == CORE.product) & F.col("first_date").isNotNull()
    )


def report_as_of_history(tables: Tables, report_dates: list[dt.date], params: RunParams) -> DataFrame:
    keys = ("report_date", *cohort.CORE_KEYS)
    sums = []
    for name, src, _ in HISTORY_MEASURES:
        total = f"sum({src})"
        if src in ev.MEASURE_SCALES:
            total = from_units_sql(total, ev.MEASURE_SCALES[src])
        sums.append(F.expr(f"{total} AS {name}"))
    measures = [F.sum(src).alias(src) for _, src, _ in HISTORY_MEASURES]
    news = history_events(tables, report_dates, params).groupBy("first_date", *cohort.CORE_KEYS).agg(*measures)
    dates = F.array(*[F.lit(d) for d in report_dates])
    holds = F.explode(F.filter(dates, lambda r: r >= F.col("first_date"))).alias("report_date")
    rolled = news.select("*", holds).groupBy(*keys).agg(*sums)
    funnel = cohort.lead_funnel(tables, params).select("lead_created_month", "valid_looks")
    out = cohort.attach_funnel(rolled, funnel)
    ddl = ("report_date date, app_month date, funding_month date, cust_type string, product string, "
           "loan_type string, state_adj string, source string, trans_month int, "
           + ", ".join(f"{n} {t}" for n, _, t in HISTORY_MEASURES) + ", valid_looks bigint")
    return conform(out, ddl)
