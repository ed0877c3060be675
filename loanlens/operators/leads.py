"""Purchased-lead funnel: eligible lead versions, their applications and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    CREDIT_PULL_REJECT_REASONS,
    EXCLUDED_REJECT_REASONS,
    LEAD_PROVIDER_ONE_LABEL,
    LEAD_PROVIDER_OTHER_LABEL,
    LEADS_CREATED_SINCE,
    RunParams,
)
from ..frames import conform, left_join_spread_nulls
from ..functions.dates import month_end_sql
from ..functions.versions import current_at, current_at_sql

ELIGIBLE_LEAD_COLUMNS = (
    "lead_id bigint, lead_uuid string, lead_created_at timestamp_ntz, reject_reason string, "
    "purchase_decision string, purchase_date timestamp_ntz, lead_status string, "
    "lead_provider int, state string"
)


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def eligible_lead_rows(leads: DataFrame, params: RunParams) -> DataFrame:
    """Lead versions current at ``as_of``, created since the cut-off, parsed, not excluded."""
    return leads.where(
        f"{current_at_sql(params.as_of)} AND lead_created_at IS NOT NULL "
        f"AND CAST(lead_created_at AS DATE) >= DATE '{LEADS_CREATED_SINCE.isoformat()}' AND parsed IS NOT NULL "
        f"AND (reject_reason IS NULL OR reject_reason NOT IN ({_quoted(EXCLUDED_REJECT_REASONS)}))"
    ).withColumn("state", F.col("parsed.state"))


def eligible_leads(leads: DataFrame, params: RunParams) -> DataFrame:
    return conform(eligible_lead_rows(leads, params), ELIGIBLE_LEAD_COLUMNS)


def current_lead_applications(lead_apps: DataFrame, params: RunParams) -> DataFrame:
    return conform(
        lead_apps.where(current_at(params.as_of)),
        "lead_id bigint, application_number bigint, campaign string",
    )


CREDIT_PULLED_SQL = (
    f"(reject_reason IN ({_quoted(CREDIT_PULL_REJECT_REASONS)}) OR purchase_decision = 'Purchased')"
)
PROVIDER_LABEL_SQL = (
    f"CASE WHEN lead_provider = 1 THEN '{LEAD_PROVIDER_ONE_LABEL}' ELSE '{LEAD_PROVIDER_OTHER_LABEL}' END"
)


def credit_pulled() -> Column:
    return F.expr(CREDIT_PULLED_SQL)


def provider_label() -> Column:
    return F.expr(PROVIDER_LABEL_SQL)


REDIRECTED_SQL = "array_contains(url_events, 'REDIRECT')"
ACCEPTED_SQL = "lead_status = 'Accepted'"


def _flag(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


def lead_detail_rows(leads, lead_apps, apps, params: RunParams) -> DataFrame:
    """One row per eligible lead x scoring run x current link x application row."""
    eligible = eligible_lead_rows(leads, params).select(
        "*", F.explode_outer("underwriting_runs").alias("_scoring_run")
    )
    links = lead_apps.where(current_at(params.as_of)).select(
        F.col("lead_id").alias("_link_lead"), "application_number", "campaign"
    )
    outcomes = apps.select(
        F.col("application_number").alias("_app_number"),
        "loan_funded", "first_payment_default", "first_payment_due",
    )
    linked = eligible.join(links, eligible["lead_id"] == links["_link_lead"], "left")
    # Leads without a current link have a NULL application number.
    joined = left_join_spread_nulls(linked, outcomes, ["application_number"], ["_app_number"],
                                    ["lead_id", "_scoring_run"])
    return joined.selectExpr(
        "lead_id", "lead_uuid", "lead_created_at", "state",
        f"{_flag(CREDIT_PULLED_SQL)} AS credit_report_pulled",
        f"{_flag('purchase_date IS NOT NULL')} AS purchased",
        f"{_flag(REDIRECTED_SQL)} AS redirected",
        f"{_flag(ACCEPTED_SQL)} AS accepted",
        f"{_flag('activity.count_clicked_marketing_url > 0 OR activity.count_clicked_redirect_url > 0')} "
        "AS website_landed",
        "activity.offer_accepted AS offer_accepted",
        f"{PROVIDER_LABEL_SQL} AS lead_provider",
        f"{_flag('campaign IS NOT NULL')} AS dm_offer",
        "application_number", "loan_funded", "first_payment_default", "first_payment_due",
        f"{month_end_sql('lead_created_at')} AS lead_created_month",
    )


def lead_detail(leads, lead_apps, apps, params: RunParams) -> DataFrame:
    return conform(
        lead_detail_rows(leads, lead_apps, apps, params),
        "lead_id bigint, lead_uuid string, lead_created_at timestamp_ntz, state string, "
        "credit_report_pulled int, purchased int, redirected int, accepted int, "
        "website_landed int, offer_accepted int, lead_provider string, dm_offer int, "
        "application_number bigint, loan_funded int, first_payment_default int, "
        "first_payment_due int, lead_created_month date",
    )


FUNNEL_COLUMNS = (
    "lead_created_month date, valid_looks bigint, purchased bigint, funded_count bigint, "
    "loans_due bigint"
)


def lead_funnel_monthly(leads, lead_apps, apps, params: RunParams) -> DataFrame:
    """Credit-pulled looks, purchases, funded loans and loans due by creation month."""
    detail = lead_detail_rows(leads, lead_apps, apps, params).where(F.col("credit_report_pulled") == 1)
    out = detail.groupBy("lead_created_month").agg(
        F.count(F.lit(1)).alias("valid_looks"),
        F.sum("purchased").alias("purchased"),
        F.sum("loan_funded").alias("funded_count"),
        F.sum("first_payment_due").alias("loans_due"),
    )
    return conform(out, FUNNEL_COLUMNS)
