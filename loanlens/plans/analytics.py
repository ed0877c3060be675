"""Portfolio analyses built on the reports and their building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CORE, LOC, RunParams
from ..frames import conform
from ..functions import segments as seg
from ..functions.dates import month_end
from ..functions.numeric import cents, from_units, half_up_quotient
from ..functions.versions import current_at
from ..operators import events as ev
from ..operators.draws import later_draws
from ..operators.leads import credit_pulled, eligible_lead_rows, provider_label
from ..operators.loan_base import loan_base_rows
from ..operators.quality import normalized_text
from ..operators.receivables import receivable_pairs
from ..sources import Tables
from . import cohort


def _running_sum(col: str, partition: list[str], order: str):
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(F.coalesce(F.col(col), F.lit(0))).over(w)


def vintage_curves(report: DataFrame) -> DataFrame:
    """Cumulative payoffs and charge-offs and principal per funding month and month on book.

    Windows are partitioned by funding month and hold one row per month on
    book, so each is bounded by the report's horizon.  A row also stands for
    the months since the row before it, in which nothing happened.
    """
    known = F.col("trans_month").isNotNull()
    by_month = report.where(F.col("funding_month").isNotNull()).groupBy("funding_month", "trans_month").agg(
        F.sum("total_loans").alias("_loans"),
        F.sum("total_amount_funded").alias("_funded"),
        F.sum(F.when(known, F.col("total_paid_off"))).alias("_paid"),
        F.sum(F.when(known, F.col("total_charge_off"))).alias("_charged"),
        F.sum("total_principal").alias("_principal"),
    )
    vintage = Window.partitionBy("funding_month")
    in_order = vintage.orderBy(F.col("trans_month").asc_nulls_first())
    rows = by_month.select(
        "funding_month", "trans_month", "_principal",
        F.coalesce(F.sum("_loans").over(vintage), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("_funded").over(vintage), F.lit(0)).alias("funded_amount"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("_paid", "_charged")],
        _running_sum("_paid", ["funding_month"], "trans_month").alias("cum_paid_off"),
        _running_sum("_charged", ["funding_month"], "trans_month").alias("cum_charge_off"),
        F.greatest(F.lag("trans_month").over(in_order) + 1, F.lit(1)).alias("_from"),
        F.when(F.lead(F.lit(1)).over(in_order).isNull(), F.greatest("trans_month", F.lit(1)))
        .otherwise(F.col("trans_month")).alias("_to"),
    )
    months = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to"))
    grid = rows.select("*", F.explode(months).alias("k"))
    quiet = F.col("k") < F.col("trans_month")
    out = grid.select(
        "funding_month", "k", "loans", "funded_amount",
        (F.col("cum_paid_off") - F.when(quiet, F.col("_paid")).otherwise(0)).alias("cum_paid_off"),
        (F.col("cum_charge_off") - F.when(quiet, F.col("_charged")).otherwise(0)).alias("cum_charge_off"),
        F.when(F.col("k") == F.col("trans_month"), F.coalesce("_principal", F.lit(0))).otherwise(0).alias("principal"),
    )
    return conform(
        out,
        "funding_month date, k int, loans bigint, funded_amount decimal(38,2), cum_paid_off bigint, "
        "cum_charge_off bigint, principal decimal(38,2)",
    )


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    return joined.select(
        *[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


def mail_response(tables: Tables, params: RunParams) -> DataFrame:
    """Direct-mail applications and fundings per thousand letters."""
    letters = ev.mail_letters(
        tables.mailings, tables.business_calendar, params, CORE.mail_cutoff_days, CORE.named_states
    ).groupBy("app_month", "product").agg(F.sum("total_letters").alias("letters"))
    apps = tables.applications
    dm = apps.where(
        (seg.channel_source("customer_type") == "DM")
        & (F.to_date("applicant_transaction_datetime") <= F.lit(params.report_date))
    )
    responses = dm.groupBy(
        month_end("applicant_transaction_datetime").alias("app_month"),
        seg.product_of_state("state_code").alias("product"),
    ).agg(
        F.count(F.lit(1)).alias("dm_apps"),
        F.sum(F.when(F.col("loan_funded") == 1, 1).otherwise(0)).alias("dm_funded"),
    )
    joined = _null_safe_full_join(letters, responses, ["app_month", "product"])
    dm_apps = F.coalesce(F.col("dm_apps"), F.lit(0))
    rate = F.when(
        F.col("letters").isNotNull() & (F.col("letters") != 0),
        from_units(half_up_quotient(dm_apps * F.lit(100_000), F.col("letters")), 2),
    )
    out = joined.select(
        "app_month", "product", "letters", dm_apps.alias("dm_apps"),
        F.coalesce(F.col("dm_funded"), F.lit(0)).alias("dm_funded"), rate.alias("apps_per_thousand"),
    )
    return conform(
        out,
        "app_month date, product string, letters bigint, dm_apps bigint, dm_funded bigint, "
        "apps_per_thousand decimal(38,2)",
    )


PORTFOLIO_COLUMNS = (
    "date date, product string, current_principal decimal(38,2), t30dpd_principal decimal(38,2), "
    "t60dpd_principal decimal(38,2), principal decimal(38,2), loans bigint"
)


def portfolio_receivables(pairs: DataFrame) -> DataFrame:
    out = pairs.groupBy("date", "product").agg(
        from_units(F.sum("current_cents"), 2).alias("current_principal"),
        from_units(F.sum("t30dpd_cents"), 2).alias("t30dpd_principal"),
        from_units(F.sum("t60dpd_cents"), 2).alias("t60dpd_principal"),
        from_units(F.sum("principal_cents"), 2).alias("principal"),
        F.countDistinct("loan_num").alias("loans"),
    )
    return conform(out, PORTFOLIO_COLUMNS)


def portfolio_receivables_trend(tables: Tables, params: RunParams) -> DataFrame:
    """Month-end LP receivables of every product under the Core rules."""
    base = loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, CORE, params,
                          keep_product=False)
    return portfolio_receivables(receivable_pairs(base, tables.loan_snapshots, tables.business_calendar, params))


def top_campaigns_by_letters(mailings: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` campaigns by letters in each calendar year (ties by campaign)."""
    per = (
        mailings.where(F.col("campaign").isNotNull() & F.col("mailed").isNotNull())
        .groupBy(F.year("offer_date").alias("year"), "campaign")
        .agg(F.sum("mailed").alias("letters"))
    )
    w = Window.partitionBy("year").orderBy(F.col("letters").desc(), F.col("campaign").asc())
    out = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return conform(out, "year int, rank int, campaign string, letters bigint")


def _later_draws_by_line(tables: Tables, params: RunParams) -> DataFrame:
    return later_draws(tables.draws, params).groupBy("loan_pro_loan_id").agg(
        F.sum(cents(F.col("draw_amount"))).alias("_later_cents"),
        F.count(F.lit(1)).alias("_draws"),
        F.min("draw_effective_date").alias("_first"),
        F.max("draw_effective_date").alias("_last"),
    )


def _loc_base(tables: Tables, params: RunParams) -> DataFrame:
    return loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, LOC, params)


def draw_utilization(tables: Tables, params: RunParams) -> DataFrame:
    """Approved line, initial and later draws, and the share of the line drawn."""
    lines = _loc_base(tables, params).where((F.col("loan_funded") == 1) & F.col("loan_num").isNotNull())
    draws = _later_draws_by_line(tables, params)
    joined = lines.join(draws, lines["loan_num"] == draws["loan_pro_loan_id"], "left")
    later = F.coalesce(F.col("_later_cents"), F.lit(0))
    line = cents(F.col("line_amount"))
    drawn = cents(F.col("loan_amount")) + later
    util = F.when(line.isNotNull() & (line != 0), from_units(half_up_quotient(drawn * F.lit(10_000), line), 4))
    out = joined.select(
        "loan_num", "line_amount", F.col("loan_amount").alias("initial_draw_amount"),
        from_units(later, 2).alias("later_draws"), util.alias("utilization"),
    )
    return conform(
        out,
        "loan_num bigint, line_amount decimal(18,2), initial_draw_amount decimal(18,2), "
        "later_draws decimal(38,2), utilization decimal(38,4)",
    )


def orphan_draws(tables: Tables, params: RunParams) -> DataFrame:
    """Current funded later draws whose line is not in the line-of-credit loan base."""
    known_lines = _loc_base(tables, params).where(F.col("loan_num").isNotNull()).select(
        F.col("loan_num").alias("loan_pro_loan_id")
    )
    orphans = _later_draws_by_line(tables, params).join(known_lines, "loan_pro_loan_id", "left_anti")
    elsewhere = (
        tables.applications.where(F.col("loan_num").isNotNull())
        .select(F.col("loan_num").alias("loan_pro_loan_id"))
        .distinct()
        .withColumn("known_elsewhere", F.lit(True))
    )
    out = orphans.join(elsewhere, "loan_pro_loan_id", "left").select(
        "loan_pro_loan_id", F.col("_draws").alias("draws"), from_units(F.col("_later_cents"), 2).alias("amount"),
        F.col("_first").alias("first_draw"), F.col("_last").alias("last_draw"),
        F.coalesce(F.col("known_elsewhere"), F.lit(False)).alias("known_elsewhere"),
    )
    return conform(
        out,
        "loan_pro_loan_id bigint, draws bigint, amount decimal(38,2), first_draw date, last_draw date, "
        "known_elsewhere boolean",
    )


def segment_mix_monthly(apps: DataFrame) -> DataFrame:
    funded = F.col("loan_funded") == 1
    out = apps.groupBy(
        month_end("applicant_transaction_datetime").alias("app_month"),
        seg.product_of_state("state_code").alias("product"),
        seg.cust_type_two_way("previous_customer").alias("cust_type"),
        seg.channel_source("customer_type").alias("source"),
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.when(funded, 1).otherwise(0)).alias("funded"),
        from_units(F.sum(F.when(funded, cents(F.col("loan_actual_amount")))), 2).alias("funded_amount"),
    )
    return conform(
        out,
        "app_month date, product string, cust_type string, source string, applications bigint, "
        "funded bigint, funded_amount decimal(38,2)",
    )


# --------------------------------------------------------------------- leads

def lead_provider_funnel(tables: Tables, params: RunParams) -> DataFrame:
    """Funnel and spend per creation month and provider, one count per lead version.

    A lead is funded when any current link's application is funded; that flag
    is reduced to one row per lead before joining, so nothing multiplies.
    """
    links = tables.lead_applications.where(current_at(params.as_of)).select("lead_id", "application_number")
    outcomes = tables.applications.select("application_number", "loan_funded")
    funded = (
        links.join(outcomes, "application_number")
        .groupBy("lead_id")
        .agg(F.max(F.when(F.col("loan_funded") == 1, 1).otherwise(0)).alias("_funded"))
    )
    leads = eligible_lead_rows(tables.leads, params).join(funded, "lead_id", "left")
    purchased = F.col("purchase_date").isNotNull()
    out = leads.groupBy(
        month_end("lead_created_at").alias("lead_created_month"), provider_label().alias("lead_provider")
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum(F.when(credit_pulled(), 1).otherwise(0)).alias("credit_pulled"),
        F.sum(F.when(purchased, 1).otherwise(0)).alias("purchased"),
        F.sum(F.coalesce(F.col("_funded"), F.lit(0))).alias("funded"),
        F.coalesce(from_units(F.sum(F.when(purchased, cents(F.col("purchase_price")))), 2), F.lit(0)).alias("spend"),
    )
    return conform(
        out,
        "lead_created_month date, lead_provider string, leads bigint, credit_pulled bigint, "
        "purchased bigint, funded bigint, spend decimal(38,2)",
    )


def lead_cost_per_funded(provider_funnel: DataFrame) -> DataFrame:
    per = provider_funnel.groupBy("lead_created_month").agg(
        F.sum("spend").alias("spend"), F.sum("funded").alias("funded")
    )
    cost = F.when(
        F.col("funded") != 0, from_units(half_up_quotient(cents(F.col("spend")), F.col("funded")), 2)
    )
    return conform(
        per.withColumn("cost_per_funded", cost),
        "lead_created_month date, spend decimal(38,2), funded bigint, cost_per_funded decimal(38,2)",
    )


def lead_reject_reasons(leads: DataFrame, params: RunParams) -> DataFrame:
    rows = leads.where(
        current_at(params.as_of) & F.col("reject_reason").isNotNull() & F.col("lead_created_at").isNotNull()
    )
    out = rows.groupBy(
        month_end("lead_created_at").alias("lead_created_month"),
        normalized_text(F.col("reject_reason")).alias("reason_key"),
    ).agg(F.count(F.lit(1)).alias("leads"), F.countDistinct("reject_reason").alias("spellings"))
    return conform(out, "lead_created_month date, reason_key string, leads bigint, spellings bigint")


def approx_distinct_leads_by_month(leads: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lead uuids (case ignored) per creation month."""
    out = (
        leads.where(F.col("lead_created_at").isNotNull())
        .groupBy(month_end("lead_created_at").alias("lead_created_month"))
        .agg(F.approx_count_distinct(F.lower("lead_uuid"), relative_error).alias("distinct_leads"))
    )
    return conform(out, "lead_created_month date, distinct_leads double")


def attach_lead_funnel(tables: Tables, params: RunParams) -> DataFrame:
    """Each funnel month and whether a qualifying Core cohort row exists for it."""
    cohorts = cohort.core_cohorts(tables, params)
    landing = (
        cohorts.where(
            (F.col("cust_type") == "New") & (F.col("loan_type") == "base loan") & (F.col("source") == "Lead")
            & (F.col("trans_month") == 1) & (F.col("state_adj") == "Non-CSO")
            & (F.col("funding_month") == F.col("app_month"))
        )
        .select(F.col("app_month").alias("lead_created_month"))
        .distinct()
        .withColumn("attached", F.lit(True))
    )
    funnel = cohort.lead_funnel(tables, params)
    out = funnel.join(landing, "lead_created_month", "left").select(
        "lead_created_month", "valid_looks", F.coalesce(F.col("attached"), F.lit(False)).alias("attached")
    )
    return conform(out, "lead_created_month date, valid_looks bigint, attached boolean")


def cohort_averages(originations: DataFrame) -> DataFrame:
    """Averages of the funded loans of each cohort; APR and default rate are weighted by amount.

    A loan whose value or amount is unknown is left out of that average.
    """
    def weighted(product: str) -> Column:
        known = F.when(F.col(product).isNotNull(), F.col("loan_amount"))
        return F.try_divide(F.sum(product).cast("double"), F.sum(known).cast("double"))

    keys = ["app_month", "funding_month", "cust_type", "loan_type", "state_adj", "source"]
    out = originations.where("loan_funded = 1").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("amount_funded"),
        weighted("loan_apr").alias("avg_apr"),
        F.avg("loan_term_months").alias("avg_term_months"),
        weighted("loan_fpd").alias("default_rate"),
    )
    return conform(
        out,
        "app_month date, funding_month date, cust_type string, loan_type string, state_adj string, source string, "
        "loans bigint, amount_funded decimal(38,2), avg_apr double, avg_term_months double, default_rate double",
    )
