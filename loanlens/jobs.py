"""Entry points: each job takes a Spark session and a source folder.

The folder holds the raw tables as ``<table>.parquet``.  Every job reads them
with their declared schemas.  Query jobs return a lazy DataFrame and nothing
runs until the caller acts on it; stateful jobs (publishing, loading with
quarantine, streams and merges) run their writes when called and return the
resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import CORE, DEFAULT_PARAMS, FPD_BUSINESS_DAY_SHIFT, LOC, PLUS, SNAPSHOT_REPORT_PARAMS, RunParams
from .operators import applications as apl
from .operators import calendar as cal
from .operators import drift as drf
from .operators import draws as drw
from .operators import events as ev
from .operators import leads as ld
from .operators import loan_base as lb
from .operators import models as mdl
from .operators import platform as pf
from .operators import portfolio as pfl
from .operators import quality as qa
from .operators import receivables as rcv
from .operators import retention as ret
from .operators import runoff
from .operators import snapshots as snp
from .plans import analytics as an
from .plans import cohort
from .plans import history as hist
from .plans import publish as pub
from .plans import reconciliation as recon
from .session import configure, run_folder, shared_root
from .sources import Tables
from .sources import copy as src_copy
from .sources import load as src_load
from .sources.schemas import SCHEMAS
from .streaming import feeds as sfeed
from .streaming import snapshots as ssnap
from .streaming import upkeep


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, source_dir)


def _core_base(t: Tables, params=DEFAULT_PARAMS) -> DataFrame:
    return lb.loan_base_rows(t.applications, t.duplicate_flags, t.legacy_loans, CORE, params)


def _loc_base(t: Tables, params=DEFAULT_PARAMS) -> DataFrame:
    return lb.loan_base_rows(t.applications, t.duplicate_flags, t.legacy_loans, LOC, params)


# ------------------------------------------------------------- applications

def application_segments(spark, source_dir):
    return apl.application_segments(_tables(spark, source_dir).applications)


def eligible_applications(spark, source_dir):
    t = _tables(spark, source_dir)
    return apl.eligible_applications(t.applications, t.duplicate_flags, DEFAULT_PARAMS)


def resolve_apr(spark, source_dir):
    t = _tables(spark, source_dir)
    return apl.resolve_apr(t.applications, t.legacy_loans)


def monthly_payment(spark, source_dir):
    return apl.monthly_payment(_tables(spark, source_dir).applications)


def lifecycle_dates(spark, source_dir):
    return apl.lifecycle_dates(_tables(spark, source_dir).applications)


def term_months(spark, source_dir):
    return apl.term_months(_tables(spark, source_dir).applications)


def loan_base_core(spark, source_dir):
    t = _tables(spark, source_dir)
    return lb.loan_base_core(t.applications, t.duplicate_flags, t.legacy_loans, DEFAULT_PARAMS, CORE)


def loan_base_line_of_credit(spark, source_dir):
    t = _tables(spark, source_dir)
    return lb.loan_base_line_of_credit(t.applications, t.duplicate_flags, t.legacy_loans, DEFAULT_PARAMS, LOC)


def loan_base_plus(spark, source_dir):
    t = _tables(spark, source_dir)
    return lb.loan_base_plus(t.applications, t.duplicate_flags, t.legacy_loans, DEFAULT_PARAMS, PLUS)


# ------------------------------------------------------------------- events

def origination_events(spark, source_dir):
    return ev.origination_events(_core_base(_tables(spark, source_dir)), CORE)


def cohort_averages(spark, source_dir):
    """Average APR, term and default rate of each Core cohort."""
    return an.cohort_averages(origination_events(spark, source_dir))


def payoff_events(spark, source_dir):
    return ev.payoff_events(_core_base(_tables(spark, source_dir)))


def charge_off_events(spark, source_dir):
    return ev.charge_off_events(_core_base(_tables(spark, source_dir)))


def refinance_events(spark, source_dir):
    return ev.refinance_events(_core_base(_tables(spark, source_dir)))


def mail_events(spark, source_dir):
    t = _tables(spark, source_dir)
    return ev.mail_events(t.mailings, t.business_calendar, DEFAULT_PARAMS, CORE)


def month_end_calendar(spark, source_dir):
    return rcv.month_end_calendar(_tables(spark, source_dir).business_calendar, DEFAULT_PARAMS)


def aging_buckets(spark, source_dir):
    return rcv.aging_buckets(_tables(spark, source_dir).loan_snapshots)


def receivables_by_loan(spark, source_dir):
    t = _tables(spark, source_dir)
    return rcv.receivables_by_loan(_core_base(t), t.loan_snapshots, t.business_calendar, DEFAULT_PARAMS)


def receivable_events(spark, source_dir):
    t = _tables(spark, source_dir)
    return rcv.receivable_events(_core_base(t), t.loan_snapshots, t.business_calendar, DEFAULT_PARAMS)


def current_draws(spark, source_dir):
    return drw.current_draws(_tables(spark, source_dir).draws, DEFAULT_PARAMS)


def draw_events(spark, source_dir):
    t = _tables(spark, source_dir)
    return drw.draw_events(t.draws, _loc_base(t), DEFAULT_PARAMS)


# -------------------------------------------------------------------- leads

def eligible_leads(spark, source_dir):
    return ld.eligible_leads(_tables(spark, source_dir).leads, DEFAULT_PARAMS)


def current_lead_applications(spark, source_dir):
    return ld.current_lead_applications(_tables(spark, source_dir).lead_applications, DEFAULT_PARAMS)


def lead_detail(spark, source_dir):
    t = _tables(spark, source_dir)
    return ld.lead_detail(t.leads, t.lead_applications, t.applications, DEFAULT_PARAMS)


def lead_funnel_monthly(spark, source_dir):
    t = _tables(spark, source_dir)
    return ld.lead_funnel_monthly(t.leads, t.lead_applications, t.applications, DEFAULT_PARAMS)


# ------------------------------------------------------------------ reports

def report_core(spark, source_dir):
    return cohort.report_core(_tables(spark, source_dir), DEFAULT_PARAMS)


def report_line_of_credit(spark, source_dir):
    return cohort.report_line_of_credit(_tables(spark, source_dir), DEFAULT_PARAMS)


def report_plus(spark, source_dir):
    return cohort.report_plus(_tables(spark, source_dir), DEFAULT_PARAMS)


def report_snapshot(spark, source_dir):
    return cohort.report_snapshot(_tables(spark, source_dir), SNAPSHOT_REPORT_PARAMS)


def report_retention(spark, source_dir):
    t = _tables(spark, source_dir)
    return ret.report_retention(t.applications, t.retention_links, DEFAULT_PARAMS)


def retention_pairs(spark, source_dir):
    t = _tables(spark, source_dir)
    return ret.retention_pairs(t.applications, t.retention_links, DEFAULT_PARAMS)


def retention_report_backfill(spark, source_dir, root=None, first=dt.date(2019, 2, 28), last=DEFAULT_PARAMS.report_date):
    """Publish the retention report of every month end from ``first`` to ``last``, each with its own payoff window.

    Each date has its own folder under ``root`` (a run folder by default), as
    ``publish_monthly_reports`` writes it; returns the rows of all dates there.
    """
    t = _tables(spark, source_dir)
    ends = [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)
            for m in range(first.year * 12 + first.month, last.year * 12 + last.month + 1)]
    reports = ret.retention_reports(t.applications, t.retention_links, [DEFAULT_PARAMS.with_report_date(d) for d in ends])
    return pub.publish_by_date(reports, root or _run_dir(spark, "retention_reports"), "report_retention", ends)


def cohort_rollup_all_products(spark, source_dir):
    return cohort.cohort_rollup_all_products(_tables(spark, source_dir), DEFAULT_PARAMS)


# --------------------------------------------------------- second platform

def snapshot_status_flags(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.snapshot_status_flags(t.loan_snapshots, SNAPSHOT_REPORT_PARAMS.report_date)


def shift_business_days(spark, source_dir):
    return cal.shift_business_days(_tables(spark, source_dir).business_calendar, FPD_BUSINESS_DAY_SHIFT)


def first_payment_default_90(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.first_payment_default_90(
        t.snapshot_applications, t.loan_snapshots, t.installments, t.business_calendar, SNAPSHOT_REPORT_PARAMS
    )


def snapshot_loan_base(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.snapshot_loan_base(
        t.snapshot_applications, t.duplicate_flags, t.loan_snapshots, t.installments,
        t.business_calendar, SNAPSHOT_REPORT_PARAMS,
    )


# ------------------------------------------------------------ status archive

def latest_snapshot_rows(spark, source_dir):
    return snp.latest_versions(_tables(spark, source_dir).loan_snapshots)


def loan_status_intervals(spark, source_dir):
    """Each loan's status history as validity intervals, readable without the archive."""
    return snp.loan_status_intervals(_tables(spark, source_dir).loan_snapshots)


def outcome_conflicts(spark, source_dir):
    """LP loans whose outcome differs between the application table and the archive."""
    t = _tables(spark, source_dir)
    return pfl.outcome_conflicts(t.applications, t.loan_snapshots, DEFAULT_PARAMS.report_date)


def receivables_roll_forward(spark, source_dir):
    """Opening balance, fundings, payments, charge-offs and closing balance per month and product."""
    t = _tables(spark, source_dir)
    return pfl.receivables_roll_forward(t.applications, t.loan_snapshots, DEFAULT_PARAMS.report_date)


def loan_tape(spark, source_dir):
    """Every open loan of all lending books with balance, arrears, rate and maturity."""
    t = _tables(spark, source_dir)
    return pfl.loan_tape(t.applications, t.long_term_applications, t.legacy_loans, t.snapshot_applications,
                         t.loan_snapshots, DEFAULT_PARAMS.report_date)


def snapshot_key_conflicts(spark, source_dir):
    return snp.snapshot_key_conflicts(_tables(spark, source_dir).loan_snapshots)


def late_snapshot_rows(spark, source_dir):
    return snp.late_snapshot_rows(_tables(spark, source_dir).loan_snapshots)


def delinquency_roll_rates(spark, source_dir):
    return snp.delinquency_roll_rates(_tables(spark, source_dir).loan_snapshots)


def aging_distribution(spark, source_dir):
    return snp.aging_distribution(_tables(spark, source_dir).loan_snapshots)


def approx_dpd_quantiles(spark, source_dir):
    return snp.approx_dpd_quantiles(_tables(spark, source_dir).loan_snapshots)


# ----------------------------------------------------------------- analyses

def vintage_curves(spark, source_dir):
    return an.vintage_curves(report_core(spark, source_dir))


def mail_response(spark, source_dir):
    return an.mail_response(_tables(spark, source_dir), DEFAULT_PARAMS)


def portfolio_receivables_trend(spark, source_dir):
    return an.portfolio_receivables_trend(_tables(spark, source_dir), DEFAULT_PARAMS)


def top_campaigns_by_letters(spark, source_dir):
    return an.top_campaigns_by_letters(_tables(spark, source_dir).mailings)


def draw_utilization(spark, source_dir):
    return an.draw_utilization(_tables(spark, source_dir), DEFAULT_PARAMS)


def orphan_draws(spark, source_dir):
    return an.orphan_draws(_tables(spark, source_dir), DEFAULT_PARAMS)


def segment_mix_monthly(spark, source_dir):
    return an.segment_mix_monthly(_tables(spark, source_dir).applications)


def lead_provider_funnel(spark, source_dir):
    return an.lead_provider_funnel(_tables(spark, source_dir), DEFAULT_PARAMS)


def lead_cost_per_funded(spark, source_dir):
    return an.lead_cost_per_funded(lead_provider_funnel(spark, source_dir))


def lead_reject_reasons(spark, source_dir):
    return an.lead_reject_reasons(_tables(spark, source_dir).leads, DEFAULT_PARAMS)


def approx_distinct_leads_by_month(spark, source_dir):
    return an.approx_distinct_leads_by_month(_tables(spark, source_dir).leads)


def attach_lead_funnel(spark, source_dir):
    return an.attach_lead_funnel(_tables(spark, source_dir), DEFAULT_PARAMS)


def retention_curve(spark, source_dir):
    return ret.retention_curve(report_retention(spark, source_dir))


def retention_by_product(spark, source_dir):
    t = _tables(spark, source_dir)
    return ret.retention_by_product(t.applications, t.retention_links)


def refinance_chain_gaps(spark, source_dir):
    t = _tables(spark, source_dir)
    return ret.refinance_chain_gaps(t.applications, t.retention_links)


def snapshot_coverage(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.snapshot_coverage(t.snapshot_applications, t.loan_snapshots, SNAPSHOT_REPORT_PARAMS.report_date)


def installment_delinquency(spark, source_dir):
    return pf.installment_delinquency(_tables(spark, source_dir).installments, DEFAULT_PARAMS.as_of.date())


def snapshot_fpd_by_month(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.snapshot_fpd_by_month(
        t.snapshot_applications, t.loan_snapshots, t.installments, t.business_calendar, SNAPSHOT_REPORT_PARAMS
    )


def rescission_summary(spark, source_dir):
    t = _tables(spark, source_dir)
    return pf.rescission_summary(t.snapshot_applications, t.loan_snapshots)


# -------------------------------------------------------------- data quality

def validate_applications(spark, source_dir, quarantine=None):
    """Quarantine application rows that break a lifecycle rule; returns the quarantined rows."""
    failing = qa.validate_applications(_tables(spark, source_dir).applications)
    quarantine = quarantine or _run_dir(spark, "application_quarantine")
    failing.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def duplicate_flag_audit(spark, source_dir):
    t = _tables(spark, source_dir)
    return qa.duplicate_flag_audit(t.applications, t.duplicate_flags)


def text_value_audit(spark, source_dir):
    return qa.text_value_audit(_tables(spark, source_dir))


# ------------------------------------------------------ report variations

HISTORY_FIRST_REPORT_DATE = dt.date(2019, 1, 31)


def report_reconciliation(spark, source_dir):
    shared_root(spark)  # the cohorts are checkpointed there
    return recon.report_reconciliation(_tables(spark, source_dir), DEFAULT_PARAMS)


def report_as_of_history(spark, source_dir):
    dates = hist.month_ends_between(HISTORY_FIRST_REPORT_DATE, DEFAULT_PARAMS.report_date)
    return hist.report_as_of_history(_tables(spark, source_dir), dates, DEFAULT_PARAMS)


COHORT_REPORTS = {
    "report_core": cohort.report_core,
    "report_line_of_credit": cohort.report_line_of_credit,
    "report_plus": cohort.report_plus,
    "report_snapshot": cohort.report_snapshot,
}


def cohort_report(spark, source_dir, report: str, report_date: dt.date, as_of: dt.datetime):
    """Any of the four cohort reports for a chosen report date and as_of instant."""
    params = RunParams(report_date=report_date, as_of=as_of)
    return COHORT_REPORTS[report](_tables(spark, source_dir), params)


def cohort_report_any_date(spark, source_dir, report_date=dt.date(2019, 6, 30),
                           as_of=dt.datetime(2019, 7, 15)):
    """The four cohort reports at one chosen date, stacked by name with a ``report`` column."""
    out = None
    for name in COHORT_REPORTS:
        part = cohort_report(spark, source_dir, name, report_date, as_of).withColumn("report", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.withColumn("report_date", F.lit(report_date))


# ---------------------------------------------------------- stateful jobs
#
# These jobs keep tables under the session's shared checkpoint folder; each
# call starts a fresh run folder there, runs its stream or merge to
# completion and returns the resulting table.


def _run_dir(spark, name: str) -> str:
    return run_folder(spark, f"loanlens/{name}")


def resume_snapshot_ingest(spark, source_dir, target=None, checkpoint=None):
    """Copy the archive into a month-partitioned table, resumable from its checkpoint."""
    configure(spark)
    run = _run_dir(spark, "snapshot_ingest")
    target = target or f"{run}/table"
    ssnap.ingest_snapshots(spark, source_dir, target, checkpoint or f"{run}/checkpoint")
    return ssnap.ingest_summary(spark, target)


def merge_month_end_snapshots(spark, source_dir, target=None, checkpoint=None):
    configure(spark)
    run = _run_dir(spark, "month_end_snapshots")
    target = target or f"{run}/table"
    ssnap.merge_month_end_snapshots(spark, source_dir, target, checkpoint or f"{run}/checkpoint")
    return ssnap.merged_snapshots(spark, target)


def stream_receivables_by_month(spark, source_dir, target=None, checkpoint=None):
    configure(spark)
    run = _run_dir(spark, "receivables_stream")
    target = target or f"{run}/table"
    ssnap.stream_receivables(spark, source_dir, target, checkpoint or f"{run}/checkpoint", DEFAULT_PARAMS)
    return ssnap.receivables_by_month(spark, target)


def stream_applications_daily(spark, source_dir, target=None, checkpoint=None):
    configure(spark)
    run = _run_dir(spark, "applications_stream")
    target = target or f"{run}/table"
    sfeed.stream_applications_daily(spark, source_dir, target, checkpoint or f"{run}/checkpoint")
    return sfeed.applications_daily(spark, target)


def stream_draw_events(spark, source_dir, target=None, checkpoint=None):
    configure(spark)
    run = _run_dir(spark, "draws_stream")
    target = target or f"{run}/table"
    sfeed.stream_draw_versions(spark, source_dir, target, checkpoint or f"{run}/checkpoint")
    return sfeed.streamed_draw_events(spark, source_dir, target, DEFAULT_PARAMS)


def lead_version_history(spark, source_dir, target=None, checkpoint=None):
    configure(spark)
    run = _run_dir(spark, "lead_history")
    target = target or f"{run}/table"
    sfeed.lead_version_history(spark, source_dir, target, checkpoint or f"{run}/checkpoint", DEFAULT_PARAMS)
    return sfeed.lead_history(spark, target)


def stream_lead_funnel(spark, source_dir, work=None):
    configure(spark)
    work = work or _run_dir(spark, "lead_funnel_stream")
    sfeed.stream_lead_funnel(spark, source_dir, work, DEFAULT_PARAMS)
    return sfeed.streamed_lead_funnel(spark, work)


def publish_monthly_reports(spark, source_dir, root=None, params=DEFAULT_PARAMS,
                            snapshot_params=SNAPSHOT_REPORT_PARAMS):
    """Publish the five reports for one report date under ``root`` (a run folder by default)."""
    configure(spark)
    root = root or _run_dir(spark, "reports")
    return pub.publish_monthly_reports(spark, source_dir, root, params, snapshot_params)


def load_sources(spark, source_dir, quarantine=None):
    """Schema-check the twelve tables, quarantine rows missing required values, summarise the rest."""
    configure(spark)
    quarantine = quarantine or _run_dir(spark, "quarantine")
    src_load.write_quarantine(spark, source_dir, quarantine)
    return src_load.source_summary(spark, source_dir)


def copy_sources(spark, source_dir, target=None):
    """Copy all source tables to ``target`` (a run folder by default), comparing every row."""
    configure(spark)
    return src_copy.copy_sources(spark, source_dir, target or _run_dir(spark, "copy"))


def snapshot_table_upkeep(spark, source_dir, appends=50):
    """Load the archive in the order it was written, in many small appends, then merge its files by month."""
    t = _tables(spark, source_dir)
    table = upkeep.MonthlyTable(spark, _run_dir(spark, "status_table"), SCHEMAS["loan_snapshots"])
    upkeep.append_in_order(table, t.loan_snapshots, "archived_at", appends)
    return upkeep.maintain(table, reading_seconds=0)  # nobody else reads a new run folder


# ------------------------------------------------------------------- models

def fpd_risk_model(spark, source_dir):
    return mdl.fpd_risk_model(_tables(spark, source_dir).applications)


# The default model learns from loans funded before this day.
DRIFT_BASE_BEFORE = dt.date(2019, 7, 1)


def application_drift(spark, source_dir):
    """How far each month's funded loans have moved from those the default model learned from."""
    apps = _tables(spark, source_dir).applications
    return drf.application_drift(apps, DRIFT_BASE_BEFORE, DRIFT_BASE_BEFORE, DEFAULT_PARAMS.report_date)


def payoff_timing_model(spark, source_dir):
    t = _tables(spark, source_dir)
    return mdl.payoff_timing_model(t.applications, t.loan_snapshots, DEFAULT_PARAMS.report_date)


BACKTEST_ORIGIN = dt.date(2019, 2, 28)
# Loans funded before this day are over 36 months old on the origin.
OLD_LOANS_BEFORE = dt.date(2016, 2, 28)


def payoff_timing_backtest(spark, source_dir):
    """Payoffs and charge-offs forecast a year ago beside those that followed."""
    return mdl.payoff_timing_backtest(_tables(spark, source_dir).applications, BACKTEST_ORIGIN)


def payoff_timing_calibration(spark, source_dir):
    """How often last year's forecasts of a stated chance came true, over both loan books."""
    t = _tables(spark, source_dir)
    both = t.applications.unionByName(t.long_term_applications)
    return mdl.payoff_timing_calibration(both, BACKTEST_ORIGIN, OLD_LOANS_BEFORE)


def charge_off_forecast(spark, source_dir):
    """Expected lifetime charge-offs of each funding month and product."""
    return mdl.charge_off_forecast(_tables(spark, source_dir).applications, DEFAULT_PARAMS.report_date)


def principal_runoff_forecast(spark, source_dir):
    """Principal of today's and last year's LP loans that will still be owed at the next twelve month ends."""
    t, today = _tables(spark, source_dir), DEFAULT_PARAMS.report_date
    shared_root(spark)  # the cohorts' balances are checkpointed there
    return runoff.principal_runoff_forecast(t.applications, t.loan_snapshots, [BACKTEST_ORIGIN, today], today)


def borrower_loan_chains(spark, source_dir):
    configure(spark)
    shared_root(spark)  # the chains are checkpointed there
    return ret.borrower_loan_chains(_tables(spark, source_dir).retention_links)


def bitemporal_overlaps(spark, source_dir):
    return qa.bitemporal_overlaps(_tables(spark, source_dir))
