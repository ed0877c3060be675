"""Streaming versions of the application, draw and lead jobs.

Each job runs a checkpointed stream over all files that are there and leaves
batches from which the reader beside it builds the result, equal to the batch
job on the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..config import LOC, RunParams
from ..frames import conform
from ..functions import segments as seg
from ..functions.dates import month_end
from ..functions.numeric import cents, from_units
from ..functions.versions import current_at
from ..operators.draws import draw_events
from ..operators.leads import FUNNEL_COLUMNS, lead_funnel_monthly
from ..operators.loan_base import loan_base_rows
from ..sources import Tables
from ..sources.published import child_names, current_folder, publish, read_published
from ..sources.schemas import DRAWS, LEAD_APPLICATIONS, LEADS
from .tables import finished_batches, latest, read_batches, stream_source, write_batches

FILES_PER_BATCH = 200


# ------------------------------------------------------------- applications

DAILY_SUMS = "day date, product string, applications bigint, funded bigint, funded_cents bigint"


def stream_applications_daily(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> None:
    """Applications, fundings and funded amount per day and product, counted batch by batch."""
    funded = F.col("loan_funded") == 1

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            F.to_date("applicant_transaction_datetime").alias("day"),
            seg.product_of_state("state_code").alias("product"),
        ).agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum(F.when(funded, 1).otherwise(0)).alias("funded"),
            F.sum(F.when(funded, cents(F.col("loan_actual_amount")))).alias("funded_cents"),
        )

    write_batches(stream_source(spark, source_dir, "applications", max_files), target, checkpoint, count)


def applications_daily(spark: SparkSession, target: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("applications", "funded", "funded_cents")]
    out = read_batches(spark, target, DAILY_SUMS).groupBy("day", "product").agg(*sums)
    out = out.withColumn("funded_amount", from_units(F.col("funded_cents"), 2))
    return conform(out, "day date, product string, applications bigint, funded bigint, funded_amount decimal(38,2)")


# -------------------------------------------------------------------- draws

def _latest_draws(versions: DataFrame) -> DataFrame:
    """One row per draw version; a re-sent one that has since ended wins over its open copy."""
    return latest(versions, ["draw_id", "asserted_from"], ["asserted_to"])


def stream_draw_versions(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> None:
    """Collect the versions of the draws change feed."""
    write_batches(stream_source(spark, source_dir, "draws", max_files), target, checkpoint, _latest_draws)


def streamed_draw_events(spark: SparkSession, source_dir: str, target: str, params: RunParams) -> DataFrame:
    """Later-draw totals by the versions that count now; a superseded one no longer does."""
    tables = Tables(spark, source_dir)
    lines = loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, LOC, params)
    return draw_events(_latest_draws(read_batches(spark, target, DRAWS)), lines, params)


# -------------------------------------------------------------------- leads

# What collected leads are sorted by.
LEAD_MONTH = "_created_month"
LEADS_BY_MONTH = StructType([*LEADS.fields, StructField(LEAD_MONTH, DateType())])

LEAD_HISTORY_COLUMNS = (
    "lead_id bigint, asserted_from timestamp_ntz, lead_status string, purchase_decision string, "
    "asserted_to timestamp_ntz, is_current boolean"
)


def _latest_leads(rows: DataFrame) -> DataFrame:
    order = ["asserted_to", "lead_status", "purchase_decision", "is_current"]
    return latest(rows, ["lead_id", "asserted_from"], order)


def lead_version_history(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, params: RunParams,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Collect lead versions, one per lead and start of assertion."""
    rows = stream_source(spark, source_dir, "leads", max_files).select(
        "lead_id", "asserted_from", "lead_status", "purchase_decision", "asserted_to",
        current_at(params.as_of).alias("is_current"),
    )
    write_batches(rows, target, checkpoint, _latest_leads)


def lead_history(spark: SparkSession, target: str) -> DataFrame:
    return conform(_latest_leads(read_batches(spark, target, LEAD_HISTORY_COLUMNS)), LEAD_HISTORY_COLUMNS)


def _by_month(leads: DataFrame) -> DataFrame:
    return leads.withColumn(LEAD_MONTH, month_end("lead_created_at")).sortWithinPartitions(LEAD_MONTH)


def stream_lead_funnel(
    spark: SparkSession, source_dir: str, work: str, params: RunParams, max_files: int = FILES_PER_BATCH
) -> list[dt.date]:
    """Keep the monthly lead funnel current while leads and links stream in; return the months renewed.

    Both streams collect their rows, repeats kept, leads in order of their
    creation month, so that others are passed over when reading.  Only months with new leads, or with leads that have new links, are
    computed again; each is replaced in one step.  The batches counted so far are
    noted last, so a run that stops before repeats the same months.
    """
    streams = ("leads", "lead_applications")
    for name in streams:
        rows = stream_source(spark, source_dir, name, max_files)
        write_batches(rows, f"{work}/{name}", f"{work}/checkpoints/{name}", _by_month if name == "leads" else lambda batch: batch)
    leads = read_batches(spark, f"{work}/leads", LEADS_BY_MONTH)
    links = read_batches(spark, f"{work}/lead_applications", LEAD_APPLICATIONS)

    counted = f"{work}/counted"
    known = {r.stream: r.batches for r in read_published(spark, counted).collect()} if current_folder(spark, counted) else {}
    batches = {name: finished_batches(spark, f"{work}/{name}") for name in streams}
    new = {name: [b for b in held if b not in known.get(name, [])] for name, held in batches.items()}
    new_leads = read_batches(spark, f"{work}/leads", LEADS_BY_MONTH, new["leads"])
    new_links = read_batches(spark, f"{work}/lead_applications", LEAD_APPLICATIONS, new["lead_applications"])
    linked = leads.join(new_links.select("lead_id").distinct(), "lead_id", "left_semi")
    touched = new_leads.select(LEAD_MONTH).unionByName(linked.select(LEAD_MONTH)).distinct()
    months = sorted(r[0] for r in touched.where(F.col(LEAD_MONTH).isNotNull()).collect())
    if months:
        own = leads.where(F.col(LEAD_MONTH).isin(months)).drop(LEAD_MONTH)
        funnel = lead_funnel_monthly(own, links, Tables(spark, source_dir).applications, params)
        found = {r.lead_created_month: r for r in funnel.collect()}  # one row per month
        for renewed in months:
            rows = [found[renewed]] if renewed in found else []
            publish(spark.createDataFrame(rows, FUNNEL_COLUMNS).coalesce(1), f"{work}/funnel/{renewed.isoformat()}")
    if any(new.values()):
        publish(spark.createDataFrame(list(batches.items()), "stream string, batches array<string>").coalesce(1), counted)
    return months


def streamed_lead_funnel(spark: SparkSession, work: str) -> DataFrame:
    folders = [current_folder(spark, f"{work}/funnel/{m}") for m in child_names(spark, f"{work}/funnel")]
    rows = spark.read.schema(FUNNEL_COLUMNS).parquet(*filter(None, folders)) if any(folders) else spark.createDataFrame([], FUNNEL_COLUMNS)
    return conform(rows, FUNNEL_COLUMNS)
