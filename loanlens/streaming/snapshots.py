"""Streaming maintenance of status-archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CORE, RunParams
from ..frames import conform
from ..functions.dates import month_end
from ..functions.numeric import from_units
from ..operators.loan_base import loan_base_rows
from ..operators.receivables import BALANCE_CENTS, BALANCES, PLACEHOLDER_LOAN, receivable_pairs
from ..operators.snapshots import SNAPSHOT_COLUMNS, VERSION_ORDER
from ..sources import Tables
from .tables import latest, read_batches, stream_source, write_batches

FILES_PER_BATCH = 200


def ingest_snapshots(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> None:
    """Copy every archive row, repeats kept, into ``target`` partitioned by month.

    The file sink and its checkpoint make the copy exactly-once: a stopped
    run resumes after its last finished batch, a finished one adds nothing, and
    readers only see files the sink's log has committed.
    """
    rows = stream_source(spark, source_dir, "loan_snapshots", max_files).withColumn("month", month_end("date"))
    query = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("month")
    query.option("path", target).trigger(availableNow=True).start().awaitTermination()


def ingest_summary(spark: SparkSession, target: str) -> DataFrame:
    out = spark.read.parquet(target).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("loan_id").alias("loans")
    )
    return conform(out, "month date, rows bigint, loans bigint")


def merge_month_end_snapshots(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> None:
    """Collect the month-end archive rows; each batch keeps its latest version per loan and day."""
    rows = stream_source(spark, source_dir, "loan_snapshots", max_files).where(
        (F.col("loan_id") != PLACEHOLDER_LOAN) & (F.col("date") == F.last_day("date"))
    )
    write_batches(rows, target, checkpoint, latest_month_ends)


def latest_month_ends(rows: DataFrame) -> DataFrame:
    return latest(rows, ["loan_id", "date"], list(VERSION_ORDER))


def merged_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """One row per loan and month end: the version archived last, in whichever batch it came."""
    return conform(latest_month_ends(read_batches(spark, target, SNAPSHOT_COLUMNS)), SNAPSHOT_COLUMNS)


RECEIVABLE_SUMS = "date date, product string, loan_num bigint, " + ", ".join(f"{c} bigint" for c in BALANCE_CENTS)


def stream_receivables(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, params: RunParams,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Month-end balances per day, product and loan, summed batch by batch from the archive stream.

    Sums of different batches add up, so a row counts however late it arrives.
    """
    tables = Tables(spark, source_dir)
    base = loan_base_rows(tables.applications, tables.duplicate_flags, tables.legacy_loans, CORE, params,
                          keep_product=False)

    def sums(batch: DataFrame) -> DataFrame:
        return add_sums(receivable_pairs(base, batch, tables.business_calendar, params))

    write_batches(stream_source(spark, source_dir, "loan_snapshots", max_files), target, checkpoint, sums)


def add_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "product", "loan_num").agg(*[F.sum(c).alias(c) for c in BALANCE_CENTS])


def receivables_by_month(spark: SparkSession, target: str) -> DataFrame:
    sums = add_sums(read_batches(spark, target, RECEIVABLE_SUMS))
    out = sums.groupBy("date", "product").agg(
        *[from_units(F.sum(c), 2).alias(name) for c, name in zip(BALANCE_CENTS, BALANCES)],
        F.count("loan_num").alias("loans"),
    )
    return conform(
        out,
        "date date, product string, current_principal decimal(38,2), t30dpd_principal decimal(38,2), "
        "t60dpd_principal decimal(38,2), principal decimal(38,2), loans bigint",
    )
