"""Publish the five reports of one report date.

Each report and report date has a folder of its own, which readers only ever
see whole: a run writes new files and switches to them in one step.  An empty
report replaces the old rows like any other, and a run that stops in between
leaves what was published before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunParams
from ..frames import conform
from ..operators.retention import report_retention
from ..sources import Tables
from ..sources.load import check_schema
from ..sources.published import child_names, current_folder, publish, read_published
from ..sources.schemas import SCHEMAS
from . import cohort

REPORTS = ("report_core", "report_line_of_credit", "report_plus", "report_snapshot", "report_retention")


def build_report(tables: Tables, name: str, params: RunParams, snapshot_params: RunParams) -> DataFrame:
    if name == "report_core":
        return cohort.report_core(tables, params)
    if name == "report_line_of_credit":
        return cohort.report_line_of_credit(tables, params)
    if name == "report_plus":
        return cohort.report_plus(tables, params)
    if name == "report_snapshot":
        return cohort.report_snapshot(tables, snapshot_params)
    return report_retention(tables.applications, tables.retention_links, params)


def report_folder(root: str, name: str, report_date: dt.date) -> str:
    return f"{root}/{name}/report_date={report_date.isoformat()}"


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All published dates of one report, with their ``report_date``."""
    dates = [d for d in child_names(spark, f"{root}/{name}") if d.startswith("report_date=")]
    folders = [f for d in dates if (f := current_folder(spark, f"{root}/{name}/{d}"))]
    if not folders:
        raise FileNotFoundError(f"no date of {name} is published at {root}")
    return spark.read.parquet(*folders)


def publish_by_date(reports: DataFrame, root: str, name: str, dates: list[dt.date]) -> DataFrame:
    """Publish one report's rows of several dates (``report_date``), each date in its own folder.

    The rows are worked out once; a date without rows is published empty.
    """
    rows = reports.checkpoint()
    for date in dates:
        publish(rows.where(F.col("report_date") == F.lit(date)), report_folder(root, name, date))
    return read_report(reports.sparkSession, root, name).select(*reports.columns)


def publish_monthly_reports(
    spark: SparkSession, source_dir: str, root: str, params: RunParams, snapshot_params: RunParams
) -> DataFrame:
    """Compute and publish the five reports; one summary row per report."""
    for table in SCHEMAS:
        check_schema(spark, source_dir, table)
    tables = Tables(spark, source_dir)
    summaries = []
    for name in REPORTS:
        p = snapshot_params if name == "report_snapshot" else params
        report = build_report(tables, name, params, snapshot_params).withColumn("report_date", F.lit(p.report_date))
        folder = report_folder(root, name, p.report_date)
        publish(report, folder)
        published = read_published(spark, folder)
        summaries.append(
            published.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(p.report_date).alias("report_date"), "row_count"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return conform(out, "report string, report_date date, row_count bigint")
