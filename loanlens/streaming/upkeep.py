"""A table by month that grows by many small appends, and the upkeep that keeps it fast to read.

Every append writes a folder ``load=<number>`` with one folder per month in it.
Upkeep merges the months that were appended to since the last merge into a
folder of its own, named after the last append it covers.  A folder counts once
Spark has marked it as finished, so a stop at any point changes no rows.  The
rows of a month are those of its latest merge and of all later appends.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.dates import month_end
from ..session import run_folder
from ..sources.published import child_names, delete_folder, folder_size, path_exists

LOAD, MONTH, MERGED, FINISHED = "load=", "month=", "-merged", "_SUCCESS"
# Merged files hold at least this much, unless their month has less.
FILE_BYTES = 256 << 20


class MonthlyTable:
    """Rows partitioned by the month of a date column that is never null.

    One writer appends and one maintains the table; both may work at the same
    time.  Only folders that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, date: str = "date") -> None:
        self.spark, self.path, self.schema, self.date = spark, path, schema, date
        self.made: set[str] = set()
        # Months of folders that a merge replaced, and when.
        self.replaced: dict[str, float] = {}

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.withColumn("month", month_end(self.date)).write.partitionBy("month").parquet(f"{self.path}/{folder}")
        self.made.add(folder)

    def _loads(self) -> list[str]:
        return [n for n in child_names(self.spark, self.path) if n.startswith(LOAD)]

    def _finished(self) -> list[str]:
        """Finished folders in the order of their appends; a merge follows the last append it covers."""
        return [n for n in self._loads() if path_exists(self.spark, f"{self.path}/{n}/{FINISHED}")]

    def current(self, finished: list[str] | None = None) -> dict[str, list[str]]:
        """Per month the folders that hold its rows now."""
        months: dict[str, list[str]] = defaultdict(list)
        for folder in self._finished() if finished is None else finished:
            for month in child_names(self.spark, f"{self.path}/{folder}"):
                if month.startswith(MONTH):
                    if MERGED in folder:
                        months[month].clear()
                    months[month].append(f"{folder}/{month}")
        return dict(months)

    def read(self, current: dict[str, list[str]] | None = None) -> DataFrame:
        """All rows appended by now; later appends and merges do not change what this frame reads."""
        months = self.current() if current is None else current
        paths = [f"{self.path}/{folder}" for folders in months.values() for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> None:
        last = max((int(n.removeprefix(LOAD).split("-")[0]) for n in self._loads()), default=0)
        self._write(rows.select(*self.schema.names), f"{LOAD}{last + 1:010d}")

    def merge(self) -> None:
        """Merge the months that were appended to since the last merge and have several files."""
        finished = self._finished()
        merges = [n for n in finished if MERGED in n]
        recent = finished[finished.index(merges[-1]) + 1 :] if merges else finished
        months = {m: folders for m, folders in self.current(finished).items()
                  if folders[-1].split("/")[0] in recent and len(self._files(folders)) > 1}
        if not months:
            return
        number = F.lit(1)
        for month, folders in months.items():
            size = sum(folder_size(self.spark, f"{self.path}/{folder}") for folder in folders)
            if size >= 2 * FILE_BYTES:
                number = F.when(month_end(self.date) == F.lit(_day(month)), size // FILE_BYTES).otherwise(number)
        part = F.pmod(F.xxhash64(*self.schema.names), number)
        attempt = sum(n.startswith(recent[-1] + MERGED) for n in self._loads())
        self._write(self.read(months).repartition(month_end(self.date), part), f"{recent[-1]}{MERGED}{attempt:03d}")
        self.replaced |= {folder: time.monotonic() for folders in months.values() for folder in folders}

    def _files(self, folders: list[str]) -> list[str]:
        return [n for f in folders for n in child_names(self.spark, f"{self.path}/{f}") if n.endswith(".parquet")]

    def file_counts(self) -> dict[str, int]:
        """Per month the number of data files that a reader opens."""
        return {month: len(self._files(folders)) for month, folders in self.current().items()}

    def delete_replaced(self, reading_seconds: float) -> None:
        """Delete files that were replaced at least ``reading_seconds`` ago, the longest time that a reader takes."""
        due = [f for f, since in self.replaced.items() if time.monotonic() - since >= reading_seconds]
        for folder in due:
            if folder.split("/")[0] in self.made:
                delete_folder(self.spark, f"{self.path}/{folder}")
            del self.replaced[folder]


def _day(month: str) -> dt.date:
    return dt.date.fromisoformat(month.removeprefix(MONTH))


def append_in_order(table: MonthlyTable, rows: DataFrame, order: str, appends: int) -> None:
    """Append rows in equal spans of the timestamp ``order``, as they would have arrived.

    The rows are sorted into their spans in one pass, so that each append reads only its own.
    """
    first, last = rows.agg(F.min(order), F.max(order)).first()
    first, last = first or dt.datetime(1970, 1, 1), last or dt.datetime(1970, 1, 1)
    starts = [f"TIMESTAMP_NTZ '{first + (last - first) * n / appends}'" for n in range(1, appends)]
    span = " + ".join(["0", *(f"CAST({order} >= {start} AS INT)" for start in starts)])
    staged = run_folder(table.spark, "appends")
    rows.withColumn("_span", F.expr(f"coalesce({span}, 0)")).write.partitionBy("_span").parquet(staged)
    spans = table.spark.read.schema(StructType([*rows.schema.fields, StructField("_span", IntegerType())])).parquet(staged)
    for number in range(appends):
        table.append(spans.where(F.col("_span") == number))


def maintain(table: MonthlyTable, reading_seconds: float = 24 * 3600) -> DataFrame:
    """Merge, delete what no reader needs any more, and return rows and files per month, before and after."""
    before = table.file_counts()
    table.merge()
    table.delete_replaced(reading_seconds)
    after = table.file_counts()
    files = [(_day(month), before.get(month, 0), number) for month, number in after.items()]
    counted = table.spark.createDataFrame(files, "month date, files_before bigint, files_after bigint")
    rows = table.read().groupBy(month_end(table.date).alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
    return rows.join(F.broadcast(counted), "month").select("month", "row_count", "files_before", "files_after")
