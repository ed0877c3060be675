"""Result tables of streams that survive a stop at any point.

Each micro-batch writes one folder of its own, named by its number, and nothing
else.  A folder counts once Spark has marked it as finished; a batch that is
replayed after a stop replaces its folder.  Readers combine the finished
folders: they add up partial sums or take the latest version of each key, so
rows may arrive late, twice or in any order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.published import child_names, path_exists
from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path

# A compacted folder holds the rows of all batches up to its number.
BATCH, COMPACTED = "batch-", "upto-"
FINISHED = "_SUCCESS"


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of its files, with its declared schema."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batches(
    rows: DataFrame, target: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> None:
    """Run the stream over all files that are there; write each batch, prepared, to its own folder.

    ``target`` and ``checkpoint`` belong together: the checkpoint numbers the batches.
    """

    def write(batch: DataFrame, number: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{target}/{BATCH}{number:010d}")

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def finished_batches(spark: SparkSession, target: str) -> list[str]:
    """Folders that hold each batch once: the last compacted one and the batches after it."""
    names = [n for n in child_names(spark, target) if path_exists(spark, f"{target}/{n}/{FINISHED}")]
    compacted = max((n for n in names if n.startswith(COMPACTED)), default=None)
    after = compacted.removeprefix(COMPACTED) if compacted else ""
    batches = [n for n in names if n.startswith(BATCH) and n.removeprefix(BATCH) > after]
    return [*([compacted] if compacted else []), *batches]


def read_batches(spark: SparkSession, target: str, schema: str | StructType, names: list[str] | None = None) -> DataFrame:
    """The rows of the named batches, or of all finished ones."""
    names = finished_batches(spark, target) if names is None else names
    return spark.read.schema(schema).parquet(*(f"{target}/{n}" for n in names)) if names else spark.createDataFrame([], schema)


def compact(spark: SparkSession, target: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Put the combined rows of all finished batches into one folder, which replaces theirs when it is finished."""
    names = finished_batches(spark, target)
    if len(names) > 1:
        last = names[-1].removeprefix(BATCH)
        combine(read_batches(spark, target, schema)).write.mode("overwrite").parquet(f"{target}/{COMPACTED}{last}")


def latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key the row greatest by ``order``, then by the other columns; NULL is smallest."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*rows.columns)
