"""Shared steps of the text operators: batches of whole texts, written tables, id lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loanlens.session import run_folder

# From a list of texts to one list per column.
Worker = Callable[[list[str]], tuple[list, ...]]

# Texts handed to a function at once; keeps a worker's memory small beside long texts.
TEXTS_AT_ONCE = 200
ROWS_IN_BATCH = 1_000

# Bytes of text handed over at once to a function that gains from many texts together.
BYTES_AT_ONCE = 4_000_000

SPARK_TYPES = {
    pa.int32(): IntegerType(),
    pa.int64(): LongType(),
    pa.float64(): DoubleType(),
    pa.bool_(): BooleanType(),
    pa.string(): StringType(),
    pa.binary(): BinaryType(),
}


def fields(types: dict[str, pa.DataType]) -> list[StructField]:
    """Spark's fields for columns of these Arrow types."""
    return [StructField(name, SPARK_TYPES[kind]) for name, kind in types.items()]


def texts_in_batches(frame: DataFrame, text: str, *others: str) -> DataFrame:
    """The text column first, then the others, to be handed to Python in small batches."""
    # Spark fills a batch by rows alone; fewer rows keep long texts from piling up in it.
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_IN_BATCH))
    return frame.select(text, *others)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, at most TEXTS_AT_ONCE together."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def much_at_once(batches: Iterator[pa.RecordBatch], text: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, about BYTES_AT_ONCE of the text column together; a longer text ends its group."""
    for batch in filter(len, batches):
        read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        stops = np.flatnonzero(np.diff(read // BYTES_AT_ONCE)) + 1
        for at, stop in zip([0, *stops.tolist()], [*stops.tolist(), batch.num_rows]):
            yield batch.slice(at, stop - at)


def map_texts(frame: DataFrame, text: str, added: dict[str, pa.DataType], start: Callable[[], Worker]) -> DataFrame:
    """The frame with the text column replaced by columns computed from the whole texts.

    ``start`` runs once per task and returns a function from a list of texts
    to one list per added column.  A null text reads as empty.  A column of the
    frame that has the name of an added one is replaced too.
    """
    others = [c for c in frame.columns if c != text and c not in added]
    schema = StructType([*(frame.schema[c] for c in others), *fields(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in few_at_once(batches):
            found = work([t or "" for t in part.column(0).to_pylist()])
            columns = [pa.array(c, t) for c, t in zip(found, added.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], [*others, *added])

    return texts_in_batches(frame, text, *others).mapInArrow(run, schema)


def filter_texts(frame: DataFrame, text: str, accepted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Whole rows of the frame whose text is accepted.

    ``accepted`` gets the text and one more column, and returns the rows to keep.
    """
    rows = frame.select(F.col(text).alias("_text"), F.struct("*").alias("_row"))
    return accepted(rows).select("_row.*")


def written(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The frame written as Parquet to the shared folder and read again.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def id_remainder(id_column: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo the number of folds; a null id counts as 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def keep_listed(frame: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows of the frame whose key, null included, is among those listed."""
    return frame.join(listed.select(F.col(key).alias("_listed")), F.col(key).eqNullSafe(F.col("_listed")), "left_semi")


def drop_listed(frame: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows of the frame whose key, null included, is not among those listed."""
    return frame.join(listed.select(F.col(key).alias("_listed")), F.col(key).eqNullSafe(F.col("_listed")), "left_anti")
