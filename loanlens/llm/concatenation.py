"""Concatenate tokenized documents and cut the stream into sequences of one length.

Nothing is sorted or shuffled: each task counts the tokens it has seen, one
running sum over the tasks' totals places every document in the whole stream,
and the cuts follow from that place alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import fields, much_at_once, texts_in_batches, written
from .tokens import encoder

ENCODED_TYPES = {"_ids": pa.binary(), "doc_tokens": pa.int64(), "_part": pa.int32(), "_before": pa.int64()}


def concatenate_and_cut(
    documents: DataFrame, tokenizer: str, end_id: int, length: int, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every whole text, join all documents and cut them every ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` ends every
    document.  All sequences are full but the last one.  Returns one row per
    piece, the boundary record of a document in a sequence: the id, ``start``
    (the document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is the end id alone; repeated and null ids are
    documents of their own.  Other columns are ignored, and an empty table
    gives no rows.
    """

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), 0
        for batch in much_at_once(batches):
            ids = [found.tobytes() + end for found in encode([t or "" for t in batch.column(0).to_pylist()])]
            counts = np.array([len(i) // 4 for i in ids])
            before = seen + np.cumsum(counts) - counts
            seen += int(counts.sum())
            columns = (ids, counts, np.full(len(ids), part), before)
            arrays = [pa.array(c, t) for c, t in zip(columns, ENCODED_TYPES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *arrays], [id_column, *ENCODED_TYPES])

    schema = StructType([documents.schema[id_column], *fields(ENCODED_TYPES)])
    encoded = written(texts_in_batches(documents, text, id_column).mapInArrow(encode_all, schema), "encoded", "zstd")
    totals = encoded.groupBy("_part").agg(F.sum("doc_tokens").alias("_tokens"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("_part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_first"))
    # One row per task that tokenized: small enough for every executor at any size of the corpus.
    return cut(encoded.join(F.broadcast(places), "_part"), id_column, length)


def cut(placed: DataFrame, id_column: str, length: int) -> DataFrame:
    """The pieces of documents whose place in the stream is ``_first + _before``."""
    pieces = f"""
        transform(
            sequence(_at DIV {length}, (_at + doc_tokens - 1) DIV {length}),
            s -> struct(s AS sequence_id, greatest(0L, s * {length} - _at) AS start,
                        least(doc_tokens, (s + 1) * {length} - _at) AS stop))"""
    rows = placed.withColumn("_at", F.col("_first") + F.col("_before")).withColumn("_pieces", F.expr(pieces))
    # Each piece takes its own ids before the document is repeated, so a very long one is never copied per piece.
    with_ids = """
        transform(_pieces, p -> struct(
            p.start AS start, p.stop - p.start AS length,
            substring(_ids, CAST(4 * p.start + 1 AS INT), CAST(4 * (p.stop - p.start) AS INT)) AS ids,
            doc_tokens AS doc_tokens, p.sequence_id AS sequence_id,
            greatest(0L, _at - p.sequence_id * {length}) AS offset))""".format(length=length)
    return rows.select(id_column, F.inline(F.expr(with_ids)))


def whole_sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids`` and the ``boundaries`` inside it.

    ``boundaries`` lists for each document in it, in order, the offset at which
    its piece begins, the document's id and the ids of the document before the
    piece; attention masks and positions follow from it.  A sequence has no more
    pieces than tokens.
    """
    piece = F.struct("offset", F.col(id_column).alias("id"), "start", "ids")
    held = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("_held"))
    return held.select(
        "sequence_id",
        F.expr("unhex(array_join(transform(_held, p -> hex(p.ids)), ''))").alias("ids"),
        F.expr("transform(_held, p -> struct(p.offset AS offset, p.id AS id, p.start AS start))").alias("boundaries"),
    )
