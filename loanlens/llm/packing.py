"""Pack tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import fields, much_at_once, texts_in_batches, written
from .tokens import encoder

PIECE_TYPES = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
    "part": pa.int32(),
    "rank": pa.int64(),
}

# Rows of the table of piece counts, of 24 bytes each, up to which every executor gets a copy.
COUNTS_TO_BROADCAST = 1_000_000

# A run of equally filled sequences: how many there are, and the (length, copies) of each one's pieces.
Pattern = tuple[int, list[tuple[int, int]]]


def fullest_combination(counts: dict[int, int], space: int) -> list[tuple[int, int]]:
    """The available lengths whose sum comes closest to the space without exceeding it.

    Subset sums are the set bits of one integer: taking a copy of a length
    shifts it.  Larger lengths are tried first and taken in preference.
    """
    full, reached, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted((k for k in counts if k <= space), reverse=True):
        for _ in range(min(counts[length], space // length)):
            steps.append((length, reached))
            reached |= (reached << length) & full
            if reached >> space:
                break
        if reached >> space:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return list(taken.items())


def minimum_bin_slack(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fill sequences one pattern at a time, each with the least possible slack.

    Every sequence takes the longest piece left and the combination that fills
    the rest best.  Pieces of one length are alike, so a pattern is repeated
    while its lengths last; the work depends on the number of lengths, not of
    pieces.
    """
    left, patterns = {k: n for k, n in counts.items() if n > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = defaultdict(int, fullest_combination({k: n for k, n in left.items() if n}, capacity - longest))
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[k] // n for k, n in chosen.items())
        patterns.append((times, sorted(chosen.items(), reverse=True)))
        for k, n in chosen.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return patterns


def _places(patterns: list[Pattern]) -> dict[int, tuple[list[int], list[tuple[int, int]]]]:
    """Per length: the ranks at which runs of places begin, and each run's first sequence and offset."""
    places: dict[int, tuple[list[int], list[tuple[int, int]]]] = defaultdict(lambda: ([], []))
    used, sequence = defaultdict(int), 0
    for times, pieces in patterns:
        offset = 0
        for length, copies in pieces:
            for _ in range(copies):
                places[length][0].append(used[length])
                places[length][1].append((sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    return dict(places)


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin; all but the first piece fill a sequence."""
    return [0, *range(length % capacity or capacity, length, capacity)] if length else []


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every whole text and give each piece its place in a sequence.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` ends every
    document.  Only documents longer than ``capacity`` are cut.  Returns one
    row per piece: the id, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``.  The pieces of a sequence follow each other without gaps from
    offset 0.  A null or empty text is the end id alone; repeated and null ids
    are packed as documents of their own.  Other columns are ignored, and an
    empty table gives no rows.

    Only the number of pieces of each length, ``capacity`` numbers at most,
    goes to one place to be solved.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, ranks = TaskContext.get().partitionId(), Counter()
        for batch in much_at_once(batches):
            rows = []
            for row, found in enumerate(encode([t or "" for t in batch.column(0).to_pylist()])):
                ids = found.tobytes() + end
                points = cut_points(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(points, [*points[1:], len(ids) // 4])):
                    rows.append((row, piece, a, b - a, ids[4 * a : 4 * b], part, ranks[b - a]))
                    ranks[b - a] += 1
            row, *columns = zip(*rows)
            arrays = [pa.array(c, t) for c, t in zip(columns, PIECE_TYPES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(row, pa.int64())), *arrays], [id_column, *PIECE_TYPES]
            )

    schema = StructType([documents.schema[id_column], *fields(PIECE_TYPES)])
    # One pass tokenizes and cuts: a second Python step would run beside the first and learn the words again.
    pieces = written(texts_in_batches(documents, text, id_column).mapInArrow(cut, schema), "pieces", "zstd")
    return _placed(pieces, capacity).select(id_column, "piece", "start", "length", "ids", "sequence_id", "offset")


def _placed(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with the sequence and offset of each."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    places = _places(minimum_bin_slack(totals, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty((len(length), 2), np.int64)
        for at in length.groupby(length).indices.items():
            ranks, (firsts, runs) = rank.to_numpy()[at[1]], places[at[0]]
            run = np.searchsorted(firsts, ranks, side="right") - 1
            found[at[1]] = np.array(runs)[run]
            found[at[1], 0] += ranks - np.array(firsts)[run]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    if counts.count() <= COUNTS_TO_BROADCAST:
        counts = F.broadcast(counts)
    ranked = pieces.join(counts.drop("pieces"), ["part", "length"])
    return ranked.withColumn("place", place("length", F.col("before") + F.col("rank"))).select("*", "place.*")
