"""Near-duplicate documents by SimHash fingerprints, found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .texts import map_texts, written

SEED = 42


def simhash(text: str, words: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats counted.

    A-Z count as lower case; words are separated by ASCII white space.  A bit
    is 1 if more than half of the shingles' XXH64 values have it.  A text with
    fewer words is a single shingle; one without words has fingerprint 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        parts, words = [b" ".join(parts)], 1
    shingles = parts if words == 1 else map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    count = len(parts) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 255):  # up to 255 ones fit a byte, the fastest sum
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and the SimHash ``fingerprint`` (bigint, by its bits) of every whole text."""

    def start():
        return lambda texts: (np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64),)

    return map_texts(documents.select(id_column, text), text, {"fingerprint": pa.int64()}, start)


class BKTree:
    """Fingerprints in a tree; a node's children are keyed by their bit distance to it."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a value that is new to the tree; return the nodes within the radius of it.

        A child at distance k from a node holds only values at distance k from
        that node, so by the triangle inequality only the edges from
        distance - radius to distance + radius can lead to a near value.
        """
        nodes, near, todo = self.nodes, [], [0] if self.nodes else []
        while todo:
            at = todo.pop()
            held, children = nodes[at]
            distance = (held ^ value).bit_count()
            if distance <= radius:
                near.append(at)
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        at, new = 0, len(nodes)
        while nodes and at != new:
            held, children = nodes[at]
            at = children.setdefault((held ^ value).bit_count(), new)
        nodes.append((value, {}))
        return near


def _shard_links(values: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the near fingerprints of one shard: fewer than it has members."""
    tree, links, group = BKTree(), [], list(range(len(values)))

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for new, value in enumerate(values.tolist()):
        for old in tree.add(value, radius):
            if (known := root(old)) != root(new):
                group[known] = root(new)
                links.append((int(ids[old]), int(ids[new])))
    return links


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the radius of each other.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and ``first_id``.
    The bits are cut into radius + 2 blocks.  Fingerprints that differ in at
    most ``radius`` bits agree in two whole blocks at least, so every link lies
    inside a shard of rows with two equal blocks.  Each shard gets a BK-tree in
    the task that holds it.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [
        F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for k, (a, b) in enumerate(combinations(masks, 2))
    ]
    shards = distinct.select("fingerprint", "first_id", F.inline(F.array(*keys)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            yield links_of(rows, starts)
            held = rows[starts[-1] :]
        if len(held):
            yield links_of(held, np.array([0, len(held)]))

    def links_of(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """Links of the shards between the starts; the last start only ends a shard."""
        links = []
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                links += _shard_links(rows[a:b, 2].view(np.uint64), rows[a:b, 3], radius)
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (
        shards.select(F.col("pair").cast("bigint"), "bits", "fingerprint", "first_id")
        .repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits", "fingerprint")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(
    documents: DataFrame, words: int = 3, radius: int = 2, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in its group, its own included.  Equal
    texts share a fingerprint, and texts without words (null and empty ones)
    have fingerprint 0 and are linked like any other.  A repeated id appears
    once per row; rows with a null id are left out, since no group can be named
    after them.  Other columns are ignored, and an empty table gives no rows.
    """
    prints = written(fingerprints(documents.where(F.col(id_column).isNotNull()), words, id_column, text), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(id_column).cast("bigint").alias("first_id")), "distinct")
    groups = connected_components(near_links(distinct, radius))
    named = distinct.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
