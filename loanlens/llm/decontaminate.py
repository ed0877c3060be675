"""Find benchmark items inside documents, by SimHash windows and exact shingle similarity.

A window has as many words as the item it may hold.  Fingerprints of windows
are looked up in a multi-index over the items' fingerprints, which finds every
one within the radius, and the candidates are verified by the similarity of
their weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .texts import TEXTS_AT_ONCE, fields

WORD = re.compile(r"\w+")
BLOCKS = 8
BLOCK_BITS = 8

# Items whose index is sent to every task at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 5_000

MATCH_TYPES = {
    "item_id": pa.int64(),
    "start_word": pa.int64(),
    "n_words": pa.int64(),
    "similarity": pa.float64(),
    "distance": pa.int32(),
}


def words_of(text: str) -> list[str]:
    """The text's words in lower case, without punctuation."""
    return WORD.findall(text.lower())


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    return (left & right).total() / max(1, (left | right).total())


class MultiIndex:
    """Fingerprints by each of their blocks.

    Two fingerprints within the radius differ in at most ``radius // BLOCKS``
    bits in one of the blocks, so looking up all values that near for every
    block finds all of them.
    """

    def __init__(self, values: np.ndarray, radius: int) -> None:
        self.values, self.radius = values, radius
        flips = [sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        self.tables: list[list[list[int]]] = [[[] for _ in range(1 << BLOCK_BITS)] for _ in range(BLOCKS)]
        for row, blocks in enumerate(values.view(np.uint8).reshape(-1, BLOCKS).tolist()):
            for table, value in zip(self.tables, blocks):
                for flip in flips:
                    table[value ^ flip].append(row)

    def near(self, value: np.uint64) -> list[tuple[int, int]]:
        """Rows within the radius of a fingerprint, with their distances."""
        rows = set().union(*(t[b] for t, b in zip(self.tables, value.tobytes())))
        distances = [(row, int(self.values[row] ^ value).bit_count()) for row in rows]
        return [(row, distance) for row, distance in distances if distance <= self.radius]


class Benchmark:
    """What a task needs to know of the items: words, shingles and fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, least: float, radius: int) -> None:
        self.shingle, self.least = shingle, least
        self.words: dict[str, int] = {}
        for _, text in items:
            for word in words_of(text):
                self.words.setdefault(word, xxhash.xxh64_intdigest(word) | 1)
        kept = [(i, self.shingles(c)) for i, t in items if len(c := self.codes(words_of(t)))]
        self.ids = [i for i, _ in kept]
        self.items = [s for _, s in kept]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *self.items]))
        self.by_size: dict[int, list[int]] = {}
        # Rows of the items with fewer words than a shingle, by number of words and then by their only shingle.
        self.short: dict[int, dict[int, list[int]]] = {}
        lengths = [n for _, t in items if (n := len(words_of(t)))]
        for row, (item, length) in enumerate(zip(self.items, lengths)):
            if length < shingle:
                self.short.setdefault(length, {}).setdefault(int(item[0]), []).append(row)
            else:
                self.by_size.setdefault(len(item), []).append(row)
        prints = np.array([self.prints(i, [0], len(i))[0] for i in self.items], np.uint64)
        self.index = {n: MultiIndex(prints[rows], radius) for n, rows in self.by_size.items()}

    def codes(self, words: list[str]) -> np.ndarray:
        """A number per word, 0 for words that no item has."""
        return np.array([self.words.get(w, 0) for w in words], np.uint64)

    def shingles(self, codes: np.ndarray, words: int | None = None) -> np.ndarray:
        """A number per run of words; fewer words than a run make one shingle."""
        size = min(words or self.shingle, len(codes))
        runs = np.full(len(codes) - size + 1, size, np.uint64)
        for k in range(size):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(runs) + k]
        return (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    @staticmethod
    def prints(shingles: np.ndarray, starts: list[int] | np.ndarray, size: int) -> np.ndarray:
        """SimHash of the windows that begin at the starts, by running sums of the shingles' bits."""
        mixed = shingles ^ (shingles >> np.uint64(32))
        ones = np.unpackbits(mixed.view(np.uint8).reshape(-1, 8), axis=1).cumsum(axis=0, dtype=np.int32)
        ones = np.concatenate([np.zeros((1, 64), np.int32), ones])
        starts = np.asarray(starts)
        return np.packbits(2 * (ones[starts + size] - ones[starts]) > size, axis=1).view(np.uint64).ravel()

    def _short_matches(self, codes: np.ndarray) -> list[tuple[int, int, int, float, int]]:
        """Items with fewer words than a shingle, each where all its words first occur in a row."""
        found = []
        for length, rows in self.short.items():
            if length <= len(codes):
                runs, starts = np.unique(self.shingles(codes, length), return_index=True)
                held = np.isin(runs, np.array(list(rows), np.uint64))
                for run, start in zip(runs[held].tolist(), starts[held].tolist()):
                    found += [(self.ids[row], start, length, 1.0, 0) for row in rows[run]]
        return found

    def matches(self, text: str) -> list[tuple[int, int, int, float, int]]:
        """Items that the text holds: id, first word, words, similarity and bit distance of the best window."""
        codes = self.codes(words_of(text))
        if not codes.any():
            return []
        shingles = self.shingles(codes)
        place = np.searchsorted(self.known, shingles).clip(max=len(self.known) - 1)
        hits = self.known[place] == shingles
        total, found = np.concatenate([[0], hits.cumsum()]), self._short_matches(codes)
        for size, rows in self.by_size.items():
            # A document shorter than the item is one window.
            width = min(size, len(shingles))
            # Windows that share too few shingles with all items together can't be similar to one of them.
            enough = self.least * (width + size) / (1 + self.least) - 1e-9
            if total[-1] < enough:
                continue
            starts = np.flatnonzero(total[width:] - total[: len(total) - width] >= enough)
            best: dict[int, tuple[float, int, int]] = {}
            if len(starts):
                first, end = starts[0], starts[-1] + width
                prints = self.prints(shingles[first:end], starts - first, width)
                for start, value in zip(starts.tolist(), prints):
                    for near, distance in self.index[size].near(value):
                        alike = similarity(shingles[start : start + width], self.items[rows[near]])
                        if alike >= self.least:
                            best[rows[near]] = max(best.get(rows[near], (0.0, 0, 0)), (alike, -start, -int(distance)))
            words = width + min(self.shingle, len(codes)) - 1
            found += [(self.ids[r], -s, words, alike, -d) for r, (alike, s, d) in best.items()]
        return sorted(found)


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    least: float = 0.8,
    radius: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Benchmark items found in whole documents, one row per document and item.

    ``benchmark`` has ``item_id`` and ``text``.  Returns the document's id,
    ``item_id``, ``start_word``, ``n_words``, ``similarity`` and ``distance``
    of the most similar window.  An item with fewer words than a shingle is
    found where exactly its words stand in a row.  A clean document has no row, and so have null
    and empty texts; null and empty items match nothing.  Repeated rows give
    repeated results; other columns are ignored.
    """
    schema = StructType([documents.schema[id_column], *fields(MATCH_TYPES)])

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items, shingle, least, radius)
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    rows = [(k, *m) for k, t in enumerate(part.column(1).to_pylist()) for m in index.matches(t or "")]
                    row, *columns = zip(*rows) if rows else [()] * (1 + len(MATCH_TYPES))
                    arrays = [pa.array(c, t) for c, t in zip(columns, MATCH_TYPES.values(), strict=True)]
                    ids = part.column(0).take(pa.array(row, pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, *arrays], [id_column, *MATCH_TYPES])

        return documents.select(id_column, text).mapInArrow(run, schema)

    items, found = [], []
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        items.append((row[0], row[1]))
        if len(items) == ITEMS_AT_ONCE:
            found.append(search(items))
            items = []
    return reduce(DataFrame.unionByName, [*found, search(items)] if items or not found else found)
