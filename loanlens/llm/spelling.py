"""Spelling variants: words one letter apart, grouped under their far more frequent form.

One inserted, deleted or replaced letter adds at most one letter to a word and
takes at most one away.  Words therefore lie in a space of letter counts, where
k-d trees find all that one edit can reach.  A coarse tree divides the whole
vocabulary into shards; every word is looked up in each shard its neighbours may
lie in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "a-zÀ-ÿ"

# Letters are counted in this many classes, by the last bits of their code points.
CLASSES = 32
# Words of a shard and of a cell of its trees; words that shape the coarse tree.
SHARD_WORDS = 100_000
CELL_WORDS = 256
SAMPLED_WORDS = 50_000
# Distances computed at once.
PAIRS_AT_ONCE = 4_000_000


@dataclass
class Cell:
    """A box in the space of letter counts, cut in two halves or holding rows."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: list[Cell] = field(default_factory=list)


def grow(counts: np.ndarray, rows: np.ndarray, size: int, space: tuple[np.ndarray, np.ndarray] | None = None) -> Cell:
    """A k-d tree over the rows, cut at medians until a cell holds ``size`` rows or equal counts only.

    Boxes fit the rows closely; with a ``space`` they divide all of it instead.
    """
    held = counts[rows]
    low, high = space or (held.min(axis=0), held.max(axis=0))
    cell = Cell(low, high, rows)
    letter = int(held.var(axis=0).argmax())
    values = held[:, letter]
    if len(rows) <= size or values.min() == values.max():
        return cell
    middle = min(int(np.median(values)), int(values.max()) - 1)
    for below in (True, False):
        edges = None
        if space:
            edges = low.copy(), high.copy()
            edges[below][letter] = middle if below else middle + 1
        cell.halves.append(grow(counts, rows[(values <= middle) == below], size, edges))
    return cell


def reached(cell: Cell, counts: np.ndarray, at: np.ndarray) -> Iterator[tuple[Cell, np.ndarray]]:
    """Cells without halves, each with those of the rows ``at`` that one edit may bring into its box."""
    wanted = counts[at]
    more = np.maximum(cell.low - wanted, 0).sum(axis=1, dtype=np.int16)
    fewer = np.maximum(wanted - cell.high, 0).sum(axis=1, dtype=np.int16)
    at = at[(more <= 1) & (fewer <= 1)]
    if len(at) and not cell.halves:
        yield cell, at
    elif len(at):
        for half in cell.halves:
            yield from reached(half, counts, at)


class Spelled:
    """Words of one length: their numbers, code points and letter counts."""

    def __init__(self, numbers: np.ndarray, words: np.ndarray, length: int) -> None:
        self.numbers = numbers
        self.letters = words.astype(f"U{length}").view(np.uint32).reshape(-1, length)
        self.counts = np.zeros((len(words), CLASSES), np.int8)
        every = np.arange(len(words))
        for column in self.letters.T:
            held = self.counts[every, column % CLASSES]
            self.counts[every, column % CLASSES] = np.minimum(held + 1, 100)  # an edit still moves it by one at most
        mix = np.random.default_rng(0).integers(1, 1 << 62, length)
        middle = length // 2
        self.halves = [(self.letters[:, part] * mix[part]).sum(axis=1) for part in (slice(0, middle), slice(middle, None))]


def by_length(words: np.ndarray) -> dict[int, Spelled]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(k): Spelled(np.flatnonzero(lengths == k), words[lengths == k], int(k)) for k in np.unique(lengths)}


def one_replaced(a: Spelled, b: Spelled, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs differ in exactly one place; one half of such words is equal."""
    found = np.flatnonzero((a.halves[0][i] == b.halves[0][j]) | (a.halves[1][i] == b.halves[1][j]))
    return found[(a.letters[i[found]] != b.letters[j[found]]).sum(axis=1) == 1]


def one_inserted(short: Spelled, long: Spelled, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs become equal when the longer word loses a letter."""
    a, b = short.letters[i], long.letters[j]
    begin = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return np.flatnonzero(begin + end >= a.shape[1])


def near_pairs(words: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words and of the words marked as own that are one edit apart."""
    groups, pairs = by_length(words), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for length, held in groups.items():
        rows = np.flatnonzero(own[held.numbers])
        if not len(rows):
            continue
        tree, points = grow(held.counts, rows, CELL_WORDS), held.counts.astype(np.float32)
        for other in (length - 1, length, length + 1):
            if (asked := groups.get(other)) is None:
                continue
            # One letter more, fewer or other: the squared distance is 1 or 2, as is the sum of differences.
            limit, asking = 2 if other == length else 1, asked.counts.astype(np.float32)
            for cell, at in reached(tree, asked.counts, np.arange(len(asked.numbers))):
                there, step = points[cell.rows], max(1, PAIRS_AT_ONCE // len(cell.rows))
                for part in (at[k : k + step] for k in range(0, len(at), step)):
                    here = asking[part]
                    apart = (here**2).sum(axis=1)[:, None] + (there**2).sum(axis=1) - 2 * (here @ there.T)
                    i, j = np.nonzero(apart <= limit)
                    i, j = part[i], cell.rows[j]
                    if other == length:
                        good = one_replaced(asked, held, i, j)
                    elif other < length:
                        good = one_inserted(asked, held, i, j)
                    else:
                        good = one_inserted(held, asked, j, i)
                    pairs.append((asked.numbers[i[good]], held.numbers[j[good]]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def word_counts(documents: DataFrame, text: str, shortest: int, least: int) -> DataFrame:
    """Words (``word``, ``n``) of at least ``shortest`` letters that occur ``least`` times or more."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    found = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near ones: how many (``n_near``) and the most frequent (``near.word``, ``near.n``).

    ``words`` is a written table of distinct words and their counts.  The coarse
    tree takes its shape from a sample of at most about SAMPLED_WORDS words; all
    words are searched.
    """
    total = words.count()
    every = max(1, total // SAMPLED_WORDS)
    sample = np.array([r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()], object)
    counts = np.concatenate([np.zeros((1, CLASSES), np.int8), *(g.counts for g in by_length(sample).values())])
    space = np.zeros(CLASSES, np.int8), np.full(CLASSES, 100, np.int8)
    tree = grow(counts, np.arange(len(counts)), max(1, SHARD_WORDS // every), space)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in by_length(np.array(batch.column(0).to_pylist(), object)).values():
                for cell, at in reached(tree, held.counts, np.arange(len(held.numbers))):
                    own = ((held.counts[at] >= cell.low) & (held.counts[at] <= cell.high)).all(axis=1)
                    rows = batch.take(pa.array(held.numbers[at]))
                    shard = pa.array(np.full(len(at), cell.rows[0]), pa.int64())  # cells share no row
                    yield pa.RecordBatch.from_arrays([shard, *rows.columns, pa.array(own)], ["shard", "word", "n", "own"])

    def search(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("word", ignore_index=True)  # so that the first of equally frequent words is the smallest
        words, n = held["word"].to_numpy(object), held["n"].to_numpy()
        asked, near = near_pairs(words, held["own"].to_numpy())
        order = np.lexsort((near, -n[near], asked))
        asked, first, times = np.unique(asked[order], return_index=True, return_counts=True)
        best = near[order][first]
        return pd.DataFrame({"word": words[asked], "n_near": times, "near_word": words[best], "near_n": n[best]})

    sent = words.select("word", "n").mapInArrow(send, "shard bigint, word string, n bigint, own boolean")
    found = sent.groupBy("shard").applyInPandas(search, "word string, n_near bigint, near_word string, near_n bigint")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"))).alias("_first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", F.struct("_first.word", (-F.col("_first.less")).alias("n")).alias("near")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """The end of the chain of forms that begins at each linked word (``word``, ``root``).

    Every round doubles the distance that a link spans.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = links.join(further, "root", "left")
        links = written(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(
    documents: DataFrame, shortest: int = 7, least: int = 2, dominance: int = 10, text: str = "text"
) -> DataFrame:
    """Group the words of all texts with the form they are most likely a misspelling of.

    Words are runs of Latin letters (A-Z count as lower case) with at least
    ``shortest`` letters and ``least`` occurrences.  Two are near if one
    inserted, deleted or replaced letter makes them equal.  A word's form is its
    most frequent near word, the smallest in code-point order of equals, if that
    occurs at least ``dominance`` times as often.

    Returns one row per word: ``word``, its ``form`` (or null), the ``root``
    that following the forms ends at (the word itself without a form), its
    occurrences ``n``, ``n_near`` near words and the form's occurrences
    ``form_n``.  A null text has no words, repeated rows count each time, other
    columns are ignored, and an empty table gives no rows.
    """
    words = written(word_counts(documents, text, shortest, least), "words")
    found = words.join(near_words(words), "word", "left")
    form = F.when(F.col("near.n") >= dominance * F.col("n"), F.col("near"))
    formed = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")), "forms")
    roots = last_forms(formed.where("form IS NOT NULL").select("word", F.col("form.word").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.col("form.n").alias("form_n"),
    )
