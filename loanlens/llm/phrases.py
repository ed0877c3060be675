"""Phrases whose words occur together far more often than apart.

The texts are read four times.  The first pass adds up phrases by hash bucket,
which bounds every phrase's count from above.  The second adds up the hashes of
phrases whose own bucket, and those of all their beginnings, reach the least
count, and chooses a text for each that does so itself.  The third takes every
such candidate from its chosen text, so that it is passed on once and not by
every task that meets it.  The fourth counts the candidates exactly, with
double-array tries that every executor gets copies of.

What is sent to all executors stays within fixed bounds: the second and third
pass are made once for every ``BYTES_PER_ROUND`` of text, the fourth once for every
``TRIES_AT_ONCE`` tries.  Beyond those sizes the work grows faster than the corpus.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import few_at_once, texts_in_batches, written

# Upper case A-Z becomes lower case, what ends a piece becomes a full stop and a tab a space.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UPPER = bytes(range(65, 91))
PLAIN = bytes.maketrans(UPPER + PIECE_ENDS + b"\t", UPPER.lower() + b"." * len(PIECE_ENDS) + b" ")
END, SPACE = b". "

# One hash bucket for every so many bytes of text: one or two phrases share a bucket on average.
BYTES_PER_BUCKET = 4
BYTES_PER_ROUND = 1 << 31
# Buckets that one task adds up.
RANGE = 1 << 22
# Phrases of one trie, and tries that are sent to all executors together.
TRIE_PHRASES = 250_000
TRIES_AT_ONCE = 24
# States of a trie whose counts one group adds up.
STATES_TOGETHER = 1 << 13
# Phrases a task gathers before it passes them on, and characters and bytes it works on at once.
HELD = 4_000_000
CHARACTERS_AT_ONCE = 1_000_000
BLOCK = 1 << 20

# Words are hashed as sums of random numbers, one per byte value, times powers of an odd number.
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def spread(hashes: np.ndarray) -> np.ndarray:
    """Carry every bit of the numbers into their upper and lower halves."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def powers(factor: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, factor, np.uint64)
    found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


class Words:
    """The words of some texts in one language, in order.

    ``hashes`` has 64 bits per word; ``joined`` says whether the next word
    follows in the same piece.
    """

    def __init__(self, texts: list[str], lang: str) -> None:
        parts = [text.encode("utf-8", "surrogatepass") for text in texts]
        self.data, self.text_ends = b"\n".join(parts).translate(PLAIN), np.cumsum([len(part) + 1 for part in parts])
        held = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate([[False], (held != END) & (held != SPACE), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        ends = np.flatnonzero(held == END)
        piece = np.searchsorted(ends, self.starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(piece)]
        seed = zlib.crc32(lang.encode("utf-8", "surrogatepass"))
        self.hashes = spread(self._sums(held) + BYTE_VALUES[seed & 255] + np.uint64(seed << 32))

    def _sums(self, held: np.ndarray) -> np.ndarray:
        """One sum per word, block by block so that a long text needs little memory."""
        sums, first = np.zeros(len(self.starts), np.uint64), 0
        up, down = powers(FACTOR, 1), powers(INVERSE, 1)
        while first < len(sums):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.stops, begin + BLOCK)))
            size = self.stops[last - 1] - begin
            if size > len(up):
                up, down = powers(FACTOR, max(size, min(BLOCK, len(held)))), powers(INVERSE, max(size, min(BLOCK, len(held))))
            added = np.zeros(size + 1, np.uint64)
            np.cumsum(BYTE_VALUES[held[begin : begin + size]] * up[:size], out=added[1:])
            a, b = self.starts[first:last] - begin, self.stops[first:last] - begin
            sums[first:last] = (added[b] - added[a]) * down[a]
            first = last
        return sums

    def marks(self) -> np.ndarray:
        """For each word 16 bits that depend on the content of its text alone."""
        data, ends = memoryview(self.data), self.text_ends.tolist()
        own = np.array([zlib.crc32(data[a : b - 1]) & 0xFFFF for a, b in zip([0, *ends], ends)], np.uint16)
        return own[np.searchsorted(self.text_ends, self.starts, "right")]

    def phrase(self, at: int, length: int) -> str:
        held = self.data[self.starts[at] : self.stops[at + length - 1]]
        return b" ".join(held.split()).decode("utf-8", "surrogatepass")

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per length from two words on: where phrases begin, and the hash of each."""
        at, mixed = np.arange(len(self.hashes)), self.hashes
        for more in range(1, longest):
            whole = self.joined[at + more - 1]
            at, mixed = at[whole], mixed[whole]
            mixed = spread(mixed * FACTOR + self.hashes[at + more])
            yield at, mixed


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Words of many texts of one language at a time; a missing language is ``und``."""
    texts, sizes = defaultdict(list), Counter()
    for batch in few_at_once(batches):
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            lang = "und" if lang is None else lang
            texts[lang].append(text or "")
            sizes[lang] += len(texts[lang][-1])
            if sizes[lang] >= CHARACTERS_AT_ONCE:
                yield lang, Words(texts.pop(lang), lang)
                del sizes[lang]
    for lang, held in texts.items():
        yield lang, Words(held, lang)


class Buckets:
    """Where phrases are counted: each round has a range of buckets of its own."""

    def __init__(self, size: int) -> None:
        self.rounds = max(1, -(-size // BYTES_PER_ROUND))
        self.width = RANGE * max(1, -(-size // (BYTES_PER_BUCKET * self.rounds * RANGE)))

    def of(self, words: Words, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The buckets of phrases; the first word decides on the round."""
        bucket = hashes % np.uint64(self.width)
        if self.rounds > 1:
            bucket += words.hashes[at] % np.uint64(self.rounds) * np.uint64(self.width)
        return bucket.astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers as gaps of mostly one byte: 255 adds to the gap and goes on."""
    gaps = np.diff(values, prepend=0)
    full = gaps // 255
    packed = np.full(len(gaps) + int(full.sum()), 255, np.uint8)
    packed[np.cumsum(full + 1) - 1] = gaps % 255
    return packed.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def frequent_buckets(texts: DataFrame, buckets: Buckets, longest: int, least: int) -> DataFrame:
    """Per range of buckets a bitmap of those that ``least`` phrases or more fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, words in by_language(batches):
            for at, hashes in words.phrases(longest):
                held.append(buckets.of(words, at, hashes))
                size += len(at)
            if size >= HELD:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(found, np.minimum(times, least))  # a very common phrase is not sent whole
        owners, starts = np.unique(found // RANGE, return_index=True)
        parts = [pack_sorted(part - o * RANGE) for o, part in zip(owners, np.split(found, starts[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(parts, pa.binary())], ["owner", "packed"])

    def add_up(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        totals = np.bincount(np.concatenate([unpack_sorted(p) for p in sent["packed"]]), minlength=RANGE)
        return pd.DataFrame({"owner": [key[0]], "bitmap": [np.packbits(totals >= least).tobytes()]})

    sent = texts.mapInArrow(run, "owner bigint, packed binary")
    return written(sent.groupBy("owner").applyInPandas(add_up, "owner bigint, bitmap binary"), "buckets")


def add_up_hashes(hashes: np.ndarray, marks: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the smallest mark of each and how often it occurs."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[starts], np.minimum.reduceat(marks[order], starts), np.add.reduceat(times[order], starts)


def places(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """One number for a phrase in the texts of one mark."""
    return spread(hashes ^ marks * FACTOR)


def chosen_places(texts: DataFrame, buckets: Buckets, frequent: DataFrame, turn: int, longest: int, least: int) -> DataFrame:
    """A place to find each phrase of one round that occurs ``least`` times, many to a row.

    A phrase is never more frequent than its bucket or its beginning, so only
    those that pass both are added up.
    """
    first, bitmap = turn * buckets.width, np.zeros(buckets.width // 8, np.uint8)
    for row in frequent.where(F.col("owner").between(first // RANGE, (first + buckets.width) // RANGE - 1)).collect():
        at = (row.owner * RANGE - first) // 8
        bitmap[at : at + RANGE // 8] = np.frombuffer(row.bitmap, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    groups, kind = np.uint64(buckets.width // RANGE), np.min_scalar_type(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, size = shared.value, [], 0
        for _, words in by_language(batches):
            begun, marks = np.ones(len(words.hashes), bool), words.marks()
            for at, hashes in words.phrases(longest):
                place = buckets.of(words, at, hashes) - first
                good = begun[at] & (place >= 0) & (place < buckets.width)
                at, hashes, place = at[good], hashes[good], place[good]
                good = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                begun = np.zeros(len(words.hashes), bool)
                begun[at[good]] = True
                held.append((hashes[good], marks[at[good]]))
                size += len(held[-1][0])
            if 2 * size >= HELD:  # sorting them takes twice the room
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, marks = map(np.concatenate, zip(*held))
        hashes, marks, times = add_up_hashes(hashes, marks, np.ones(len(hashes), np.int32))
        owners, starts = np.unique((hashes >> np.uint64(32)) * groups >> np.uint64(32), return_index=True)
        columns = [hashes, marks, np.minimum(times, least).astype(kind)]
        parts = [pa.array([part.tobytes() for part in np.split(c, starts[1:])], pa.binary()) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(owners.astype(np.int64)), *parts], ["owner", "hashes", "marks", "times"])

    def choose(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        kinds = {"hashes": np.uint64, "marks": np.uint16, "times": kind}
        hashes, marks, times = (np.frombuffer(b"".join(sent[c]), k) for c, k in kinds.items())
        hashes, marks, times = add_up_hashes(hashes, marks, times.astype(np.int64))
        good = times >= least
        return pd.DataFrame({"places": [places(hashes[good], marks[good]).tobytes()]})

    sent = texts.mapInArrow(run, "owner bigint, hashes binary, marks binary, times binary")
    return sent.groupBy("owner").applyInPandas(choose, "places binary")


def candidates(texts: DataFrame, chosen: DataFrame, longest: int) -> DataFrame:
    """Phrases (``lang``, ``phrase``) at the chosen places; equal texts may give one repeatedly."""
    wanted = np.sort(np.frombuffer(b"".join(row.places for row in chosen.collect()), np.uint64))
    # Most other places are ruled out by their upper bits.
    size = max(10, (16 * len(wanted)).bit_length())
    upper = np.zeros(1 << size, bool)
    upper[wanted >> np.uint64(64 - size)] = True
    shared = texts.sparkSession.sparkContext.broadcast((wanted, np.packbits(upper)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (wanted, bits), seen = shared.value, set()
        for lang, words in by_language(batches):
            marks, found = words.marks(), []
            for length, (at, hashes) in enumerate(words.phrases(longest), 2):
                here = places(hashes, marks[at])
                top = (here >> np.uint64(64 - size)).astype(np.int64)
                good = np.flatnonzero(bits[top >> 3] >> (7 - (top & 7)).astype(np.uint8) & 1)
                good = good[wanted[np.minimum(np.searchsorted(wanted, here[good]), len(wanted) - 1)] == here[good]]
                where = dict(zip(here[good].tolist(), at[good].tolist()))
                found += [words.phrase(where[key], length) for key in where.keys() - seen]
                seen |= where.keys()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found)], ["lang", "phrase"])

    return texts.mapInArrow(run, "lang string, phrase string")


class Codes:
    """Small numbers for words, found by their hashes; any other word has the number -1."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(4, (2 * len(hashes)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.codes, left = np.full(1 << bits, -1, np.int32), np.arange(len(hashes))
        slot = (hashes >> self.shift).astype(np.int64)
        while len(left):
            free = left[self.codes[slot[left]] < 0]
            self.codes[slot[free]] = free
            left = left[self.codes[slot[left]] != left]
            slot[left] = slot[left] + 1 & self.mask
        self.keys = np.append(hashes, np.uint64(0))[self.codes]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> self.shift).astype(np.int64)
        found = self.codes[slot]
        other = np.flatnonzero((found >= 0) & (self.keys[slot] != hashes))
        while len(other):
            slot[other] = slot[other] + 1 & self.mask
            found[other] = self.codes[slot[other]]
            other = other[(found[other] >= 0) & (self.keys[slot[other]] != hashes[other])]
        return found


class Trie:
    """Digit strings in a double array: the child of a state by a digit is at ``base[state] + digit``.

    ``check`` names the parent of each state.  A word is two digits of ``bits``
    bits, so that the children of a state lie close together.  The largest code
    is kept for words that no string has.
    """

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        """``codes`` has one row per phrase, filled up with -1; ``slots`` are the states that accept them."""
        self.bits, width = bits, 1 << bits
        self.base, self.check = np.zeros(4 * width, np.int32), np.full(4 * width, -1, np.int32)
        self.slots = np.zeros(len(codes), np.int64)
        for level in range(2 * codes.shape[1]):
            word = codes[:, level // 2]
            going = np.flatnonzero(word >= 0)
            digit = word[going] >> (0 if level % 2 else bits) & (width - 1)
            nodes, back = np.unique(self.slots[going] * width + digit, return_inverse=True)
            self.slots[going] = self._place(nodes // width, nodes % width)[back]
        used = int(np.flatnonzero(self.check >= 0).max(initial=0)) + 1 + width  # children may be asked for beyond the last
        self.base, self.check = self.base[:used].copy(), self.check[:used].copy()

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 5 * len(self.check) // 4) - len(self.check)
            self.base = np.pad(self.base, (0, more))
            self.check = np.pad(self.check, (0, more), constant_values=-1)

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Give the children of every parent free places; the largest families choose first."""
        width, placed = 1 << self.bits, np.empty(len(parents), np.int64)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        cursor, reset = width, 0
        for family in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            a, b = starts[family], starts[family] + sizes[family]
            if 2 * sizes[family] <= reset or not reset:
                cursor, reset = width, sizes[family]  # smaller families fit into earlier gaps
            own = digits[a:b]
            while True:
                self._grow(cursor + 2 * width + 512)
                free = np.flatnonzero(self.check[cursor : cursor + 512] < 0) + cursor - own[0]
                fits = np.flatnonzero((self.check[free[:, None] + own] < 0).all(axis=1))
                if len(fits):
                    break
                cursor += 512
            base = free[fits[0]]
            placed[a:b] = base + own
            self.base[parents[a]], self.check[base + own] = base, parents[a]
        alone = starts[sizes == 1]
        free = np.flatnonzero(self.check[width:] < 0)[: len(alone)] + width
        self._grow(len(self.check) + len(alone) - len(free))
        free = np.flatnonzero(self.check[width:] < 0)[: len(alone)] + width
        placed[alone] = free
        self.base[parents[alone]], self.check[free] = free - digits[alone], parents[alone]
        self._grow(int(placed.max(initial=0)) + 2 * width)
        return placed

    def count(self, codes: np.ndarray, at: np.ndarray, longest: int) -> list[np.ndarray]:
        """States that accept a phrase, once for every phrase that begins at the given places.

        All places advance together, one digit at a time.  ``codes`` ends with
        ``longest`` codes of -1 at least, and has one between pieces.
        """
        mask, state, reached = (1 << self.bits) - 1, np.zeros(len(at), np.int64), []
        for word in range(longest):
            for shift in (self.bits, 0):
                following = self.base[state] + (codes[at + word] >> shift & mask)
                alive = self.check[following] == state
                at, state = at[alive], following[alive]
            reached.append(state)
        return reached


def coded(words: Words, codes: Codes, longest: int) -> np.ndarray:
    """Codes of the words in order, with -1 between pieces and ``longest`` times at the end."""
    place = np.arange(len(words.hashes)) + np.cumsum(~words.joined) - ~words.joined
    found = np.full(len(place) + int((~words.joined).sum()) + longest, -1, np.int64)
    found[place] = codes.find(words.hashes)
    return found


def build_tries(phrases: DataFrame, codes: Codes, bits: int, longest: int) -> DataFrame:
    """One trie per ``part``: a row for every phrase with its ``slot``, and a row with the trie itself."""
    shared = phrases.sparkSession.sparkContext.broadcast(codes)

    def build(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("lang", ignore_index=True)
        rows = np.full((len(held), longest), -1, np.int64)
        for lang, own in held.groupby("lang").indices.items():
            words = Words(held["phrase"].to_numpy()[own].tolist(), lang)
            row = np.cumsum(~words.joined) - ~words.joined
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            rows[own[row], np.arange(len(row)) - begins[row]] = shared.value.find(words.hashes)
        trie = Trie(rows, bits)
        slots = trie.slots.tolist()
        del trie.slots
        return pd.DataFrame({
            "part": held["part"].iloc[0],
            "lang": [*held["lang"], None],
            "phrase": [*held["phrase"], None],
            "slot": pd.array([*slots, None], "Int64"),
            "trie": [*[None] * len(slots), pickle.dumps(trie)],
        })

    schema = "part int, lang string, phrase string, slot bigint, trie binary"
    return written(phrases.groupBy("part").applyInPandas(build, schema), "tries")


def count_states(texts: DataFrame, tries: dict[int, Trie], codes: Codes, parts: np.ndarray, longest: int) -> DataFrame:
    """Occurrences ``n`` by ``part`` and ``slot``, and of all words by ``lang``, where ``part`` is -1.

    ``parts`` says which trie holds the phrases that begin with each word.
    """
    shared = texts.sparkSession.sparkContext.broadcast((tries, codes, np.append(parts, -1).astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, codes, parts = shared.value
        totals = {part: np.zeros(len(trie.check), np.int64) for part, trie in tries.items()}
        held, words_in, size = defaultdict(list), Counter(), 0

        def add() -> None:
            for part, states in held.items():
                totals[part] += np.bincount(np.concatenate(states), minlength=len(totals[part]))
            held.clear()

        for lang, words in by_language(batches):
            words_in[lang] += len(words.hashes)
            found = coded(words, codes, longest)
            begins = parts[found]
            for part, trie in tries.items():
                held[part] += trie.count(found, np.flatnonzero(begins == part), longest)
            size += len(found)
            if size >= HELD:
                add()
                size = 0
        add()
        for lang, n in words_in.items():
            yield send(lang, -1, np.array([n]))
        for part, total in totals.items():
            yield send("", part, total)

    def send(lang: str, part: int, total: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(total)
        owners, starts = np.unique(slots // STATES_TOGETHER, return_index=True)
        packed = [pack_sorted(own - o * STATES_TOGETHER) for o, own in zip(owners, np.split(slots, starts[1:]))]
        times = [own.tobytes() for own in np.split(total[slots], starts[1:])][: len(owners)]
        return pa.RecordBatch.from_pydict({"lang": [lang] * len(owners), "part": [part] * len(owners), "owner": owners,
                                           "slots": packed, "times": times}, schema=STATES)

    def add_up(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        (lang, part, owner), total = key, np.zeros(STATES_TOGETHER, np.int64)
        for slots, times in zip(sent["slots"], sent["times"]):
            total[unpack_sorted(slots)] += np.frombuffer(times, np.int64)
        slots = np.flatnonzero(total)
        return pd.DataFrame({"lang": lang, "part": part, "slot": slots + owner * STATES_TOGETHER, "n": total[slots]})

    sent = texts.mapInArrow(run, "lang string, part int, owner bigint, slots binary, times binary")
    return written(sent.groupBy("lang", "part", "owner").applyInPandas(add_up, "lang string, part int, slot bigint, n bigint"), "states")


STATES = pa.schema({"lang": pa.string(), "part": pa.int32(), "owner": pa.int64(), "slots": pa.binary(), "times": pa.binary()})


def phrase_counts(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of words and phrases (``lang``, ``phrase``, ``n``), and all words by language.

    Holds every phrase of up to ``longest`` words that occurs ``least`` times,
    and every word of one.
    """
    spark = texts.sparkSession
    buckets = Buckets(texts.agg(F.sum(F.octet_length(texts.columns[0]) + 1)).first()[0] or 0)
    frequent = frequent_buckets(texts, buckets, longest, least)
    chosen = [chosen_places(texts, buckets, frequent, turn, longest, least) for turn in range(buckets.rounds)]
    found = [candidates(texts, own, longest) for own in chosen]
    found = written(reduce(DataFrame.unionByName, found).distinct(), "candidates")
    number = -(-found.count() // TRIE_PHRASES)
    if not number:
        return spark.createDataFrame([], "lang string, phrase string, n bigint"), spark.createDataFrame([], "lang string, n bigint")
    part = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 1)), F.lit(number)).cast("int")
    each_word = F.explode(F.split("phrase", " ")).alias("phrase")
    words = found.select("lang", each_word).distinct()
    phrases = written(found.unionByName(words).select(part.alias("part"), "lang", "phrase"), "phrases")

    counts = []
    for first in range(0, number, TRIES_AT_ONCE):
        own = phrases.where(F.col("part").between(first, first + TRIES_AT_ONCE - 1))
        words = own.select("lang", each_word).distinct().withColumn("part", part).toPandas()
        hashes = np.zeros(len(words), np.uint64)
        for lang, rows in words.groupby("lang").indices.items():
            hashes[rows] = Words(words["phrase"].to_numpy()[rows].tolist(), lang).hashes
        codes, bits = Codes(hashes), max(4, -(-(len(words) + 1).bit_length() // 2))
        tries = build_tries(own, codes, bits, longest)
        rows = tries.where("trie IS NOT NULL").select("part", "trie").collect()
        states = count_states(texts, {row.part: pickle.loads(row.trie) for row in rows}, codes, words["part"].to_numpy(), longest)
        named = tries.where("phrase IS NOT NULL").select("part", "slot", "lang", "phrase")
        counts.append(named.join(states.where("part >= 0").drop("lang"), ["part", "slot"]).select("lang", "phrase", "n"))
    return written(reduce(DataFrame.unionByName, counts), "counts"), states.where("part < 0").select("lang", "n")


def collocations(
    documents: DataFrame, longest: int, least: int, top: int, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of every language by how much more their words occur together than apart.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at spaces and tabs; A-Z count as lower case.  A phrase has 2 to
    ``longest`` words and occurs ``a >= least`` times, overlaps included.  Cut
    in two, its parts occur ``l`` and ``r`` times, and it scores a million times
    a * a / (l * r), rounded down, at the cut where that is lowest (the first of
    equals).  A phrase is left out if a longer one that contains it occurs at
    least half as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  Equal scores rank by ``a``, then
    by the phrase's bytes.  A null language is ``und``, a null text empty;
    repeated rows count each time, other columns are ignored, and an empty table
    gives no rows.
    """
    counts, totals = phrase_counts(texts_in_batches(documents, text, lang), longest, least)
    words = F.split("phrase", " ")
    phrases = counts.where((F.size(words) > 1) & (F.col("n") >= least)).withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k) AS _left"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' '))) AS _right"),
    )
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    a, product = "CAST(a AS DECIMAL(19,0))", "CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0))"
    score = F.expr(f"CAST(({a} * {a} * 1000000BD) DIV ({product}) AS BIGINT)")
    scored = (
        cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
    )

    inner = F.expr("""
        flatten(transform(sequence(2, size(_words) - 1), len ->
            transform(sequence(1, size(_words) - len + 1), at -> array_join(slice(_words, at, len), ' '))))""")
    longer = phrases.where(F.size(words) > 2).withColumn("_words", words).select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("_longer IS NULL OR 2 * _longer < a")

    best = Window.partitionBy("lang").orderBy(F.col("_cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"
    )
