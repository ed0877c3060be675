"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Only compressed hashes travel between the partitions at first.  Texts are
shuffled for the suspects alone, the documents whose hash occurs twice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import keep_listed, map_texts, written

WHITE_SPACE = " \t\n\x0b\f\r"

# Hashes are drawn from this many values per document, so that about one
# document in a thousand is a suspect by chance alone.
VALUES_PER_DOCUMENT = 1024

# Parties of the exchange.  Each sends a list to every owner, so their number grows
# only where more than LARGEST_PARTY hashes, about 1.6 GB, would meet in one.
PARTIES = 3_000
SMALLEST_PARTY, LARGEST_PARTY = 1_000_000, 16_000_000


def golomb_encode(values: np.ndarray, mean_gap: int) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice coded gaps.

    The first byte holds the number of remainder bits.  All quotients follow in
    unary, then all remainders, so that both are read without a loop.
    """
    shift = max(0, int(mean_gap).bit_length() - 1)
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return bytes([shift]) + np.packbits(np.concatenate([unary, rest.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(coded: bytes, count: int) -> np.ndarray:
    """The integers that were encoded; ``count`` says how many."""
    if not count:
        return np.empty(0, np.int64)
    shift, bits = coded[0], np.unpackbits(np.frombuffer(coded, np.uint8, offset=1))
    ends = np.flatnonzero(bits)[:count] + 1
    rest = bits[ends[-1] : ends[-1] + count * shift].reshape(count, shift).astype(np.int64)
    gaps = ((np.diff(ends, prepend=0) - 1) << shift) + (rest << np.arange(shift)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1


def text_digests(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per document: its id, the SHA-256 of its text without white space and the hash's first bits."""

    def start():
        remove = WHITE_SPACE.encode()

        def work(texts: list[str]) -> tuple[list, ...]:
            found = [hashlib.sha256(t.encode("utf-8", "surrogatepass").translate(None, remove)) for t in texts]
            return [h.hexdigest() for h in found], [int.from_bytes(h.digest()[:7]) for h in found]

        return work

    added = {"text_sha256": pa.string(), "hash": pa.int64()}
    return written(map_texts(documents.select(id_column, text), text, added, start), "digests")


def number_of_parties(documents: int, cores: int) -> int:
    """Parties among which the hashes of so many documents are divided."""
    size = min(LARGEST_PARTY, max(SMALLEST_PARTY, -(-documents // PARTIES)))
    return max(cores, -(-documents // size))


def suspected(digests: DataFrame, id_column: str) -> DataFrame:
    """Ids of the documents whose hash occurs more than once.

    Every party sorts its hashes, drops its own repeats and sends each owner of
    a range of values one compressed list.  The owner answers each list with a
    bitmap of the hashes that another party holds as well.
    """
    total = digests.count()
    parties = number_of_parties(total, digests.sparkSession.sparkContext.defaultParallelism)
    values = max(1, total) * VALUES_PER_DOCUMENT
    rows = digests.select(
        id_column,
        F.pmod(F.xxhash64(id_column), F.lit(parties)).cast("int").alias("party"),
        (F.col("hash") % values).alias("value"),
    )
    width = -(-values // parties)

    def sorted_lists(held: pd.DataFrame) -> list[np.ndarray]:
        own = np.unique(held["value"].to_numpy())
        return np.split(own, np.searchsorted(own, np.arange(1, parties) * width))

    def send(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        sent = [
            (key[0], owner, len(part), golomb_encode(part - owner * width, width // len(part)))
            for owner, part in enumerate(sorted_lists(held))
            if len(part)
        ]
        return pd.DataFrame(sent, columns=["party", "owner", "count", "coded"])

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        parts = [golomb_decode(c, n) for c, n in zip(lists["coded"], lists["count"])]
        found, times = np.unique(np.concatenate(parts), return_counts=True)
        shared = found[times > 1]
        bitmaps = [np.packbits(np.isin(p, shared, assume_unique=True)).tobytes() for p in parts]
        return pd.DataFrame({"party": lists["party"], "owner": lists["owner"], "bitmap": bitmaps})

    def decide(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        bitmaps = dict(zip(answers["owner"], answers["bitmap"]))
        shared = [
            part[np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8), count=len(part)).astype(bool)]
            for owner, part in enumerate(sorted_lists(held))
            if len(part)
        ]
        again = held["value"].duplicated(keep=False) | held["value"].isin(np.concatenate(shared) if shared else [])
        return held.loc[again, [id_column]]

    sent = rows.select("party", "value").groupBy("party").applyInPandas(
        send, "party int, owner int, count int, coded binary"
    )
    answers = sent.groupBy("owner").applyInPandas(answer, "party int, owner int, bitmap binary")
    return rows.groupBy("party").cogroup(answers.groupBy("party")).applyInPandas(decide, rows.select(id_column).schema)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Of equal texts, the one with the most code points stays, then the one with
    the smallest id.  Returns one row per document: its id, ``keep_id`` (the id
    of the one that stays), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text without white space).  A null text counts as empty, and empty
    texts equal each other.  A null id sorts before all others; rows that
    repeat an id and a text are copies that share one decision.  Other columns
    are ignored, and an empty table gives no rows.
    """
    digests = text_digests(documents, id_column, text)
    suspects = written(suspected(digests, id_column).distinct(), "suspects")
    bare = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    texts = keep_listed(documents.select(id_column, text), suspects, id_column)
    groups = written(
        texts.select(
            bare.alias("bare"),
            F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("shorter"), F.col(id_column).alias("id")).alias("rank"),
        )
        .groupBy(F.sha2("bare", 256).alias("text_sha256"))
        .agg(
            F.count("*").alias("group_size"),
            F.min("rank").alias("first"),
            (F.min("bare") == F.max("bare")).alias("same_bytes"),
        )
        .where("group_size > 1")
        .select(
            "text_sha256",
            "group_size",
            "first",
            F.when(F.col("same_bytes"), True)
            .otherwise(F.raise_error(F.lit("different texts have the same SHA-256")).cast("boolean"))
            .alias("verified"),
        ),
        "groups",
    )
    keep_id = F.when(F.col("verified"), F.col("first.id")).otherwise(F.col(id_column))
    return digests.join(groups, "text_sha256", "left").select(
        id_column,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col(id_column).eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
