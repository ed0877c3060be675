"""Token files: Arrow files of equal-length sequences that map into memory.

Each part is an Arrow IPC file whose batches hold two fixed-size-list columns:
``ids`` and ``mask`` (true where an id is real, false in the padding at the end
of the part).  The values are not compressed, so a reader maps the file and
takes any sequence without copying or decoding.  A second Arrow file beside it
lists the documents of the part with their lengths.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import TEXTS_AT_ONCE, much_at_once, written
from .tokens import encoder, largest_id

SEQUENCES_PER_BATCH = 1024


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a URI, and the path on it; Hadoop's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


class TokenFile:
    """One part: its sequences by number, its documents in order."""

    def __init__(self, path: str) -> None:
        store, root = file_system(path)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        self.batches = ipc.open_file(store.open_input_file(f"{root}.arrow"))
        self.listed = ipc.open_file(store.open_input_file(f"{root}.documents.arrow"))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch, row = self.batches.get_batch(number // SEQUENCES_PER_BATCH), number % SEQUENCES_PER_BATCH
        ids, mask = batch.column("ids")[row].values, batch.column("mask")[row].values
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """The id and the token ids of each document, reading one batch at a time."""
        held, batch = np.empty(0, np.uint16), 0
        for k in range(self.listed.num_record_batches):
            part = self.listed.get_batch(k)
            for doc_id, count in zip(part.column("doc_id").to_pylist(), part.column("n_tokens").to_pylist()):
                while len(held) < count:
                    more = self.batches.get_batch(batch)
                    real = more.column("mask").flatten().to_numpy(zero_copy_only=False)
                    held, batch = np.concatenate([held, more.column("ids").flatten().to_numpy()[real]]), batch + 1
                yield doc_id, held[:count]
                held = held[count:]


def _sequences(ids: np.ndarray, real: int, length: int, schema: pa.Schema) -> pa.RecordBatch:
    mask = pa.array(np.arange(len(ids)) < real)
    lists = [pa.FixedSizeListArray.from_arrays(a, length) for a in (pa.array(ids), mask)]
    return pa.RecordBatch.from_arrays(lists, schema=schema)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the token ids of all whole texts in ascending id order; return the list of parts.

    ``folder`` is a URI that all executors can write to.  ``end_id`` ends each
    document.  Each row of the result names one part: ``path``, ``tokens``
    (without padding) and ``first_token``, the ids in the parts before it.
    Ids are stored in 16 bits where the vocabulary allows.  Only listed parts
    count: a task that is run again writes under another name.  A null or
    empty text is the end id alone; null ids come first and repeated ids stay
    side by side.  An empty table gives no parts.
    """
    kind = pa.uint16() if max(end_id, largest_id(tokenizer)) < 1 << 16 else pa.uint32()
    schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
    rows = documents.select(F.col(id_column).cast("bigint"), text).repartitionByRange(id_column)
    rows = rows.sortWithinPartitions(id_column)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name, block = f"part-{uuid.uuid4().hex}", length * SEQUENCES_PER_BATCH
        held, total, doc_ids, lengths = np.empty(0, kind.to_pandas_dtype()), 0, [], []
        end = np.array([end_id], held.dtype)
        with store.open_output_stream(f"{root}/{name}.arrow") as out, ipc.new_file(out, schema) as sequences:
            for part in much_at_once(batches, text=1):
                found = encode([t or "" for t in part.column(1).to_pylist()])
                doc_ids += part.column(0).to_pylist()
                lengths += [len(ids) + 1 for ids in found]
                held = np.concatenate([held, *(a for ids in found for a in (ids, end))], dtype=held.dtype, casting="unsafe")
                while len(held) >= block:
                    sequences.write_batch(_sequences(held[:block], block, length, schema))
                    held, total = held[block:], total + block
            if len(held):
                padded = np.pad(held, (0, -len(held) % length))
                sequences.write_batch(_sequences(padded, len(held), length, schema))
                total += len(held)
        if not doc_ids:
            return
        listed = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.documents.arrow") as out, ipc.new_file(out, listed.schema) as file:
            file.write_table(listed)
        order = doc_ids[0] if doc_ids[0] is not None else -(1 << 63)
        yield pa.RecordBatch.from_pylist([{"first_id": order, "path": f"{folder}/{name}", "tokens": total}])

    parts = written(rows.mapInArrow(write, "first_id bigint, path string, tokens bigint"), "parts")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first_token", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(parts: DataFrame) -> DataFrame:
    """The documents in the listed parts, read from the files.

    One row per document: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, at = [], part["first_token"]
                for doc_id, ids in TokenFile(part["path"]).documents():
                    rows.append((doc_id, at, len(ids), ids.astype("<u4").tobytes()))
                    at += len(ids)
                    if len(rows) == TEXTS_AT_ONCE:
                        yield as_batch(rows)
                        rows = []
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    spread = parts.select("path", "first_token").repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
