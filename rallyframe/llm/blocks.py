"""Ask questions about all distinct keys of a corpus without moving every word through a shuffle.

Documents are packed into blocks of bounded text. A block sends each of its distinct keys (words, windows) once, in
one compressed message for each bucket of keys; a bucket gathers the messages of all blocks, answers them, and the
answers return to the block. A key that fills a third of the corpus so costs one entry a block, not one row for each
place, and no task holds more than one bucket or one block.

A message row is (block, bucket, body). The documents of a block travel in a row of their own with a negative bucket.
"""

from __future__ import annotations

import ctypes
import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

MESSAGE = "block long, bucket long, body binary"
MESSAGE_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("body", pa.binary())])
#: Characters of text in a block; one longer document is a block by itself.
BLOCK_CHARS = 16_000_000


def squeeze(*values: Any) -> bytes:
    return zstandard.compress(pickle.dumps(values, 5), 9)


def unsqueeze(body: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(body))


def squeeze_numbers(numbers: np.ndarray) -> tuple[str, bytes]:
    """Numbers with their bytes regrouped by significance, which compresses far better than the plain array."""
    return numbers.dtype.str, numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unsqueeze_numbers(packed: tuple[str, bytes]) -> np.ndarray:
    kind = np.dtype(packed[0])
    return np.ascontiguousarray(np.frombuffer(packed[1], np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def texts_of(batches: Iterable[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (NULL: empty) of whole documents, about ``chars`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(key)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def release() -> None:
    """Give memory that is free again back to the machine: Python workers stay for the stages to come."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def bucket_count(spark: SparkSession) -> int:
    """Buckets follow the session's shuffle partitions, which are sized for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def messages(block: int, documents: bytes, by_bucket: Iterable[tuple[int, bytes]]) -> pa.Table:
    rows = [(-1 - block, documents), *by_bucket]
    return pa.table([[block] * len(rows), [r[0] for r in rows], [r[1] for r in rows]], schema=MESSAGE_ARROW)


def split_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, its part of each column), buckets ascending, order kept within a bucket."""
    order = np.argsort(buckets, kind="stable")
    at = buckets[order]
    edges = [*np.flatnonzero(np.diff(at, prepend=-1)), len(at)]
    for start, end in pairwise(edges):
        yield int(at[start]), *(c[order[start:end]] for c in columns)


def pack(docs: DataFrame, packer: Callable[[int, list, list[str]], pa.Table]) -> DataFrame:
    """Pack the documents (id, text) into blocks; ``packer(block, ids, texts)`` makes a block's messages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, (ids, texts) in enumerate(texts_of(batches)):
            yield from packer(first + n, ids, texts).to_batches()
        release()

    return docs.mapInArrow(run, MESSAGE)


def answer(packed: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Answer the messages of each bucket together; documents pass through unchanged."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table
        return table.set_column(2, "body", pa.array(reply(table.column("body").to_pylist()), pa.binary()))

    return packed.groupBy("bucket").applyInArrow(run, MESSAGE)


def unpack(answered: DataFrame, finish: Callable[[int, bytes, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """Give each block its documents and the answers to its messages, ordered by bucket."""

    def run(table: pa.Table) -> pa.Table:
        bodies = table.sort_by("bucket").column("body").to_pylist()
        return finish(table.column("block")[0].as_py(), bodies[0], bodies[1:])

    return answered.groupBy("block").applyInArrow(run, schema)
