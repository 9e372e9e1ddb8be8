"""Find passages of benchmark items in documents: a prefix-filtered join of word shingles, then an exact comparison.

A window of an item occurs in a document only if all its shingles do, so its rarest shingle is a sufficient prefix of
the set: only that one is joined. Documents are first screened with a bitmap of fixed size, so that neither the
benchmark nor its shingles are ever sent whole to a task; what passes carries the words around it, and Spark joins and
compares it with the windows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyframe.llm import blocks, words
from rallyframe.llm.store import keep

#: Words of a shingle; a shorter item is one shingle.
SHINGLE = 5
#: Bits of the screen (2 MB), whatever the size of the benchmark; a full screen lets more through, never less.
SCREEN_BITS = 1 << 24


def hashed(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts with A-Z in lower case and other ASCII characters as spaces, their words' hashes and word counts."""
    plain = [(t or "").encode().translate(words.LETTERS) for t in texts]
    return plain, *words.word_hashes(plain)[:2]


def word_list(plain: bytes) -> list[str]:
    return [w for w in plain.decode().split(" ") if w]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    starts = np.arange(max(0, len(hashes) - size + 1))
    return words.sequence_hashes(hashes, starts, starts + size)


def item_windows(items: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Each window of each item with each of its shingles: ``item``, ``window``, ``size``, ``place``, ``span``, ``shingle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                plain, hashes, _ = hashed([t])
                found, size = word_list(plain[0]), min(width, len(hashes))
                span = min(SHINGLE, size)
                each = shingles(hashes, span).view(np.int64).tolist() if size else []
                for start in range(len(found) - size + 1 if size else 0):
                    window = " ".join(found[start : start + size])
                    rows += [(item, window, size, place, span, each[start + place]) for place in range(size - span + 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("item", pa.string()), ("window", pa.string()), ("size", pa.int32()), ("place", pa.int32()), ("span", pa.int32()), ("shingle", pa.int64())])
    return items.select(F.col(key).cast("string"), text).mapInArrow(run, "item string, window string, size int, place int, span int, shingle long")


def screen(found: DataFrame) -> tuple[list[int], np.ndarray]:
    """The lengths of the shingles (``SHINGLE`` at most) and a bitmap of their hashes."""
    spans = sorted(r[0] for r in found.select("span").distinct().collect())
    at = found.select(F.pmod("shingle", F.lit(SCREEN_BITS)).cast("int").alias("at")).distinct().toArrow().column("at").to_numpy()
    bits = np.zeros(SCREEN_BITS, bool)
    bits[at] = True
    return spans, np.packbits(bits)


def passing(hashes: np.ndarray, spans: list[int], bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of shingle, where one stands that the screen lets through, and its hash."""
    for span in spans:
        each = shingles(hashes, span)
        at = (each % np.uint64(SCREEN_BITS)).astype(np.int64)
        found = np.flatnonzero(bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1)
        yield span, found, each[found].view(np.int64)


def scan(docs: DataFrame, use: Callable, schema: str | T.StructType) -> DataFrame:
    """Apply ``use(first row number, keys, texts)`` to slices of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for whole in batches:
            for n in range(0, whole.num_rows, 500):
                batch = whole.slice(n, 500)
                yield use(number, batch.column(0), batch.column(1).to_pylist())
                number += batch.num_rows
        blocks.release()

    return docs.mapInArrow(run, schema)


def shingle_counts(docs: DataFrame, spans: list[int], bits: np.ndarray) -> DataFrame:
    """How often each screened ``shingle`` stands in the documents, counted in each slice before any shuffle."""

    def use(_: int, keys: pa.Array, texts: list) -> pa.RecordBatch:
        _, hashes, _ = hashed(texts)
        found, counts = np.unique(np.concatenate([h for _, _, h in passing(hashes, spans, bits)] or [np.array([], np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["shingle", "n"])

    return scan(docs, use, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, spans: list[int], bits: np.ndarray, width: int) -> DataFrame:
    """Each document with the places of screened shingles and the words around them."""
    kind = pa.list_(pa.struct([("at", pa.int32()), ("first", pa.int32()), ("shingle", pa.int64()), ("around", pa.list_(pa.string()))]))

    def use(number: int, keys: pa.Array, texts: list) -> pa.RecordBatch:
        plain, hashes, sizes = hashed(texts)
        ends, out = np.cumsum(sizes), [[] for _ in texts]
        for span, found, each in passing(hashes, spans, bits):
            of = np.searchsorted(ends, found, side="right")
            inside = found + span <= ends[of]
            split, last = [], -1
            for doc, at, shingle in zip(of[inside].tolist(), found[inside].tolist(), each[inside].tolist(), strict=True):
                if doc != last:
                    split, last = word_list(plain[doc]), doc
                at -= int(ends[doc] - sizes[doc])
                first = max(0, at + span - width)
                out[doc].append({"at": at, "first": first, "shingle": shingle, "around": split[first : at + width]})
        rows = pa.array(range(number, number + len(texts)), pa.int64())
        return pa.RecordBatch.from_arrays([rows, keys, pa.array(sizes), pa.array(out, kind)], ["row", "key", "n_words", "found"])

    found = T.StructType().add("row", T.LongType()).add("key", docs.schema[0].dataType).add("n_words", T.LongType())
    place = T.StructType().add("at", T.IntegerType()).add("first", T.IntegerType()).add("shingle", T.LongType()).add("around", T.ArrayType(T.StringType()))
    return scan(docs, use, found.add("found", T.ArrayType(place)))


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find every place where ``width`` consecutive words of an item stand in a document.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. An item of fewer words counts
    whole; one without words, or NULL, occurs nowhere. Returns ``key``, ``n_words``, ``n_hit`` (words inside any such
    place) and ``items`` (the keys of the items found, as sorted strings), one row for each row of ``docs``. Repeated
    rows and keys stay apart; NULL texts have no words; other columns are ignored.
    """
    docs = docs.select(key, text)
    found = keep(item_windows(items, width, item_key, item_text))
    counts = shingle_counts(docs, *screen(found))
    ranked = found.join(counts, "shingle", "left")
    rarest = ranked.groupBy("item", "window", "size").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place", "span")).alias("x"))
    prefix = keep(rarest.where("x.n > 0").select("item", "window", "size", "x.*"))
    documents = keep(candidates(docs, *screen(prefix), width))

    place = documents.select("row", "n_words", F.explode("found").alias("c")).select("row", "n_words", "c.*")
    start = F.col("at") - F.col("place")
    met = place.join(prefix, "shingle").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
    met = met.where(F.array_join(F.slice("around", start - F.col("first") + 1, F.col("size")), " ") == F.col("window"))
    met = met.select("row", "item", start.alias("start"), (start + F.col("size")).alias("end"))
    # Words of a place beyond the furthest end so far: each is counted once, however many places cover it.
    spans = met.groupBy("row", "start").agg(F.max("end").alias("end"))
    spans = spans.selectExpr("row", "greatest(0, end - greatest(start, coalesce(max(end) OVER (PARTITION BY row ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS n")
    hits = spans.groupBy("row").agg(F.sum("n").alias("n_hit"))
    named = met.select("row", "item").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    result = documents.select("row", "key", "n_words").join(hits, "row", "left").join(named, "row", "left")
    return result.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
