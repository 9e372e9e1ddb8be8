"""Write the token ids of a corpus so that any single token can be read without decoding what stands around it.

An id is cut into bytes. The lowest bytes of all ids stand one after another in the first level, and one bit for each
tells whether the id goes on; the next bytes of those that do stand in the second level, and so on. To find an id's
place in the next level, count the set bits before it: a directory holds their number for every block of bits.

Documents are stored in the order of their keys, in segments of whole documents, as rows of a Parquet table. Spark
commits that table as a whole, so lost executors leave no half-written files, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rallyframe.llm import blocks

#: Ids in a segment, about; a longer document is a segment by itself.
SEGMENT = 1 << 20
#: Bits for each entry of a rank directory.
BLOCK = 512
#: Characters of text encoded together, and distinct pieces of text that a task remembers.
CHARS, PIECES = 4_000_000, 500_000
#: Text whose words can be told apart here, and those words; a line break stands between pieces.
PLAIN = regex.compile("[\\x00-\\x7fÀ-ÿ]*+")
WORDS = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LEVELS = "array<struct<bytes: binary, goes_on: binary, ranks: binary>>"
LEVELS_ARROW = pa.list_(pa.struct([("bytes", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))

Level = dict[str, bytes]


def pack(ids: np.ndarray) -> list[Level]:
    """The levels of some ids (unsigned 32-bit numbers)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> np.uint32(8)
        goes_on = np.packbits(more > 0)
        ones = np.bitwise_count(np.pad(goes_on, (0, -len(goes_on) % (BLOCK // 8)))).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append({"bytes": rest.astype(np.uint8).tobytes(), "goes_on": goes_on.tobytes(), "ranks": ranks.tobytes()})
        rest = more[more > 0]
    return levels


def unpack(levels: list[Level]) -> np.ndarray:
    """All ids of some levels."""
    rest = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["bytes"], np.uint8).astype(np.uint32)
        ids[np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(ids)).astype(bool)] |= rest << np.uint32(8)
        rest = ids
    return rest


def id_at(levels: list[Level], place: int) -> int:
    """One id, by looking at one byte, one bit and one block of bits in each level."""
    found = 0
    for n, level in enumerate(levels):
        found |= level["bytes"][place] << 8 * n
        byte, bit = divmod(place, 8)
        if not level["goes_on"][byte] >> 7 - bit & 1:
            break
        start = place // BLOCK * BLOCK // 8
        before = int.from_bytes(level["goes_on"][start : byte + 1], "big") >> 8 - bit
        place = int.from_bytes(level["ranks"][place // BLOCK * 4 :][:4], "little") + before.bit_count()
    return found


@lru_cache(2)
def load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Lists:
    """Numbered lists of ids, one after another in a single array."""

    def __init__(self) -> None:
        self.lengths, self.starts, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, flat])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some lists in turn, and where each ends."""
        each = self.lengths[numbers]
        ends = np.cumsum(each)
        return self.flat[np.repeat(self.starts[numbers] - ends + each, each) + np.arange(each.sum())], ends


class Encoder:
    """Encodes texts with a word-level tokenizer, each distinct piece of text once.

    Texts are cut at spaces, and what stands between them into the words that the tokenizer tells apart. The end of a
    word shows in its last id, so many words are encoded in one call.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = load(tokenizer)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[n for piece, n in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.seen, self.words = defaultdict(count().__next__), defaultdict(count().__next__)
        self.pieces_ids, self.word_ids = Lists(), Lists()

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many ids each has."""
        if len(self.seen) > PIECES:
            self.forget()
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        numbers = np.fromiter(map(self.seen.__getitem__, chain.from_iterable(pieces)), np.int64, sum(map(len, pieces)))
        self.learn(list(self.seen)[len(self.pieces_ids.lengths) :])
        ids, ends = self.pieces_ids.take(numbers)
        stops = np.concatenate([[0], ends])[np.cumsum([len(p) for p in pieces], dtype=np.int64)]
        return np.insert(ids, stops, end), np.diff(stops, prepend=0) + 1

    def learn(self, new: list[str]) -> None:
        """Encode pieces not seen before."""
        # Of other characters Unicode versions may differ, and special tokens are no words; the tokenizer cuts those.
        odd = {n: self.tokenizer.encode(p, add_special_tokens=False).ids for n, p in enumerate(new) if not PLAIN.fullmatch(p) or "<|" in p}
        found = WORDS.findall("\n".join("" if n in odd else p for n, p in enumerate(new)).lower())
        numbers = np.fromiter(map(self.words.__getitem__, found), np.int64, len(found))
        unknown = list(self.words)[len(self.word_ids.lengths) :]
        batch = self.tokenizer.encode_batch_fast([" ".join(unknown[n : n + 2000]) for n in range(0, len(unknown), 2000)], add_special_tokens=False)
        flat = np.fromiter(chain.from_iterable(e.ids for e in batch), np.uint32)
        lengths = np.diff(np.flatnonzero(self.ends_word[flat]) + 1, prepend=0)
        if "\n" in unknown:  # stands between two pieces and has no ids
            lengths = np.insert(lengths, unknown.index("\n"), 0)
        self.word_ids.add(flat, lengths)
        ids, ends = self.word_ids.take(numbers)
        ends = np.concatenate([[0], ends])[np.append(np.flatnonzero(numbers == self.words["\n"]), len(numbers))] if new else ends[:0]
        if odd:
            places = np.fromiter(odd, np.int64)
            at = np.repeat(ends[places], [len(i) for i in odd.values()])
            ids = np.insert(ids, at, np.fromiter(chain.from_iterable(odd.values()), np.uint32))
            more = np.zeros(len(new), np.int64)
            more[places] = [len(i) for i in odd.values()]
            ends = ends + np.cumsum(more)
        self.pieces_ids.add(ids, np.diff(ends, prepend=0))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write their ids under the new folder ``path``, in ascending order of ``key``, NULL first.

    ``tokenizer`` is the path of a word-level BPE file that all executors can read; each text is followed by the id
    ``end``, so NULL and empty texts have just that. Repeated rows stay, other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number, first = Encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        keys, sizes, held = [], [], []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"shard": shard, "segment": number, "first": first, "n": len(ids), "keys": keys, "sizes": np.concatenate(sizes), "levels": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n", pa.int64()),
                            ("keys", pa.list_(arrow_key)), ("sizes", pa.list_(pa.int64())), ("levels", LEVELS_ARROW)])
        for some, texts in blocks.texts_of(batches, CHARS):
            ids, counts = encoder.encode(texts, end)
            keys, sizes, held = keys + some, [*sizes, counts], [*held, ids]
            if sum(map(len, held)) >= SEGMENT:
                yield segment()
                first, number = first + sum(map(len, held)), number + 1
                keys, sizes, held = [], [], []
        if keys:
            yield segment()

    arrow_key = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[kind]
    # The hash splits a key that very many rows repeat over several tasks.
    order = [F.col(key), F.xxhash64(text)]
    ordered = docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"shard int, segment int, first long, n long, keys array<{kind}>, sizes array<long>, levels {LEVELS}"
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/segments")
    # One row for each task that wrote: the ids before its first.
    shards = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/shards")


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments; ``first`` counts all ids before each."""
    found = spark.read.parquet(f"{path}/segments").join(spark.read.parquet(f"{path}/shards"), "shard")
    return found.withColumn("first", F.col("start") + F.col("first")).drop("start")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The stored documents: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit numbers, lowest byte first, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    stored = segments(spark, path).select("keys", "first", "sizes", "levels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                keys, first, sizes, levels = (batch.column(c)[n] for c in range(4))
                sizes, ids = sizes.values.to_numpy(zero_copy_only=False), unpack(levels.as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(first.as_py() + ends - sizes), pa.array(sizes), body.cast(pa.binary())], [key, "start", "n_tokens", "ids"]
                )

    kind = stored.schema["keys"].dataType.elementType.simpleString()
    return stored.mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, path: str, positions: DataFrame, position: str = "position") -> DataFrame:
    """The id at each asked position of the whole corpus (column ``position``, from 0): ``position`` and ``id``.

    Positions beyond the end and NULL have no row; repeated ones stay. Only the bytes around each id are looked at. Many
    positions of one segment are dealt over several tasks.
    """
    part = lambda p: F.floor(p / SEGMENT)
    index = segments(spark, path).select("shard", "segment", "first", "n")
    index = index.withColumn("part", F.explode(F.sequence(part(F.col("first")), part(F.col("first") + F.col("n") - 1))))
    asked = positions.select(F.col(position).cast("long").alias("position")).withColumn("part", part(F.col("position")))
    placed = asked.join(index, "part").where("position >= first AND position < first + n")
    some = placed.groupBy("shard", "segment", "first", (F.col("position") % 16).alias("deal")).agg(F.collect_list("position").alias("positions"))
    found = some.drop("first").join(segments(spark, path).select("shard", "segment", "first", "levels"), ["shard", "segment"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                places, first, levels = (batch.column(c)[n].as_py() for c in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array([id_at(levels, p - first) for p in places], pa.int64())], ["position", "id"])

    return found.select("positions", "first", "levels").mapInArrow(run, "position long, id long")
