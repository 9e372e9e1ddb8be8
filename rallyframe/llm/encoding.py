"""Byte-level BPE encoding through a table of distinct words, and decoding through the table of pieces.

BPE never joins across the words of its split pattern, so a text's ids are its words' ids in order. Texts are split in
Spark tasks, every distinct word of the corpus is encoded once, and the ids return to the places of the word.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rallyframe.llm import blocks

#: The split pattern of byte-level BPE.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ids that are joined with their pieces at a time.
DECODED = 500_000
#: Characters on whose classes all Unicode versions agree; other texts are split by the tokenizer itself.
SETTLED = regex.compile(r"[\x00-˿‐-‧€]*+")


@lru_cache(2)
def load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splitter(path: str) -> Callable[[str], list[str]]:
    """A function from a text to its words; a special token written in the text is one word."""
    find = regex.compile(WORDS).findall
    tokenizer = load(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def words(text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return find(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if cut is None or not any(s in text for s in special):
            return words(text)
        return [w for n, part in enumerate(cut.split(text)) if part for w in ([part] if n % 2 else words(part))]

    return split


@lru_cache(2)
def pieces(path: str) -> list[bytes]:
    """The bytes of every id: printable characters stand for themselves, all other bytes for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    out = [b""] * (1 + max([*known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])]))
    for piece, n in known["model"]["vocab"].items():
        out[n] = bytes(byte_of[c] for c in piece)
    for token in known["added_tokens"]:
        out[token["id"]] = token["content"].encode()
    return out


@lru_cache(2)
def piece_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces in one array, and where each id's piece starts there and how long it is."""
    found = pieces(path)
    lengths = np.array([len(p) for p in found], np.int64)
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum(lengths) - lengths, lengths


def join_pieces(path: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some ids one after another, and where each ends: a join of the ids with the table of pieces."""
    flat, starts, lengths = piece_table(path)
    each = lengths[ids]
    ends = np.cumsum(each)
    return flat[np.repeat(starts[ids] - ends + each, each) + np.arange(each.sum())], ends


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", back: str | None = None) -> DataFrame:
    """Encode whole texts: ``key`` and ``ids`` (array of int), one row for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file that all executors can read. NULL and empty texts give no ids,
    repeated rows stay, and other columns are ignored. ``back`` names a further column for the text that the ids decode
    to (see ``decode``), which is cheapest where the ids are at hand.
    """
    buckets = blocks.bucket_count(docs.sparkSession)

    def pack(block: int, keys: list, texts: list[str]) -> pa.Table:
        split, seen = splitter(tokenizer), defaultdict(count().__next__)
        places, sizes = array("I"), []
        for n, t in enumerate(texts):
            before = len(places)
            places.extend(map(seen.__getitem__, split(t)))
            sizes.append(len(places) - before)
            texts[n] = None
        places, words = np.array(places, np.uint32), np.array([*seen, None], object)[:-1]
        order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")  # frequent words: small numbers
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words), dtype=np.uint32)
        words = words[order]
        at = np.array([xxhash.xxh64_intdigest(w) % buckets for w in words], np.int64)
        documents = blocks.squeeze(keys, sizes, blocks.squeeze_numbers(rank[places]), at.astype(np.uint32))
        return blocks.messages(block, documents, ((b, blocks.squeeze(w.tolist())) for b, w in blocks.split_by_bucket(at, words)))

    def reply(bodies: list[bytes]) -> list[bytes]:
        asked = [blocks.unsqueeze(b)[0] for b in bodies]
        distinct = list({w for words in asked for w in words})
        ids = {}
        for n in range(0, len(distinct), 10_000):
            part = distinct[n : n + 10_000]
            ids |= zip(part, (e.ids for e in load(tokenizer).encode_batch_fast(part, add_special_tokens=False)), strict=True)
        out = []
        for words in asked:
            found = [ids[w] for w in words]
            flat = np.array([i for f in found for i in f], np.uint32)
            out.append(blocks.squeeze(blocks.squeeze_numbers(np.array([len(f) for f in found], np.uint32)), blocks.squeeze_numbers(flat)))
        return out

    def finish(block: int, documents: bytes, answers: list[bytes]) -> pa.Table:
        keys, sizes, places, at = blocks.unsqueeze(documents)
        places = blocks.unsqueeze_numbers(places).astype(np.int64)
        parts = [[blocks.unsqueeze_numbers(x) for x in blocks.unsqueeze(a)] for a in answers]
        lengths, starts = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        order = np.argsort(at, kind="stable")
        lengths[order] = np.concatenate([p[0] for p in parts] or [np.array([], np.int64)])
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        flat = np.concatenate([p[1] for p in parts] or [np.array([], np.uint32)]).astype(np.int32)
        each = lengths[places]
        ends = np.cumsum(each)
        stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        word_stops, found, n = np.concatenate([[0], np.cumsum(sizes)]), [], 0
        while n < len(keys):  # about DECODED ids at a time
            end = max(n + 1, int(np.searchsorted(stops, stops[n] + DECODED, side="right")) - 1)
            words = slice(*word_stops[[n, end]])
            ids = flat[np.repeat(starts[places[words]] - ends[words] + each[words], each[words]) + np.arange(stops[n], stops[end])]
            some = {key: pa.array(keys[n:end], pa_key), "ids": pa.ListArray.from_arrays(pa.array((stops[n : end + 1] - stops[n]).astype(np.int32)), pa.array(ids))}
            if back:
                letters, after = join_pieces(tokenizer, ids)
                after = np.concatenate([[0], after])[stops[n : end + 1] - stops[n]].astype(np.int64)
                # A text's own words always join to whole characters again.
                some[back] = pa.LargeStringArray.from_buffers(end - n, pa.py_buffer(after), pa.py_buffer(letters)).cast(pa.string())
            found.append(pa.RecordBatch.from_pydict(some))
            n = end
        return pa.Table.from_batches(found)

    pa_key = arrow_type(docs, key)
    answered = blocks.answer(blocks.pack(docs.select(key, text), pack), reply)
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>" + (f", `{back}` string" if back else "")
    return blocks.unpack(answered, finish, schema)


def arrow_type(docs: DataFrame, key: str) -> pa.DataType:
    """The Arrow type of a key column (whole numbers or strings)."""
    kinds = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64()}
    return kinds[type(docs.schema[key].dataType)]


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text of each row's ids, special tokens included, by joining every id with its piece.

    The pieces come from the tokenizer file, so their number is bounded by its vocabulary. NULL ids give NULL.
    """
    schema = T.StructType([*(f for f in encoded.schema if f.name != into), T.StructField(into, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for n in range(0, whole.num_rows, 1000):
                batch = whole.slice(n, 1000)
                texts = [None if i.values is None else join_pieces(tokenizer, i.values.to_numpy())[0].tobytes().decode("utf-8", "replace") for i in batch.column(ids)]
                kept = {f.name: batch.column(f.name) for f in schema if f.name != into}
                yield pa.RecordBatch.from_pydict(kept | {into: pa.array(texts, pa.string())})

    return encoded.mapInArrow(run, schema)
