"""Remove passages that already stand in an earlier document: windows of words counted in two passes.

Any two equal windows share their anchor, the smallest hash among the short word sequences inside them. First each
block of documents sketches its anchors as counters; the merged sketches can only overestimate how many documents hold
an anchor, so windows whose anchor is estimated to be in one document need no further look. Second, the windows that
remain are grouped exactly by their hashes, which gives the smallest document that holds each.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import blocks, words

#: Words of the short sequences from which anchors are taken.
ANCHOR_WORDS = 8
RESULT = "n_words long, n_removed long, text string"


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, by joining windows of doubled width."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def windows(hashes: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document and anchor of each window of ``width`` words inside one document."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    at = np.flatnonzero(np.arange(len(hashes)) + width <= ends)
    if not len(at):
        return at, at, at.astype(np.uint64)
    short = min(ANCHOR_WORDS, width)
    starts = np.arange(len(hashes) - short + 1)
    anchors = window_minimum(words.sequence_hashes(hashes, starts, starts + short), width - short + 1)
    return at, np.repeat(np.arange(len(sizes)), sizes)[at], anchors[at]


def distinct_anchors(docs: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a block, ascending, and in how many documents each is (2 stands for more)."""
    if not len(anchors):
        return anchors, np.array([], np.uint8)
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])]
    anchors, docs = anchors[new], docs[new]
    order = np.lexsort((docs, anchors))
    anchors, docs = anchors[order], docs[order]
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return anchors[first], np.minimum(2, 1 + np.maximum.reduceat(docs, first) - docs[first]).astype(np.uint8)


def remove_repeats(docs: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also stand in a document with a smaller key.

    Words are runs of characters other than ASCII white space. Returns ``key``, ``n_words``, ``n_removed`` and
    ``text`` (kept words joined by one space), one row for each row of ``docs``. ``key`` is a whole number; rows with
    the same key count as one document that never repeats itself, rows with a NULL key keep all words and remove none
    elsewhere. NULL and empty texts have no words; other columns are ignored.
    """
    buckets = np.uint64(blocks.bucket_count(docs.sparkSession))

    def read(keys: list, texts: list[str]) -> tuple[np.ndarray, ...]:
        hashes, sizes, _ = words.word_hashes([t.encode() for t in texts])
        at, of, anchors = windows(hashes, sizes, width)
        known = np.array([k is not None for k in keys])[of]
        return hashes, sizes, at[known], of[known], anchors[known]

    def sketch(block: int, keys: list, texts: list[str]) -> pa.Table:
        anchors, found = distinct_anchors(*read(keys, texts)[3:])
        counters = (anchors >> np.uint64(32)).astype(np.uint32)
        return blocks.messages(block, blocks.squeeze(keys, texts), ((b, blocks.squeeze(blocks.squeeze_numbers(c), n)) for b, c, n in blocks.split_by_bucket((anchors % buckets).astype(np.int64), counters, found)))

    def merge(bodies: list[bytes]) -> list[bytes]:
        asked = [(blocks.unsqueeze_numbers(c), n) for c, n in map(blocks.unsqueeze, bodies)]
        _, counter = np.unique(np.concatenate([c for c, _ in asked]), return_inverse=True)
        often = np.bincount(counter, np.concatenate([n for _, n in asked]))[counter] > 1
        return [blocks.squeeze(np.packbits(x)) for x in np.split(often, np.cumsum([len(c) for c, _ in asked])[:-1])]

    def gather(block: int, documents: bytes, answers: list[bytes]) -> pa.Table:
        keys, texts = blocks.unsqueeze(documents)
        hashes, _, at, of, anchors = read(keys, texts)
        known, _ = distinct_anchors(of, anchors)
        often = np.zeros(len(known), bool)
        parts = blocks.split_by_bucket((known % buckets).astype(np.int64), np.arange(len(known)))
        for (_, places), body in zip(parts, answers, strict=True):
            often[places] = np.unpackbits(blocks.unsqueeze(body)[0], count=len(places))
        kept = np.isin(anchors, known[often])
        at, of = at[kept], of[kept]
        window = words.sequence_hashes(hashes, at, at + width)
        second = words.sequence_hashes(hashes, at, at + width, words.SECOND)
        ids = np.array([0 if k is None else k for k in keys], np.int64)[of]
        order = np.lexsort((ids, window))
        new = np.diff(window[order], prepend=~window[order][:1]) != 0
        first = order[new]
        place = np.empty(len(at), np.int64)
        place[order] = np.cumsum(new) - 1
        rank = np.argsort(np.argsort(first))  # number windows as they come in the texts: runs compress well
        first = np.sort(first)
        place = rank[place] if len(place) else place
        at_bucket = (second[first] % buckets).astype(np.int64)
        kept_documents = blocks.squeeze(keys, texts, *map(blocks.squeeze_numbers, (np.diff(at, prepend=0), np.diff(place, prepend=0), ids[first], at_bucket)))
        return blocks.messages(block, kept_documents, ((b, blocks.squeeze(*map(blocks.squeeze_numbers, x))) for b, *x in blocks.split_by_bucket(at_bucket, window[first], ids[first])))

    def smallest(bodies: list[bytes]) -> list[bytes]:
        asked = [tuple(map(blocks.unsqueeze_numbers, blocks.unsqueeze(b))) for b in bodies]
        window, ids = (np.concatenate(x) for x in zip(*asked, strict=True))
        order = np.lexsort((ids, window))
        new = np.r_[True, np.diff(window[order]) != 0]
        least = np.empty(len(ids), np.int64)
        least[order] = ids[order][new][np.cumsum(new) - 1]
        return [blocks.squeeze(np.packbits(x)) for x in np.split(least < ids, np.cumsum([len(w) for w, _ in asked])[:-1])]

    def finish(block: int, documents: bytes, answers: list[bytes]) -> pa.Table:
        keys, texts, *numbers = blocks.unsqueeze(documents)
        at, place, ids, at_bucket = map(blocks.unsqueeze_numbers, numbers)
        at, place, earlier = np.cumsum(at), np.cumsum(place), np.zeros(len(ids), bool)
        for (_, places), body in zip(blocks.split_by_bucket(at_bucket, np.arange(len(ids))), answers, strict=True):
            earlier[places] = np.unpackbits(blocks.unsqueeze(body)[0], count=len(places))
        split = [t.encode().split() for t in texts]
        ends = np.cumsum([len(w) for w in split])
        own = np.array([0 if k is None else k for k in keys], np.int64)[np.searchsorted(ends, at, side="right")]
        gone = at[earlier[place] | (own > ids[place])]
        covered = np.zeros(ends[-1] + 1, np.int32)
        np.add.at(covered, gone, 1)
        np.add.at(covered, gone + width, -1)
        kept = np.cumsum(covered[:-1]) == 0
        out, removed = [], []
        for w, end in zip(split, ends, strict=True):
            mine = kept[end - len(w) : end]
            removed.append(len(w) - int(mine.sum()))
            out.append(b" ".join(compress(w, mine.tolist()) if removed[-1] else w).decode())
        return pa.table([pa.array(keys, pa.int64()), pa.array([len(w) for w in split], pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.string())], names=[key, "n_words", "n_removed", "text"])

    packed = blocks.pack(docs.select(F.col(key).cast("long"), text), sketch)
    asked = blocks.unpack(blocks.answer(packed, merge), gather, blocks.MESSAGE)
    return blocks.unpack(blocks.answer(asked, smallest), finish, f"`{key}` long, {RESULT}")
