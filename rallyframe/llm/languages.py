"""Name the language of a text with one character model for each language.

The models are interpolated Kneser-Ney: a character's probability after the three before it, mixed with those after
fewer characters. They are learnt from a bounded sample of labelled documents. All languages share sorted arrays of
hashed character sequences, so one search finds a sequence's probabilities in every language at once. The language
with the lowest cross-entropy for each character wins; texts that fit even it far worse than its own held-back sample
are rejected.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyframe.llm import blocks, words

ORDER, DISCOUNT = 4, 0.75
#: The sample: documents of each language at most (about), and the characters that are taken of each at most.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 5_000
#: Every so many-th sample document is held back to learn how well the language's own texts fit.
HELD_BACK = 5
UNKNOWN = "und"
#: Stands before each text, once for each character of context.
EDGE = "\x00" * (ORDER - 1)
CHUNK = 500_000
#: Added to a mark's code point; marks are part of words, but no letters.
MARK = 1 << 21


@lru_cache(1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, ``MARK`` more if it is a mark on one, or else a space."""
    kinds = (unicodedata.category(chr(n))[0] for n in range(0x110000))
    return np.array([n if kind == "L" else n + MARK if kind == "M" else 32 for n, kind in enumerate(kinds)], np.uint32)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in lower case, each other run as one space and edges before each; where each text begins."""
    texts = [t.lower().replace("\x00", " ") for t in texts]
    codes = np.frombuffer((EDGE + EDGE.join(texts)).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *(len(t) + len(EDGE) for t in texts)])[:-1]
    plain = np.where(codes == 0, 0, letters()[codes])
    kept = (plain != 32) | (np.r_[0, plain[:-1]] != 32)
    return plain[kept], np.searchsorted(np.flatnonzero(kept), starts)


def sequences(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the sequences of 0, 1, ... ``ORDER`` characters that end at each place."""
    out = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        before = np.r_[np.uint64(1), out[-1][:-1]]
        out.append(words.mix(before * words.BASE + codes.astype(np.uint64) + np.uint64(1)))
    return out


def find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each asked hash in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


class Languages:
    """Character models of all languages, and how well the languages' own texts fit them."""

    def __init__(self, samples: dict[str, list[str]]):
        self.names = sorted(samples)
        taught = {k: [t for n, t in enumerate(v) if n % HELD_BACK or len(v) < HELD_BACK] for k, v in samples.items()}
        self.learn([taught[k] for k in self.names])
        self.limits = []
        for n, name in enumerate(self.names):
            held = samples[name][::HELD_BACK]
            entropy, sizes = self.entropies(held)
            own = entropy[sizes > 0, n]
            # Short texts scatter more: the allowance shrinks with the root of the length.
            self.limits.append((own.mean() + max(1.0, 6 * own.std()), 12.0) if len(own) else (np.inf, 0.0))

    def learn(self, texts: list[list[str]]) -> None:
        seen = []
        for each in texts:
            codes, _ = characters(each)
            hashes, inside = sequences(codes), codes != 0
            seen.append([h[inside] for h in hashes] + [np.roll(h, 1)[inside] for h in hashes])
        alphabet = len(np.unique(np.concatenate([s[1] for s in seen]))) + 1
        self.keys, self.logs = [np.zeros(1, np.uint64)], [np.full((1, len(texts)), -np.log(alphabet), np.float32)]
        self.contexts, self.backoff = [self.keys[0]], [self.logs[0]]
        for order in range(1, ORDER + 1):
            keys, first = np.unique(np.concatenate([s[order] for s in seen]), return_index=True)
            context = np.concatenate([s[ORDER + order] if order > 1 else s[0] for s in seen])[first]
            shorter = np.concatenate([s[order - 1] for s in seen])[first]
            contexts, of = np.unique(context, return_inverse=True)
            counts = np.zeros((len(keys), len(texts)))
            for n, s in enumerate(seen):
                if order == ORDER:
                    found, count = np.unique(s[order], return_counts=True)
                else:  # in how many ways the sequence goes on to the left
                    _, some = np.unique(s[order + 1], return_index=True)
                    found, count = np.unique(s[order][some], return_counts=True)
                counts[np.searchsorted(keys, found), n] = count
            total, kinds = np.zeros((2, len(contexts), len(texts)))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower = np.exp(self.logs[-1][find(self.keys[-1], shorter)[0]])
            self.keys.append(keys)
            self.logs.append(np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[of] + rest[of] * lower).astype(np.float32))
            self.contexts.append(contexts)
            self.backoff.append(np.log(rest).astype(np.float32))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy for each character in each language, and the number of letters, of each text."""
        codes, starts = characters(texts)
        hashes = sequences(codes)
        logs, left = np.zeros((len(codes), len(self.names)), np.float32), np.flatnonzero(codes)
        for order in range(ORDER, -1, -1):
            at, there = find(self.keys[order], hashes[order][left])
            logs[left[there]] += self.logs[order][at[there]]
            left = left[~there]
            if order and len(left):
                context = hashes[order - 1][left - 1] if order > 1 else np.zeros(len(left), np.uint64)
                at, there = find(self.contexts[order], context)
                logs[left[there]] += self.backoff[order][at[there]]
        count = np.add.reduceat(codes != 0, starts, dtype=np.int64)
        return -np.add.reduceat(logs, starts, axis=0, dtype=np.float64) / np.maximum(count, 1)[:, None], np.add.reduceat((codes > 32) & (codes < MARK), starts, dtype=np.int64)

    def name(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is rejected, of each text."""
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(1)
        least = entropy[np.arange(len(best)), best]
        score = 1 / np.exp((least[:, None] - entropy) * np.minimum(sizes, 50)[:, None]).sum(1)
        level, scatter = np.array(self.limits)[best].T
        none = sizes == 0
        return [UNKNOWN if n else self.names[b] for n, b in zip(none, best, strict=True)], np.where(none, 0, score), none | (least > level + scatter / np.sqrt(np.maximum(sizes, 1)))


def in_fold(key: str, fold: tuple[int, int]) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % fold[0] == fold[1], F.lit(False))


def learn_languages(docs: DataFrame, fold: tuple[int, int] = (4, 2), key: str = "doc_id", text: str = "text", lang: str = "lang") -> Languages | None:
    """Learn from about ``SAMPLE_DOCS`` labelled documents of each language outside the fold, chosen by their keys.

    Of each at most ``SAMPLE_CHARS`` characters are learnt, from a place that its key decides.
    """
    known = docs.where(~in_fold(key, fold) & F.col(lang).isNotNull() & F.col(text).isNotNull())
    start = F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    piece = F.col(text).substr(start, F.lit(SAMPLE_CHARS)).alias(text)
    counts = dict(known.groupBy(lang).count().collect())
    samples = defaultdict(list)
    if counts:
        share = F.lit(0.0)
        for name, n in counts.items():
            share = F.when(F.col(lang) == name, SAMPLE_DOCS / n).otherwise(share)
        drawn = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) < share * (1 << 30)
        for name, t in sorted(known.where(drawn).select(lang, piece).collect(), key=lambda r: (r[0], crc32(r[1].encode()), r[1])):
            samples[name].append(t)
    return Languages(samples) if samples else None


def name_languages(docs: DataFrame, models: Languages | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Name the language of whole texts: ``key``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``, for each row.

    NULL texts and texts without a letter are ``und``, score 0 and rejected; so are all texts without any models.
    Only the text decides. Repeated rows stay; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes, n = np.cumsum([len(t) for t in texts]), 0
            while n < len(texts):
                end = max(n + 1, int(np.searchsorted(sizes, (sizes[n - 1] if n else 0) + CHUNK)))
                some = texts[n:end]
                names, score, rejected = held.value.name(some) if held.value else ([UNKNOWN] * len(some), np.zeros(len(some)), np.ones(len(some), bool))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(n, end - n), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], [key, "lang_pred", "score", "rejected"])
                n = end
        blocks.release()

    found = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("rejected", T.BooleanType())]
    schema = T.StructType([T.StructField(n, t) for n, t in [(key, docs.schema[key].dataType), *found]])
    return docs.select(key, text).mapInArrow(run, schema)
