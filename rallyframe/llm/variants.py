"""Group spelling variants: each word with the far more frequent word that one edit makes of it.

Every word's one-letter edits are tried against Bloom filters of the vocabulary, one for each length of word. The
filters have a fixed greatest size, so every task can hold them; a larger vocabulary only lets more strangers through.
What they let through is joined with the vocabulary itself, which decides.

Letters are those of the Latin-1 alphabet, so a word is a row of bytes, and the hash of an edited word follows from sums
over the unedited one. One of two words that differ by an inserted letter finds the other by deleting it, so no insertion
is tried, and of two letters that replace each other only the larger is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import blocks, words
from rallyframe.llm.store import keep

LETTERS = regex.compile("[A-Za-zÀ-ÿ]+")
#: Characters of text counted together, and words whose edits are tried together.
BLOCK_CHARS, WORDS_AT_ONCE = 8_000_000, 2_000
#: Bits of a filter for each word, and the 64-bit blocks of all filters at most (16 MiB).
BITS, MOST_BLOCKS = 16, 1 << 21
#: The factor of each letter's place, and a number for each letter.
PLACES = words.powers(words.BASE, 1 << 10)
NUMBERS = words.BYTES
ALPHABET = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5, text: str = "text") -> DataFrame:
    """Runs of Latin letters in whole texts, A-Z in lower case: ``word`` and ``n``, how often it occurs.

    Words of fewer than ``shortest`` letters and those that occur less than ``least`` times are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks.texts_of(batches, BLOCK_CHARS):
            found = Counter()
            for t in texts:
                found.update(LETTERS.findall(t.encode().lower().decode()))
            found = {w: n for w, n in found.items() if len(w) >= shortest}
            yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.lit(0), text).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def by_length(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of each length: the length, their places in the list, and their letters, one row each."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join(texts[n] for n in at).encode("latin-1"), np.uint8).reshape(-1, size)
        for n in range(0, len(at), WORDS_AT_ONCE):
            yield int(size), at[n : n + WORDS_AT_ONCE], letters[n : n + WORDS_AT_ONCE]


def places(size: int) -> np.ndarray:
    return PLACES[:size] if size <= len(PLACES) else words.powers(words.BASE, size)


class Filters:
    """Blocked Bloom filters, one for each length of word: each word sets four bits of one 64-bit block."""

    def __init__(self, counts: dict[int, int]):
        wanted = {size: max(1, n * BITS // 64) for size, n in sorted(counts.items())}
        shrink = max(1.0, sum(wanted.values()) / MOST_BLOCKS)
        self.sizes = {size: max(1, int(n / shrink)) for size, n in wanted.items()}
        self.starts = dict(zip(self.sizes, np.cumsum([0, *self.sizes.values()]).tolist()))
        self.blocks = np.zeros(sum(self.sizes.values()), np.uint64)

    def place(self, size: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of a length, and the bits that it sets there."""
        hashes = words.mix(sums)
        bits = np.zeros(hashes.shape, np.uint64)
        for n in range(4):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * n) & np.uint64(63))
        return self.starts[size] + ((hashes >> np.uint64(24)) % np.uint64(self.sizes[size])).astype(np.int64), bits

    def hold(self, size: int, sums: np.ndarray) -> np.ndarray:
        """Whether words may be known: all that are, and a few others."""
        if size not in self.sizes:
            return np.zeros(sums.shape, bool)
        at, bits = self.place(size, sums)
        return self.blocks[at] & bits == bits


def edited(filters: Filters, size: int, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of some words of one length that may be known: the words' rows, and the edited letters."""
    factors = places(size)
    parts = NUMBERS[letters] * factors
    total = parts.sum(1, dtype=np.uint64)
    for n in range(size):
        # Without letter n, all later letters move one place down.
        after = parts[:, n + 1 :].sum(1, dtype=np.uint64)
        rows = np.flatnonzero(filters.hold(size - 1, total - parts[:, n] - after + after * words.inverse(words.BASE)))
        if len(rows):
            yield rows, np.delete(letters[rows], n, 1)
        sums = (total - parts[:, n])[:, None] + NUMBERS[ALPHABET] * factors[n]
        rows, new = np.nonzero((ALPHABET > letters[:, n, None]) & filters.hold(size, sums))
        if len(rows):
            changed = letters[rows]
            changed[:, n] = ALPHABET[new]
            yield rows, changed


def build_filters(vocabulary: DataFrame) -> Filters:
    """The filters of a vocabulary, put together by Spark; only their blocks, of bounded number, come to the driver."""
    filters = Filters(dict(vocabulary.groupBy(F.length("word")).count().collect()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, letters in by_length(batch.column(0).to_pylist()):
                at, bits = empty.place(size, (NUMBERS[letters] * places(size)).sum(1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["block", "bits"])

    empty = Filters.__new__(Filters)
    empty.sizes, empty.starts = filters.sizes, filters.starts
    found = vocabulary.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[found.column("block").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that one inserted, deleted or replaced letter parts, both ways round.

    Returns ``word``, ``other`` and ``other_n``.
    """
    held = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for size, at, letters in by_length(texts):
                for rows, new in edited(held.value, size, letters):
                    length = new.shape[1]
                    joined = new.tobytes().decode("latin-1")
                    others = [joined[n : n + length] for n in range(0, len(joined), length)] if length else [""] * len(rows)
                    some = at[rows]
                    yield pa.RecordBatch.from_arrays([pa.array([texts[n] for n in some]), pa.array(counts[some]), pa.array(others)], ["word", "n", "other"])

    maybe = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, other string").distinct()
    pairs = maybe.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    both = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def follow(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to: ``word`` and ``root``. ``forms`` (``word``, ``form``) has no circle."""
    roots = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        # Each round doubles the steps taken.
        further = keep(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """Every word of whole texts with the word that it is probably a variant of.

    See ``count_words`` for what a word is. Its ``form`` is the most frequent word one letter away (inserted, deleted or
    replaced; the first in order of several), if that occurs at least ``times`` as often, else NULL; ``root`` is where
    following the forms ends, the word itself without one. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words
    one letter away) and ``form_n``. NULL and empty texts have no words, repeated rows count each time, other columns are
    ignored. ``times`` must be more than 1, so that forms never lead in a circle.
    """
    if times <= 1:
        raise ValueError(f"times must be more than 1, not {times}")
    vocabulary = keep(count_words(docs, shortest, least, text))
    best = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    far = -F.col("best.n") >= times * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(far, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(far, -F.col("best.n")).alias("form_n"),
    )
    found = keep(found)
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
