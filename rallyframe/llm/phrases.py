"""Find word sequences that occur together far more often than their parts occur apart.

Counts are weights of acyclic automata over words. Each block of text sorts its sequences of four words; read in order,
they form a prefix tree in which a node's weight counts the places where its phrase begins. The blocks' trees are cut by
the first words of their phrases, and for each range of such prefixes one task unites the parts and adds up the weights.
Every phrase so has its whole count in one place, and only phrases that are frequent enough go on from there. All parts
of a frequent phrase are frequent too, so they are looked up among those. For the same reason rare words never enter a
tree: a first pass counts words in a table of fixed size, in which words that share a place only seem more frequent.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyframe.llm import blocks, words
from rallyframe.llm.store import keep

#: Words of the longest phrase.
LONGEST = 4
#: Characters of text in a block, and those whose phrases one task unites, about.
BLOCK_CHARS, RANGE_CHARS = 8_000_000, 12_000_000
#: Places of the table that tells rare words (512 KiB as bits).
PLACES = 1 << 22
#: For bytes.translate: A-Z in lower case, characters that end a piece as dots, tabs as spaces.
PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def grow(ids: np.ndarray, size: int) -> np.ndarray:
    """The prefix tree of all sequences of ``LONGEST`` numbers below ``size`` (0 ends a piece), cut for counting.

    Rows of a sequence and its weight, in order: single numbers, pairs, and longer ones; a longer row stands for its
    first three numbers too.
    """
    columns, inside = [ids], ids != 0
    for n in range(1, LONGEST):
        following = np.concatenate([ids[n:], np.zeros(min(n, len(ids)), ids.dtype)])
        columns.append(np.where(columns[-1] == 0, 0, following))
    columns = [c[inside] for c in columns]
    rows, weights = add_up(columns, np.ones(len(columns[0]), np.int32), size)
    found = [np.stack([*rows, weights])[:, rows[2] != 0]]
    for depth in (1, 2):
        starts = changes(rows[:depth])
        nodes = np.zeros((LONGEST + 1, len(starts)), np.int32)
        nodes[:depth] = [c[starts] for c in rows[:depth]]
        nodes[-1] = np.add.reduceat(weights, starts) if len(starts) else 0
        found.append(nodes[:, nodes[depth - 1] != 0])
    return np.concatenate(found, 1)


def changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def add_up(columns: list[np.ndarray], weights: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of four numbers below ``size`` in order, and the sum of each one's weights."""
    one, two = (columns[n].astype(np.int64) * size + columns[n + 1] for n in (0, 2))
    order = np.lexsort((two, one))
    columns = [c[order] for c in columns]
    starts = changes(columns)
    return [c[starts] for c in columns], np.add.reduceat(weights[order], starts) if len(starts) else weights


def place(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(PLACES)).astype(np.int64)


def frequent_places(docs: DataFrame, least: int, text: str) -> np.ndarray:
    """For each place of the table, whether its words occur ``least`` times or more, as packed bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for _, texts in blocks.texts_of(batches, BLOCK_CHARS):
            plain = [t.encode().translate(PIECES).replace(b".", b" ") for t in texts]
            total += np.bincount(place(words.word_hashes(plain)[0]), minlength=PLACES)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["place", "n"])
        blocks.release()

    counts = docs.select(F.lit(0), text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    often = np.zeros(PLACES, bool)
    often[counts.where(F.col("n") >= least).select("place").toArrow().column(0).to_numpy()] = True
    return np.packbits(often)


def cut(langs: list[str | None], texts: list[str], ranges: int, often: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The prefix trees of some texts, one for each language, cut into ranges of prefixes.

    ``often`` tells where in the table of words frequent ones are; any other ends a piece.
    """
    seen, by_lang = defaultdict(count(1).__next__), defaultdict(list)
    seen[b"."] = 0
    for lang, text in zip(langs, texts, strict=True):
        by_lang[lang or "und"].append(text.encode())
    names = sorted(by_lang)
    places = [np.fromiter(map(seen.__getitem__, split(b".".join(by_lang.pop(n)))), np.int32) for n in names]
    known = [*seen]
    known[0] = b""
    hashes = np.concatenate([np.zeros(1, np.uint64), words.word_hashes([b" ".join(known)])[0]])
    often = np.unpackbits(often).astype(bool)[place(hashes)]
    often[0] = False
    for n, ids in enumerate(places):
        nothing = [blocks.squeeze_numbers(np.zeros(0, np.int32))] * (LONGEST + 1)
        yield n % ranges, blocks.squeeze(names[n], int((ids > 0).sum()), b"", nothing)
        rows = grow(np.where(often[ids], ids, 0), len(known))
        # A phrase stays with all that begin with the same three words, so no common word draws everything into one range.
        prefix = words.mix(hashes[rows[0]] + np.uint64(1)) * words.BASE + hashes[rows[1]]
        prefix = words.mix(words.mix(prefix) * words.BASE + hashes[rows[2]])
        for at, *part in blocks.split_by_bucket((prefix % np.uint64(ranges)).astype(np.int64), *rows):
            used = np.zeros(len(known), bool)
            for c in part[:LONGEST]:
                used[c] = True
            used[0] = False
            numbers = np.cumsum(used, dtype=np.int32) * used
            packed = [blocks.squeeze_numbers(c) for c in (*(numbers[c] for c in part[:LONGEST]), part[-1])]
            dictionary = b" ".join([known[w] for w in np.flatnonzero(used).tolist()])
            yield at, zstandard.compress(pickle.dumps((names[n], 0, dictionary, packed), 5), 3)


def split(text: bytes) -> list[bytes]:
    """Words in lower case, and a dot where a piece ends."""
    return text.translate(PIECES).replace(b".", b" . ").split()


def unite(bodies: list[bytes], least: int) -> tuple[list, list, list, list]:
    """Add up the weights of one range: languages, phrases, their words and counts, for counts of at least ``least``.

    For each language a phrase NULL of no words counts all words.
    """
    by_lang, found = defaultdict(list), ([], [], [], [])
    for body in bodies:
        lang, *part = blocks.unsqueeze(body)
        by_lang[lang].append(part)
    for lang, parts in by_lang.items():
        seen, columns, total = defaultdict(count(1).__next__), [], 0
        for size, known, packed in parts:
            total += size
            numbers = np.array([0, *map(seen.__getitem__, known.split())], np.int32)
            *phrase, weight = map(blocks.unsqueeze_numbers, packed)
            columns.append(np.stack([*(numbers[c] for c in phrase), weight]))
        *rows, weights = np.concatenate(columns, 1)
        rows, weights = add_up(rows, weights.astype(np.int64), len(seen) + 1)
        known = [b"", *seen]
        # Rows of three words and more also add up to the count of their first three.
        long = rows[2] != 0
        starts = changes([c[long] for c in rows[:3]])
        triples = [c[long][starts] for c in rows[:3]] + [np.zeros(len(starts), np.int32)]
        sums = np.add.reduceat(weights[long], starts) if len(starts) else weights[:0]
        whole = ~long | (rows[3] != 0)
        rows = np.stack([np.concatenate([c[whole], t]) for c, t in zip(rows, triples, strict=True)])
        weights = np.concatenate([weights[whole], sums])
        often = weights >= least
        names = [b" ".join([known[w] for w in p if w]).decode() for p in rows[:, often].T.tolist()]
        sizes = (rows[:, often] > 0).sum(0).tolist()
        for column, new in zip(found, ([lang] * (len(names) + 1), [*names, None], [*sizes, 0], [*weights[often].tolist(), total]), strict=True):
            column += new
    return found


def count_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Count all phrases of up to four words of whole texts in each language: ``lang``, ``phrase``, ``words``, ``f``.

    Phrases that occur less than ``least`` times are left out; the phrase NULL, of no words, counts all words of a range
    of them. Phrases don't go beyond ``.,;:!?`` and line breaks; words are what spaces and tabs part, A-Z in lower case.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    ranges, often = 1 + chars // RANGE_CHARS, frequent_places(docs, least, text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in blocks.texts_of(batches, BLOCK_CHARS):
            for at, body in cut(langs, texts, ranges, often):
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([body], pa.binary())], ["range", "body"])
        blocks.release()

    def run(table: pa.Table) -> pa.Table:
        langs, phrases, sizes, counts = unite(table.column("body").to_pylist(), least)
        return pa.table([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())],
                        names=["lang", "phrase", "words", "f"])

    parts = docs.select(F.col(lang).cast("string"), text).mapInArrow(pack, "range long, body binary")
    return parts.groupBy("range").applyInArrow(run, "lang string, phrase string, words int, f long")


def part(first: str, size: str) -> str:
    """SQL for some words of a split phrase, joined again."""
    return f"array_join(slice(w, {first}, {size}), ' ')"


def find_collocations(docs: DataFrame, best: int = 2000, least: int = 30, share: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of two to four words of each language whose parts seldom occur without each other.

    A phrase that occurs ``a`` times is cut where ``a`` is smallest against the counts ``l`` and ``r`` of both parts;
    its ``score`` is 2,000,000 a / (l + r), rounded down, the first of several equal cuts counts. Phrases of which
    ``share`` percent or more lie in one longer phrase are left out. Returns ``lang`` (NULL: ``und``), ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; equal scores go by ``a``, then by
    the phrase. NULL and empty texts have no phrases, repeated rows count each time, other columns are ignored.
    """
    counts = keep(count_phrases(docs, least, text, lang))
    total = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where("phrase IS NOT NULL").select("lang", "phrase", "f")
    longer = counts.where("words >= 2").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    inner = f"flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), s -> {part('s', 'k')})))"
    within = longer.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = longer.join(within, ["lang", "phrase"], "left").where(f"_longer IS NULL OR CAST(_longer AS decimal(38, 0)) * 100 < CAST(a AS decimal(38, 0)) * {share}")
    cuts = kept.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(part("1", "k")).alias("_left"), F.expr(part("k + 1", "size(w)")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS decimal(38, 0)) * 2000000 DIV (CAST(l AS decimal(38, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
