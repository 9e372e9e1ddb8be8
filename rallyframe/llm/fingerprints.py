"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits.

Two bits of a fingerprint hold 0, 1 or 2 set bits. The 32 counts place a fingerprint in a grid in which the Manhattan
distance of two fingerprints never exceeds their number of differing bits. The counts are cut into parts, so that any
two fingerprints within the limit are at distance 2 or less in one part, and then a grid point exists there at distance
1 or less from both. Each distinct fingerprint is sent to those points; those that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import blocks
from rallyframe.llm.components import components
from rallyframe.llm.store import keep

SEED = 42
#: Fingerprints at one grid point that one task compares; a fuller point is split into pairs of blocks.
POINT_ROWS = 20_000
LINKS = "point long, a long, b long"


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if it is set in over half the hashes of the word shingles; zero for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts, ends = np.r_[0, ends[:-1]], ends - 1
    if len(found) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, len(starts))
    for n in range(0, len(hashes), 250):  # sums of up to 250 fit a byte
        counts += np.unpackbits(hashes[n : n + 250].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [key, "print"])
        blocks.release()

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, f"`{key}` long, print long")


def grid_points(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points for each fingerprint, with the place of the fingerprint: in each part, its own and all next to it."""
    one = np.uint64(0x5555555555555555)
    counts = prints - ((prints >> np.uint64(1)) & one)
    points, owners, everyone = [], [], np.arange(len(prints))
    parts = distance // 3 + 1
    for n, fields in enumerate(np.array_split(np.arange(32, dtype=np.uint64), parts)):
        mask = np.bitwise_or.reduce(np.uint64(3) << (np.uint64(2) * fields))
        own, salt = counts & mask, np.uint64((n + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        near = [(own, everyone)]
        for f in np.uint64(2) * fields if distance // parts else []:
            value, step = (own >> f) & np.uint64(3), np.uint64(1) << f
            near += [(own[value < 2] + step, everyone[value < 2]), (own[value > 0] - step, everyone[value > 0])]
        points += [np.uint64(0xFF51AFD7ED558CCD) * (p ^ (p >> np.uint64(33))) + salt for p, _ in near]
        owners += [o for _, o in near]
    return np.concatenate(points), np.concatenate(owners)


def spanning_links(points: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints at one point within the distance: enough to connect all such, not every pair.

    Rows come ordered by point. Each is compared with the next at its point, the one after it, and so on.
    """
    root, at, a, b, gap = np.arange(len(points)), np.arange(len(points)), [], [], 0
    while True:
        gap += 1
        at = at[at + gap < len(points)]
        at = at[points[at] == points[at + gap]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= distance]
        near = near[root[near] != root[near + gap]]
        if len(near):
            a.append(prints[near])
            b.append(prints[near + gap])
            one, two = root[near], root[near + gap]
            while (one != two).any():
                np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
                while (root != root[root]).any():
                    root = root[root]
                one, two = root[one], root[two]
    return np.concatenate(a or [prints[:0]]), np.concatenate(b or [prints[:0]])


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within the distance."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for n in range(0, len(found), 5000):
                points, owners = grid_points(found[n : n + 5000], distance)
                yield pa.RecordBatch.from_arrays([pa.array(points.view(np.int64)), pa.array(found[n + owners].view(np.int64))], ["point", "print"])

    def table(point: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.view(np.int64)) for x in (point, a, b)]
        return pa.RecordBatch.from_arrays(columns, ["point", "a", "b"])

    def compare(most: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points = prints = np.array([], np.uint64)
            overfull = None
            for batch in batches:
                new = [batch.column(n).to_numpy(zero_copy_only=False).view(np.uint64) for n in (0, 1)]
                points, prints = np.concatenate([points, new[0]]), np.concatenate([prints, new[1]])
                if overfull is not None:
                    same = points == overfull
                    yield table(points[same], prints[same], None)
                    points, prints = points[~same], prints[~same]
                if not len(points):
                    continue
                last = np.argmax(points == points[-1])  # the last point may go on in the next batch
                yield table(None, *spanning_links(points[:last], prints[:last], distance))
                points, prints, overfull = points[last:], prints[last:], None
                if most and len(points) > most:
                    yield table(points, prints, None)
                    overfull, points, prints = points[-1], points[:0], prints[:0]
            yield table(None, *spanning_links(points, prints, distance))

        return run

    def meet(spreaded: DataFrame, most: int | None) -> DataFrame:
        return spreaded.repartition("point").sortWithinPartitions("point", "print").mapInArrow(compare(most), LINKS)

    first = keep(meet(prints.mapInArrow(spread, "point long, print long"), POINT_ROWS))
    full = first.where("b IS NULL").select("point", F.col("a").alias("print"))
    parts = full.groupBy("point").agg(F.ceil(F.count("*") / POINT_ROWS).alias("parts"))
    # Each fingerprint of a full point goes to the pairs of its block with every block, so that any two meet once.
    mine = F.pmod(F.xxhash64("print"), "parts")
    pairs = full.join(parts, "point").select("point", "print", mine.alias("mine"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    pairs = pairs.select(F.xxhash64("point", F.least("mine", "other"), F.greatest("mine", "other")).alias("point"), "print")
    return first.where("b IS NOT NULL").select("a", "b").unionAll(meet(pairs, None).select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``distance`` bits or fewer.

    Words are runs of characters other than ASCII white space, A-Z in lower case; a shorter text is one shingle, and
    texts without words (NULL too) share the fingerprint zero. Returns ``key`` (a whole number), ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest key of the group, one row for each row of ``docs``; NULL
    keys are members but never name a group that has others. Other columns are ignored.
    """
    known = keep(fingerprints(docs, shingle, key, text))
    each = known.groupBy("print").agg(F.min(key).alias("least"))
    roots = components(near_pairs(each.select("print"), distance))
    grouped = each.join(roots, each["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    names = grouped.join(names, "root").select("print", "component_id")
    return known.join(names, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
