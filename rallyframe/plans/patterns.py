"""Sequences of strokes that occur in many rallies, of any length.

Every part of a frequent sequence is frequent too. So sequences grow by one stroke at a time, and only where two frequent
ones overlap: what is looked at shrinks with each step, however long the rallies are. The strokes of a point stay together
in one row, in which numbers stand for the frequent sequences. Only counts cross the network, and there are few frequent
sequences, whatever the number of points.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyframe.plans import points as pt
from rallyframe.sources import tables

POINT = ["match_url", "point_number_in_match"]
#: Per point: the numbers of its shots, whether their players won the point, and which sequence starts there (-1: none).
PLACES = "numbers array<int>, won array<boolean>, starts array<int>"

Batches = Iterator[pa.RecordBatch]


def numbered_shots(points: DataFrame) -> DataFrame:
    """Shots of the enriched points whose number is known and their own, each with whether its player won the point."""
    same = F.count(F.lit(1)).over(Window.partitionBy(*POINT))
    own = points.withColumn("_same", same).where("point_number_in_match IS NOT NULL AND _same = 1")
    won = F.coalesce(F.col("player") == F.col("point_winner"), F.lit(False)).alias("won")
    return pt.shots(own, "point_winner").select(*POINT, "shot_number", "stroke", won)


def _flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False)


def _with_starts(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """The points of a batch in which any sequence starts."""
    ends = np.cumsum(batch.column("numbers").value_lengths().to_numpy(zero_copy_only=False))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    found = np.diff(np.concatenate([[0], np.cumsum(starts >= 0)])[offsets]) > 0
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts, pa.int32()))
    return pa.RecordBatch.from_arrays([batch.column("numbers"), batch.column("won"), lists], ["numbers", "won", "starts"]).filter(pa.array(found))


def _overlaps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a sequence starts one shot before another of the same point: the place, the point and both as one number."""
    numbers, starts = _flat(batch, "numbers"), _flat(batch, "starts").astype(np.int64)
    point = np.repeat(np.arange(batch.num_rows), batch.column("numbers").value_lengths().to_numpy(zero_copy_only=False))
    follows = (point[1:] == point[:-1]) & (numbers[1:] == numbers[:-1] + 1)
    at = np.flatnonzero(follows & (starts[1:] >= 0) & (starts[:-1] >= 0))
    return at, point[at], (starts[at] << 32) + starts[at + 1]


def _strokes_numbered(strokes: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            known = pc.index_in(batch.column("strokes").flatten(), value_set=pa.array(strokes, pa.string()))
            yield _with_starts(batch, known.fill_null(-1).to_numpy(zero_copy_only=False))

    return run


def _counted(length: int) -> Callable[[Batches], Batches]:
    """Counts the points of each overlap of two sequences of a length, and those won by whoever ends the first in the point."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            at, point, both = _overlaps(batch)
            pairs, pair = np.unique(both, return_inverse=True)
            _, first = np.unique(point * len(pairs) + pair, return_index=True)
            won = _flat(batch, "won")[at[first] + length].astype(np.int64)
            counts = [np.bincount(pair[first], weights=w, minlength=len(pairs)).astype(np.int64) for w in (None, won)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (pairs, *counts)], ["pair", "points", "won"])

    return run


def _grown(frequent: np.ndarray) -> Callable[[Batches], Batches]:
    """Goes on to the frequent overlaps (sorted), which are the sequences longer by one stroke."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            at, _, both = _overlaps(batch)
            place = np.minimum(np.searchsorted(frequent, both), len(frequent) - 1)
            starts = np.full(len(_flat(batch, "numbers")), -1)
            starts[at] = np.where(frequent[place] == both, place, -1)
            yield _with_starts(batch, starts)

    return run


def frequent_patterns(shots: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sequences of two or more consecutive strokes found in at least one of ``one_in`` points of ``numbered_shots``.

    Returns ``strokes``, ``points`` (each counted once) and ``won``: how many of them were won by whoever hit the last
    stroke of the point's first such sequence. A NULL stroke ends every sequence.
    """
    in_order = F.sort_array(F.collect_list(F.struct("shot_number", "stroke", "won")))
    rallies = shots.groupBy(*POINT).agg(in_order.alias("_s"))
    rallies = tables.keep(rallies.select(*[F.col(f"_s.{c}").alias(n) for c, n in (("shot_number", "numbers"), ("stroke", "strokes"), ("won", "won"))]), "rallies")
    often = F.col("points") * one_in >= rallies.where(F.array_contains("numbers", 1)).count()
    strokes = rallies.select(F.explode(F.array_distinct("strokes")).alias("stroke")).where("stroke IS NOT NULL")
    # All that is collected here and below is found in one of so many points, so it doesn't grow with them.
    single = [r[0] for r in strokes.groupBy("stroke").agg(F.count(F.lit(1)).alias("points")).where(often).collect()]
    places = rallies.mapInArrow(_strokes_numbered(single), PLACES)
    sequences, found = [[stroke] for stroke in single], []
    while sequences:
        places = tables.keep(places, "pattern_places")
        counts = places.mapInArrow(_counted(len(sequences[0])), "pair long, points long, won long")
        frequent = sorted(counts.groupBy("pair").agg(F.sum("points").alias("points"), F.sum("won").alias("won")).where(often).collect())
        sequences = [[*sequences[r["pair"] >> 32], sequences[r["pair"] & 0xFFFFFFFF][-1]] for r in frequent]
        found += [(strokes, r["points"], r["won"]) for strokes, r in zip(sequences, frequent, strict=True)]
        places = places.mapInArrow(_grown(np.array([r["pair"] for r in frequent], np.int64)), PLACES)
    return shots.sparkSession.createDataFrame(found, "strokes array<string>, points long, won long")


def shot_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stroke sequences of at least one point in a thousand, and how often they win the point."""
    return frequent_patterns(numbered_shots(pt.enriched_points(spark, base_dir)))


# These functions run in Python tasks; ship them by value so the tasks need nothing but PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
