"""Distances between ingest runs against a direct comparison of all their rows."""

from __future__ import annotations

import random
from math import sqrt

import pytest

from rallyframe.plans import drift

SCHEMA = "run_id long, point_number long, point_description string"


def expected(rows):
    rows = set(rows)
    out = {}
    for run in {r[0] for r in rows}:
        for measure, size in (("characters", len), ("shots", lambda t: t.count(";") + 1)):
            own = [size(r[2]) for r in rows if r[0] == run]
            earlier = [size(r[2]) for r in rows if r[0] < run]
            gap = None
            if earlier:
                gap = max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in earlier) / len(earlier)) for v in own + earlier)
            n, m = len(own), len(earlier)
            out[run, measure] = (n, m, pytest.approx(gap), bool(m and gap > 1.95 * sqrt((n + m) / (n * m))))
    return out


def found(judged):
    return {(r.run_id, r.measure): (r.points, r.earlier_points, r.drift, r.shifted) for r in judged.collect()}


def test_runs_are_judged_by_stored_counts(spark, work_dir):
    draw = random.Random(3)
    text = lambda longest: "; ".join("é" * draw.randrange(1, 9) for _ in range(draw.randrange(1, longest)))
    # Run 5 holds far shorter rallies than the others.
    rows = [(run, n, text(3 if run == 5 else 9)) for run in (2, 3, 5, 9) for n in range(150)]
    rows += rows[:40] + [(3, 999, "")]
    frame = lambda runs: spark.createDataFrame([r for r in rows if r[0] in runs], SCHEMA)
    whole = expected(rows)
    assert whole[5, "shots"][3] and not whole[3, "shots"][3]
    first = drift.store_counts(frame([2, 5]), f"{work_dir}/counts")
    assert found(drift.judge_runs(first)) == expected([r for r in rows if r[0] in (2, 5)])
    # Later deliveries bring new runs only, one of them late; a known run is not counted again.
    later = drift.store_counts(frame([3, 5, 9]), f"{work_dir}/counts")
    assert found(drift.judge_runs(later)) == whole
    assert found(drift.judge_runs(drift.store_counts(frame([]), f"{work_dir}/counts"))) == whole


def test_no_runs(spark, work_dir):
    assert found(drift.judge_runs(drift.store_counts(spark.createDataFrame([], SCHEMA), f"{work_dir}/counts"))) == {}


def test_copies_are_found_without_keeping_texts(spark):
    rows = [(1, 1, "a;b"), (1, 1, "a;b"), (1, 2, "a;b"), (1, None, "a;b"), (1, 1, None), (1, 1, None), (2, 1, "a;b")]
    counts = drift.count_values(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in counts.where("measure = 'shots'").collect()} == {(1, "shots", 2, 3), (1, "shots", None, 1), (2, "shots", 2, 1)}
    plan = counts._jdf.queryExecution().optimizedPlan()
    kept = [line for line in plan.toString().splitlines() if "Aggregate" in line]
    assert kept and not any("point_description" in line for line in kept)
