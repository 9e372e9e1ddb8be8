"""Player strengths against the equations that define them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rallyframe.plans import ratings


def rated(spark, results):
    matches = spark.createDataFrame(results, "match_gender string, match_winner string, match_loser string")
    return {(r[0], r[1]): r for r in ratings.rate_players(ratings.played_pairs(matches)).collect()}


def test_small_tables(spark):
    assert rated(spark, []) == {}
    got = rated(spark, [("M", "A", "B"), ("W", "A", None), ("W", None, "A"), ("M", "C", "C")])
    assert {k: (r.wins, r.losses) for k, r in got.items()} == {("M", "A"): (1, 0), ("M", "B"): (0, 1)}
    # By symmetry b = 1 / a, so 2 = 2a / (a + 1) + a^2 / (a^2 + 1), that is a^3 = a^2 + 2.
    a = got["M", "A"].strength
    assert a**3 == pytest.approx(a**2 + 2, rel=1e-3)
    assert got["M", "B"].strength == pytest.approx(1 / a, rel=1e-3)


def test_strengths_explain_all_results(spark):
    draw = random.Random(5)
    results = [("M", "top", f"p{n}") for n in range(60)] * 3  # never beaten
    results += [("M", f"p{a}", f"p{b}") for a, b in (draw.sample(range(60), 2) for _ in range(400))]
    results += [("W", f"q{n}", f"q{n + 1}") for n in range(30)]  # a chain
    results += [("W", "r1", "r2"), ("W", "r2", "r1")] * 40  # apart from all others
    got = rated(spark, results)
    expected = Counter({k: 2 * r.strength / (r.strength + 1) for k, r in got.items()})
    for gender, winner, loser in results:
        a, b = got[gender, winner].strength, got[gender, loser].strength
        expected[gender, winner] += a / (a + b)
        expected[gender, loser] += b / (a + b)
    assert {k: r.wins + 1 for k, r in got.items()} == pytest.approx(dict(expected), abs=5e-3)
    assert got["W", "r1"].strength == pytest.approx(1, rel=1e-3)
