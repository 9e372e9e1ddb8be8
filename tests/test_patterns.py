"""Frequent stroke sequences against counting every sequence of every point."""

from __future__ import annotations

import random

from rallyframe.plans import patterns

SCHEMA = "match_url string, point_number_in_match int, shot_number int, stroke string, won boolean"


def every_pattern(points, one_in):
    counts = {}
    for shots in points.values():
        first = {}
        for start in range(len(shots)):
            for end in range(start + 2, len(shots) + 1):
                strokes = tuple(s for s, _ in shots[start:end])
                if None not in strokes:
                    first.setdefault(strokes, shots[end - 1][1])
        for strokes, won in first.items():
            n, w = counts.get(strokes, (0, 0))
            counts[strokes] = n + 1, w + won
    return {s: c for s, c in counts.items() if c[0] * one_in >= len(points)}


def test_patterns_equal_counting_all(spark):
    draw = random.Random(8)
    points = {}
    for n in range(120):
        winner = draw.randrange(2)
        strokes = draw.choices(["serve", "lob", "volley", "Lob", None], [1, 5, 4, 1, 1], k=draw.randrange(1, 12))
        points[f"m{n % 4}", n] = [(s, k % 2 == winner) for k, s in enumerate(strokes)]
    points["long", 1] = points["long", 2] = points["long", 3] = [("lob", k % 2 == 0) for k in range(9)]
    rows = [(*key, k + 1, *shot) for key, shots in points.items() for k, shot in enumerate(shots)]
    got = patterns.frequent_patterns(spark.createDataFrame(rows, SCHEMA), one_in=41).collect()
    want = every_pattern(points, 41)
    assert max(map(len, want)) >= 7
    assert {tuple(r.strokes): (r.points, r.won) for r in got} == want and len(got) == len(want)


def test_no_shots(spark):
    assert patterns.frequent_patterns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shared_numbers_and_unknown_players(spark):
    point = lambda number, text, winner, receiver="B": ("m", number, "A", receiver, text, text, "ace", 2, winner)
    points = spark.createDataFrame(
        [point(1, "serve; lob, winner.", "B"), point(2, "serve; lob.", None), point(3, "serve; lob.", "B", None), point(4, "serve; lob.", "B"), point(4, None, "B"), point(None, "serve; lob.", "B")],
        "match_url string, point_number_in_match int, point_server string, point_receiver string, point_description string, "
        "_usable string, point_result string, number_of_shots_in_point int, point_winner string",
    )
    got = patterns.frequent_patterns(patterns.numbered_shots(points))
    assert [tuple(r) for r in got.collect()] == [(["serve", "lob"], 3, 1)]


def test_only_counts_cross_the_network(spark, monkeypatch, capsys):
    plans, keep = [], patterns.tables.keep

    def watched(df, label):
        df.explain()
        plans.append((label, "Exchange" in capsys.readouterr().out))
        return keep(df, label)

    monkeypatch.setattr(patterns.tables, "keep", watched)
    rows = [("m", n, k, "lob", True) for n in range(3) for k in range(1, 5)]
    got = patterns.frequent_patterns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(len(r.strokes) for r in got) == [2, 3, 4]
    places = [moved for label, moved in plans if label == "pattern_places"]
    assert len(places) == 4 and not any(places)
