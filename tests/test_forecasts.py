"""Forecasts against rating all matches day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from rallyframe.plans import forecasts

SCHEMA = ("match_url string, match_date date, match_gender string, match_player_one string, match_player_two string, "
          "match_winner string, match_loser string")


def day_by_day(matches):
    ratings, out = defaultdict(lambda: 1500.0), {}
    for _, day in groupby(sorted(matches, key=lambda m: m[1]), key=lambda m: m[1]):
        gained = defaultdict(float)
        for url, _, gender, one, two, winner, loser in day:
            a, b = ratings[gender, one], ratings[gender, two]
            chance = 1 / (1 + 10 ** ((b - a) / 400))
            out[url] = a, b, chance, None if loser is None else winner == one
            if loser:
                stake = 32 * (1 - (chance if winner == one else 1 - chance))
                gained[gender, winner] += stake
                gained[gender, loser] -= stake
        for player, points in gained.items():
            ratings[player] += points
    return out


def test_forecasts(spark):
    draw = random.Random(4)
    matches = []
    for n in range(900):
        one, two = draw.sample([f"p{k}" for k in range(25)], 2)
        if n % 3 == 0 and two != "top":
            one = "top"
        winner, loser = (one, two) if draw.random() < 0.7 else (two, one)
        if n % 20 == 0:
            winner, loser = draw.choice([(None, None), (one, None)])
        matches.append((f"m{n}", dt.date(2020, 1, 1) + dt.timedelta(draw.randrange(300)), draw.choice("MW"), one, two, winner, loser))
    aside = [("x", None, "M", "p1", "p2", "p1", "p2"), ("y", dt.date(2019, 1, 1), "M", "p1", "p1", "p1", "p1"), ("z", dt.date(2019, 1, 1), "M", "p1", None, "p1", None)]
    got = forecasts.forecast(spark.createDataFrame(matches + aside, SCHEMA)).collect()
    want = day_by_day(matches)
    assert len(got) == len(want)
    for r in got:
        *numbers, won = want[r.match_url]
        assert (r.rating_one, r.rating_two, r.chance_one) == pytest.approx(numbers, abs=1e-6) and r.one_won is won


def test_no_matches(spark):
    assert forecasts.forecast(spark.createDataFrame([], SCHEMA)).collect() == []
