"""Forecasts of matches from the results of earlier days (Elo's ratings).

A player's rating follows from those of the opponents, and theirs from their own opponents, day after day. To work on
all players at once, each one's course through all days is computed from the opponents' ratings of the step before.
Steps repeat until no rating moves. A match is settled at the latest once all earlier ones that bear on it are, so the
steps end; in practice they end much sooner, as an opponent's error moves a rating by a small part of it only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.plans import matches as mt
from rallyframe.sources import tables

START, STAKE, SCALE = 1500.0, 32.0, 400.0
#: Ratings that move by less are settled.
TOLERANCE = 1e-9
SIDE = ["side", "match_gender", "player", "match_date", "won", "other", "rating", "moved"]
SIDES = "match_url string, side int, match_gender string, player string, match_date date, won boolean, other double, rating double, moved double"


def match_sides(matches: DataFrame) -> DataFrame:
    """Both players of each dated match of two different players; ``won`` is NULL without a known winner and loser."""
    players = [F.col("match_player_one"), F.col("match_player_two")]
    known = F.col("match_winner").isNotNull() & F.col("match_loser").isNotNull()
    sides = F.array(*[F.struct(F.lit(n).alias("side"), p.alias("player"), F.when(known, F.col("match_winner") == p).alias("won")) for n, p in enumerate(players)])
    found = matches.where((F.col("match_player_one") != F.col("match_player_two")) & F.col("match_date").isNotNull())
    return found.select(
        "match_url", "match_gender", "match_date", F.inline(sides), F.lit(START).alias("other"), F.lit(START).alias("rating")
    ).select("match_url", "side", "match_gender", "player", "match_date", "won", "other", "rating")


def _follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sets ``rating`` to each player's before the day of the match; rows come by player and day.

    Only the present rating is kept, so a player may have any number of matches.
    """
    player = day = None
    rating = gained = START
    for frame in frames:
        ratings = []
        for gender, name, at, won, other in zip(*(frame[c] for c in ("match_gender", "player", "match_date", "won", "other")), strict=True):
            if (gender, name) != player:
                player, day, rating, gained = (gender, name), at, START, 0.0
            elif at != day:
                day, rating, gained = at, rating + gained, 0.0
            ratings.append(rating)
            if won is not None:
                gained += STAKE * (won - 1 / (1 + 10 ** ((other - rating) / SCALE)))
        frame["moved"] = (frame["rating"] - ratings).abs()
        frame["rating"] = ratings
        yield frame


def rate_by_day(sides: DataFrame) -> DataFrame:
    """The rows of ``match_sides`` with both players' ratings before the day of the match."""
    order = ["match_gender", "player", "match_date", "match_url"]
    while True:
        by_player = sides.repartition("match_gender", "player").sortWithinPartitions(*order)
        rated = by_player.withColumn("moved", F.lit(0.0)).mapInPandas(_follow, SIDES)
        both = rated.groupBy("match_url").agg(F.array_sort(F.collect_list(F.struct(*SIDE))).alias("_both"))
        turned = F.transform("_both", lambda own, n: own.withField("other", F.col("_both")[1 - n]["rating"]))
        sides = tables.keep(both.select("match_url", F.inline(turned)), "match_ratings")
        if (sides.agg(F.max("moved")).first()[0] or 0) <= TOLERANCE:
            return sides


def forecast(matches: DataFrame) -> DataFrame:
    """Ratings, player one's chance and the outcome of each match of ``match_sides``."""
    one = rate_by_day(match_sides(matches)).where("side = 0")
    return one.select(
        "match_url", "match_date", F.col("rating").alias("rating_one"), F.col("other").alias("rating_two"),
        (1 / (1 + F.pow(F.lit(10.0), (F.col("other") - F.col("rating")) / SCALE))).alias("chance_one"), F.col("won").alias("one_won"),
    )


def match_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A forecast of every match from the results of earlier days, beside its outcome."""
    return forecast(mt.matches(spark, base_dir))


# Tasks get the function above by value, so they need nothing but PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
