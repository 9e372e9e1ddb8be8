"""Player strengths from all results at once (Bradley and Terry's model of paired comparisons).

A player of strength a beats one of strength b with probability a / (a + b). The strengths that make all results most
likely solve one equation per player: expected wins equal wins. They are found by repeated steps, each a join of the
played pairs with the present strengths; only sums over all players pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.plans import matches as mt
from rallyframe.sources import tables

#: Largest relative error of a strength.
TOLERANCE = 2e-4
#: Past steps that are combined into the next one.
PAST = 8


def played_pairs(matches: DataFrame) -> DataFrame:
    """Per player (gender and name) and opponent: matches won and lost. Matches without a known result are left out."""
    results = matches.where("match_winner <> match_loser").groupBy("match_gender", "match_winner", "match_loser").count()
    winner, loser = (F.struct("match_gender", F.col(c).alias("player")) for c in ("match_winner", "match_loser"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(winner.alias("player"), loser.alias("opponent"), F.col("count").alias("wins"), none.alias("losses")),
        F.struct(loser.alias("player"), winner.alias("opponent"), none.alias("wins"), F.col("count").alias("losses")),
    )
    return results.select(F.inline(sides)).groupBy("player", "opponent").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )


def _improve(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Adds to each player's ``past`` the strength (a logarithm) that its expected wins ask for, and the step there."""
    own = players.select("player", "strength")
    other = players.select(F.col("player").alias("opponent"), F.col("strength").alias("_other"))
    met = pairs.join(own, "player").join(other, "opponent")
    expected = met.groupBy("player").agg(
        F.sum((F.col("wins") + F.col("losses")) / (1 + F.exp(F.col("_other") - F.col("strength")))).alias("_expected")
    )
    drawn = 2 / (1 + F.exp(-F.col("strength")))  # one win and one loss against a fixed opponent of strength 1
    found = players.join(expected, "player").withColumn("_expected", F.col("_expected") + drawn)
    step = F.log((F.col("wins") + 1) / F.col("_expected"))
    # The matches against the fixed opponent bound how far a strength can still be from the solution.
    error = F.abs(F.col("wins") + 1 - F.col("_expected")) / (drawn * (1 - drawn / 2))
    new = F.array(F.struct((F.col("strength") + step).alias("to"), step.alias("step")))
    return found.select(
        "player", "wins", "losses", "strength", error.alias("error"), F.slice(F.concat(new, "past"), 1, PAST).alias("past")
    )


def _weights(products: np.ndarray) -> np.ndarray:
    """Weights (of sum 1) that make the weighted sum of the past steps shortest, from the steps' inner products.

    After a step longer than the one before, only the latest counts: that alone always comes nearer in the end.
    """
    if len(products) > 1 and products[0, 0] > products[1, 1]:
        products = products[:1, :1]
    weights = np.linalg.solve(products + 1e-10 * np.trace(products) * np.eye(len(products)), np.ones(len(products)))
    return weights / weights.sum()


def rate_players(pairs: DataFrame) -> DataFrame:
    """The strength of each player of ``played_pairs``, within ``TOLERANCE``, with wins and losses."""
    pairs = tables.keep(pairs, "played_pairs")
    players = pairs.groupBy("player").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")).select(
        "*", F.lit(0.0).alias("strength"), F.expr("CAST(array() AS array<struct<to: double, step: double>>)").alias("past")
    )
    known = 0
    while True:
        players = tables.keep(_improve(pairs, players), "player_strengths")
        known = min(known + 1, PAST)
        steps = [F.col("past")[n]["step"] for n in range(known)]
        sums = [F.sum(steps[a] * steps[b]) for a in range(known) for b in range(a + 1)]
        error, *sums = players.agg(F.max("error"), *sums).first()
        if error is None or error <= TOLERANCE:
            break
        products = np.zeros((known, known))
        products[np.tril_indices(known)] = sums
        weights = _weights(products + np.tril(products, -1).T)
        strength = sum(F.lit(float(w)) * F.col("past")[n]["to"] for n, w in enumerate(weights))
        players = players.select("player", "wins", "losses", strength.alias("strength"), "past")
        if len(weights) < known:
            players, known = players.withColumn("past", F.slice("past", 1, 1)), 1
    return players.select("player.*", "wins", "losses", F.exp("strength").alias("strength"))


def player_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses and strength of every player with a decided match, each gender on its own."""
    return rate_players(played_pairs(mt.matches(spark, base_dir)))
