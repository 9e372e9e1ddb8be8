"""What the course of a match says about its points: who must have won each, and what it was worth.

Both jobs gather the points of a match (a few hundred) in one row, which needs no shuffle beyond the one by match that
the point model already has, and follow the rules of play in Arrow batches (see ``operators.scoring``).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.operators import scoring
from rallyframe.plans import matches as mt
from rallyframe.plans import points as pt
from rallyframe.sources import tables

#: Matches whose courses are followed together.
MATCHES_AT_ONCE = 200


def player_number(name: str) -> Column:
    """0 for the match's first listed player, 1 for the second, 2 for anybody else, NULL for nobody."""
    name = F.col(name)
    known = F.when(name == F.col("match_player_one"), 0).when(name == F.col("match_player_two"), 1).otherwise(2)
    return F.when(name.isNotNull(), known)


def seen_score(point: dict) -> tuple | None:
    """The score before a point as player 0 sees it; None if its server is not a player of the match."""
    if point["server"] not in (0, 1):
        return None
    parts = [scoring.both(point[c]) for c in ("sets", "games", "points")]
    sets, games = ((-1, -1) if p is None else tuple(-1 if (n := scoring.whole(x)) is None else n for x in p) for p in parts[:2])
    score = (sets, games, parts[2] or ("", ""))
    return tuple(p[::-1] for p in score) if point["server"] else score


def settle(matches: list[list[dict]]) -> tuple[list[int], list[list[int | None]]]:
    """For each match the least number of misfits, and for each of its points the winner that all such courses agree on."""
    found = scoring.Courses([[seen_score(p) for p in m] for m in matches], [[p["rally"] for p in m] for m in matches])
    one, two = found.can_win
    winners = [[None if a and b else int(b) for a, b in zip(one[n, : len(m)], two[n, : len(m)], strict=True)] for n, m in enumerate(matches)]
    return found.misfits.tolist(), winners


def likely_winners(points: DataFrame) -> DataFrame:
    """Who won each point, from the course of the match that contradicts its record least.

    ``points`` are those of ``points.with_rally``. A course plays a match by the rules; it costs 1 for each point that
    was not recorded, for each recorded score that it contradicts, and for each rally that another player won.
    ``misfits`` is the least cost; ``point_winner`` is NULL where courses of that cost differ. Matches without two
    different listed players are left out, and so are points whose number is NULL or occurs twice in their match.
    """
    point = F.struct(
        F.col("point_number_in_match").alias("number"),
        player_number("point_server").alias("server"),
        F.col("set_score_in_match").alias("sets"),
        F.col("game_score_in_set").alias("games"),
        F.col("point_score_in_game").alias("points"),
        player_number("point_winner_rally").alias("rally"),
    )
    listed = points.where("match_player_one <> match_player_two AND point_number_in_match IS NOT NULL")
    # A number that occurs twice leaves no row, as only groups of one count.
    single = listed.groupBy("match_url", "point_number_in_match").agg(
        F.min(F.struct("match_player_one", "match_player_two")).alias("players"),
        F.min(point).alias("point"),
        F.count(F.lit(1)).alias("_n"),
    ).where("_n = 1")
    by_match = single.groupBy("match_url").agg(F.min("players").alias("players"), F.sort_array(F.collect_list("point")).alias("points"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for n in range(0, whole.num_rows, MATCHES_AT_ONCE):
                batch = whole.slice(n, MATCHES_AT_ONCE)
                misfits, winners = settle(batch.column("points").to_pylist())
                numbers = [[p["number"] for p in m] for m in batch.column("points").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("match_url"), batch.column("players"), pa.array(misfits, pa.int64()),
                     pa.array(numbers, pa.list_(pa.int32())), pa.array(winners, pa.list_(pa.int32()))],
                    ["match_url", "players", "misfits", "numbers", "winners"],
                )

    players = "struct<match_player_one: string, match_player_two: string>"
    settled = by_match.mapInArrow(run, f"match_url string, players {players}, misfits long, numbers array<int>, winners array<int>")
    each = settled.select("match_url", "players", "misfits", F.inline(F.arrays_zip("numbers", "winners")))
    winner = F.when(F.col("winners") == 0, F.col("players.match_player_one")).when(F.col("winners") == 1, F.col("players.match_player_two"))
    return each.select("match_url", F.col("numbers").alias("point_number_in_match"), winner.alias("point_winner"), "misfits")


def most_likely_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winner of every point by the whole course of its match, also at gaps, mistyped scores and the match's end."""
    return likely_winners(pt.with_rally(pt.point_base(*pt._inputs(spark, base_dir))))


def win_chances(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Player one's chance to win the match before every point, and what the point adds to it.

    ``points`` are the full point model, ``sets`` the set model. Every server of a gender wins a point with the same
    chance, estimated from all its points. ``weight`` is the chance after winning the point less that after losing it.
    Both are NULL where the server isn't listed or no undecided match can have the score.
    """
    won = sets.groupBy("match_url", "set_winner").agg(F.count(F.lit(1)).alias("n"), F.max("set_number_in_match").alias("last"))
    long = won.groupBy("match_url").agg(F.max(F.when(F.col("set_winner").isNotNull(), F.col("n"))).alias("n"), F.max("last").alias("last"))
    long = long.where("n >= 3 OR last >= 4").select("match_url", F.lit(3).alias("_needed"))
    # The points are worked out once, both for the chances of the servers and for those of the matches.
    p = tables.keep(points.join(long, "match_url", "left").select(
        "match_url", "point_number_in_match", F.coalesce("_needed", F.lit(2)).alias("needed"), player_number("point_server").alias("server"),
        F.array("set_score_server", "set_score_receiver").alias("sets"),
        F.array("game_score_server", "game_score_receiver").alias("games"),
        F.array("point_score_server", "point_score_receiver").alias("points"),
        "match_gender", (F.col("match_player_one") != F.col("match_player_two")).alias("_listed"),
        F.when(F.col("_match_found") & F.col("point_winner").isNotNull(), F.coalesce(F.col("point_winner") == F.col("point_server"), F.lit(False))).alias("_held"),
    ), "points_served")
    served = p.where("_held IS NOT NULL").groupBy("match_gender").agg(
        ((F.count_if("_held") + 1) / (F.count(F.lit(1)) + 2)).alias("_serve")
    ).select(F.col("match_gender").alias("_gender"), "_serve")
    p = p.where("_listed").join(F.broadcast(served), F.col("match_gender").eqNullSafe(F.col("_gender")), "left")
    # Many points share a score: as a text, each can be told apart and worked out once in a task.
    parts = F.struct(F.coalesce("_serve", F.lit(0.5)).alias("serve"), "needed", "server", "sets", "games", "points")
    state = p.select("match_url", "point_number_in_match", F.to_json(parts, {"ignoreNullFields": "false"}).alias("state"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, known = {}, {}
        for batch in batches:
            states = batch.column("state").dictionary_encode()
            texts = states.dictionary.to_pylist()
            known |= {text: scoring.match_chance(models, **json.loads(text)) for text in texts if text not in known}
            chance, weight = (pa.array([known[t] and known[t][n] for t in texts], pa.float64()).take(states.indices) for n in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), chance, weight], ["match_url", "point_number_in_match", "chance_one", "weight"])

    return state.mapInArrow(run, "match_url string, point_number_in_match int, chance_one double, weight double")


def match_win_chances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first listed player's chance to win the match before every point, and how much hangs on the point."""
    return win_chances(pt.enriched_points(spark, base_dir), mt.match_sets(spark, base_dir))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
