"""What the charted games of a match add up to: the longest winning streaks, and whether the set scores are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyframe.plans import matches as mt
from rallyframe.plans import points as pt


def streaks(points: DataFrame) -> DataFrame:
    """Per match and listed player: the most points and the most games won in a row.

    Consecutive numbers won by one player share the difference between the number and its rank among the player's
    numbers. All windows and groups are within a match, by which the points are partitioned already. A game goes to the
    winner of its last point. Points without a number or with one that occurs twice count for neither.
    """
    number, game = F.col("point_number_in_match"), ["match_url", "set_number_in_match", "game_number_in_set"]
    p = points.where("_match_found").select(
        "match_url", "match_player_one", "match_player_two", number.alias("_point"), *game[1:],
        F.col("game_number_in_match").cast("int").alias("_game"), F.col("point_winner").alias("_winner"),
        F.count(F.lit(1)).over(Window.partitionBy("match_url", number)).alias("_n"),
    )
    p = p.withColumn("_counts", F.col("_point").isNotNull() & (F.col("_n") == 1))
    latest = Window.partitionBy(*game, "_counts").orderBy(F.desc("_point"))
    whole = F.col("set_number_in_match").isNotNull() & F.col("game_number_in_set").isNotNull()
    p = p.withColumn("_ends_game", F.col("_counts") & whole & (F.row_number().over(latest) == 1))
    won = Window.partitionBy("match_url", "_counts", "_winner")
    p = p.select("*", (F.col("_point") - F.row_number().over(won.orderBy("_point"))).alias("_run"))
    games_won = Window.partitionBy("match_url", "_ends_game", "_winner")
    p = p.select("*", (F.col("_game") - F.row_number().over(games_won.orderBy("_game"))).alias("_game_run"))
    run = Window.partitionBy("match_url", "_counts", "_winner", "_run")
    game_run = Window.partitionBy("match_url", "_ends_game", "_winner", "_game_run")
    p = p.select(
        "*",
        F.when(F.col("_counts"), F.count(F.lit(1)).over(run)).alias("_points_in_row"), F.min("_point").over(run).alias("_first"),
        F.when(F.col("_ends_game"), F.count(F.lit(1)).over(game_run)).alias("_games_in_row"),
    )
    players = [F.col("match_player_one"), F.col("match_player_two")]
    best = p.groupBy("match_url", "match_player_one", "match_player_two").agg(*[
        F.struct(
            F.max(F.when(F.col("_counts") & (F.col("_winner") == player), F.struct("_points_in_row", (-F.col("_first")).alias("_first")))).alias("points"),
            F.max(F.when(F.col("_winner") == player, F.col("_games_in_row"))).alias("games"),
        ).alias(f"_best{n}")
        for n, player in enumerate(players)
    ])
    sides = [F.struct(player.alias("player"), F.col(f"_best{n}").alias("best")) for n, player in enumerate(players)]
    return best.select("match_url", F.inline(F.array_distinct(F.array(*sides)))).where("player IS NOT NULL").select(
        "match_url", "player",
        F.coalesce("best.points._points_in_row", F.lit(0)).cast("long").alias("points_in_row"),
        (-F.col("best.points._first")).cast("int").alias("first_point"),
        F.coalesce("best.games", F.lit(0)).cast("long").alias("games_in_row"),
    )


def longest_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most points and the most games that each player of every charted match won in a row."""
    return streaks(pt.enriched_points(spark, base_dir))


def compare_sets(points: DataFrame, matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Per match and set: the games that each listed player won as charted and in the official result, and a ``status``.

    A charted game goes to the winner of its last point, and to nobody if that is unknown. The status is
    ``not charted``, ``no result``, ``equal`` or ``different``.
    """
    one, two = F.col("match_player_one"), F.col("match_player_two")
    game = ["match_url", "set_number_in_match", "game_number_in_set"]
    games = points.where("set_number_in_match IS NOT NULL").groupBy(*game).agg(
        F.max(F.struct("point_number_in_match", "point_server", "point_winner")).alias("_last")
    )
    winner = F.when(F.col("game_number_in_set").isNotNull(), F.col("_last.point_winner"))
    charted = games.select(*game[:2], winner.alias("_winner"))
    listed = matches.where(one != two).select("match_url", one, two)
    charted = charted.join(listed, "match_url").groupBy(*game[:2]).agg(
        F.count_if(F.col("_winner") == one).alias("charted_one"), F.count_if(F.col("_winner") == two).alias("charted_two")
    )
    official = sets.join(listed, "match_url").select(
        *game[:2],
        *[
            F.when(F.col("set_winner") == player, F.col("set_winner_score")).when(F.col("set_winner").isNotNull(), F.col("set_loser_score")).alias(name)
            for player, name in ((one, "official_one"), (two, "official_two"))
        ],
    )
    same = (F.col("charted_one") == F.col("official_one")) & (F.col("charted_two") == F.col("official_two"))
    status = F.when(F.col("charted_one").isNull(), "not charted").when(F.col("official_one").isNull(), "no result")
    return charted.join(official, game[:2], "full_outer").select(
        *game[:2], "charted_one", "charted_two", "official_one", "official_two", status.when(same, "equal").otherwise("different").alias("status")
    )


def set_score_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The games of every set as charted against the official result."""
    m = mt.matches(spark, base_dir)
    return compare_sets(pt.enriched_points(spark, base_dir), m, mt.sets_model(m))
