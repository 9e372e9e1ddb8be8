"""Reports over the match, set and point models.

All are aggregations: Spark combines partial counts on the map side before
shuffling, so a player who serves a large share of all points costs no more
than any other (no single task ever holds one player's rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyframe.functions.calendar import date_spine_between
from rallyframe.plans import ingest
from rallyframe.plans import matches as mt
from rallyframe.plans import points as pt
from rallyframe.plans import staging
from rallyframe.sources import pages, tables


def _count() -> F.Column:
    return F.count(F.lit(1))


def serve_record(points: DataFrame) -> DataFrame:
    p = points.where(F.col("point_winner").isNotNull())
    return p.groupBy(F.col("point_server").alias("player")).agg(
        _count().alias("served"),
        F.count_if(F.col("point_winner") == F.col("point_server")).alias("won"),
    ).withColumn("won_share", F.col("won") / F.col("served"))


def player_serve_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per server: points served, points won on serve and the share won."""
    return serve_record(pt.enriched_points(spark, base_dir))


def return_record(points: DataFrame) -> DataFrame:
    p = points.where(F.col("point_receiver").isNotNull() & F.col("point_winner").isNotNull())
    return p.groupBy(F.col("point_receiver").alias("player")).agg(
        _count().alias("received"),
        F.count_if(F.col("point_winner") == F.col("point_receiver")).alias("won"),
    ).withColumn("won_share", F.col("won") / F.col("received"))


def player_return_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receiver: points received and points won on return."""
    return return_record(pt.enriched_points(spark, base_dir))


def _player_sides(matches: DataFrame) -> DataFrame:
    """Each match twice, once per listed player: one pass exploding the pair, no join or union."""
    cols = ["match_url", "match_winner", "match_loser"]
    return matches.select(F.explode(F.array("match_player_one", "match_player_two")).alias("player"), *cols)


def match_record(matches: DataFrame) -> DataFrame:
    sides = _player_sides(matches)
    return sides.groupBy("player").agg(
        _count().alias("matches"),
        F.count_if(F.col("player") == F.col("match_winner")).alias("wins"),
        F.count_if(F.col("player") == F.col("match_loser")).alias("losses"),
    )


def player_match_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: matches played, won and lost."""
    return match_record(mt.matches(spark, base_dir))


def head_to_head_counts(matches: DataFrame) -> DataFrame:
    one, two = F.col("match_player_one"), F.col("match_player_two")
    a = F.least(one, two)
    b = F.greatest(one, two)
    m = matches.select(a.alias("player_a"), b.alias("player_b"), "match_winner")
    return m.groupBy("player_a", "player_b").agg(
        _count().alias("matches"),
        F.count_if(F.col("match_winner") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("match_winner") == F.col("player_b")).alias("b_wins"),
    )


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unordered pair of players (binary text order): meetings and wins of each."""
    return head_to_head_counts(mt.matches(spark, base_dir))


def head_to_head_point_counts(points: DataFrame) -> DataFrame:
    """Per unordered pair of listed players: matches charted, points charted and points won by each.

    Counted first per (match, pair): the point model is already partitioned
    by match, so that step needs no shuffle; only one row per match then
    moves to the per-pair total.  Points of a match missing a listed player
    are left out, since they name no pair.
    """
    one, two = F.col("match_player_one"), F.col("match_player_two")
    named = points.where(one.isNotNull() & two.isNotNull()).select(
        "match_url", "point_winner", F.least(one, two).alias("player_a"), F.greatest(one, two).alias("player_b")
    )
    per_match = named.groupBy("match_url", "player_a", "player_b").agg(
        _count().alias("points"),
        F.count_if(F.col("point_winner") == F.col("player_a")).alias("a_points"),
        F.count_if(F.col("point_winner") == F.col("player_b")).alias("b_points"),
    )
    return per_match.groupBy("player_a", "player_b").agg(
        _count().alias("matches"),
        F.sum("points").cast("long").alias("points"),
        F.sum("a_points").cast("long").alias("a_points"),
        F.sum("b_points").cast("long").alias("b_points"),
    )


def player_head_to_head_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unordered pair of players (binary text order): charted matches and points won by each."""
    return head_to_head_point_counts(pt.enriched_points(spark, base_dir))


def set_score_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each set score occurs, with and without tiebreak, per gender."""
    sets = mt.sets_model(mt.matches(spark, base_dir), carry=["match_gender"]).where(F.col("set_score").isNotNull())
    return sets.groupBy(
        "match_gender", "set_score", F.col("set_tiebreaker_score").isNotNull().alias("tiebreak")
    ).agg(_count().alias("sets"))


def tiebreak_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: tiebreak sets played and won."""
    s = mt.match_sets(spark, base_dir).where(
        F.col("set_tiebreaker_score").isNotNull()
        & F.col("set_winner").isNotNull()
        & F.col("set_loser").isNotNull()
    )
    pair = F.array(
        F.struct(F.col("set_winner").alias("player"), F.lit(1).alias("w")),
        F.struct(F.col("set_loser").alias("player"), F.lit(0).alias("w")),
    )
    sides = s.select(F.inline(pair))
    return sides.groupBy("player").agg(_count().alias("played"), F.sum("w").cast("long").alias("won"))


def is_break_point() -> F.Column:
    """True outside tiebreaks where the receiver needs one more point for the game."""
    srv, rcv = F.col("point_score_server"), F.col("point_score_receiver")
    return (((rcv == "40") & srv.isin("0", "15", "30")) | (rcv == "AD")) & (F.col("game_score_in_set") != "6-6")


def break_point_record(points: DataFrame) -> DataFrame:
    p = points.where(is_break_point() & F.col("point_receiver").isNotNull())
    return p.groupBy(F.col("point_receiver").alias("player")).agg(
        _count().alias("chances"),
        F.count_if(F.col("point_winner") == F.col("point_receiver")).alias("converted"),
    )


def break_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receiver: break points the opponent faced, and how many were converted."""
    return break_point_record(pt.enriched_points(spark, base_dir))


def _points_with_match(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """Points with their match's gender, tournament, year and round.

    The point model carries these from its own join to the match model:
    ``how="left"`` keeps every point (NULLs for a point whose match has no
    active row), ``how="inner"`` only points of a known match.
    """
    p = pt.enriched_points(spark, base_dir)
    return p.where(F.col("_match_found")) if how == "inner" else p


def rally_length_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of rally lengths per gender and point result (NULL gender for orphans)."""
    p = _points_with_match(spark, base_dir, "left").where(F.col("rally_length").isNotNull())
    return p.groupBy("match_gender", "point_result", "rally_length").agg(_count().alias("points"))


def rally_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rally length per gender.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches before the shuffle; each value it returns is an observed rally
    length whose rank is within 1/accuracy of the exact rank.
    """
    p = _points_with_match(spark, base_dir, "left").where(F.col("rally_length").isNotNull())
    return p.groupBy("match_gender").agg(
        _count().alias("points"),
        F.percentile_approx("rally_length", 0.5, accuracy).cast("int").alias("median"),
        F.percentile_approx("rally_length", 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_servers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Points (exact) and distinct servers (HyperLogLog++, ~1% error) per tournament and year."""
    p = _points_with_match(spark, base_dir, "inner")
    return p.groupBy("match_tournament", "match_year").agg(
        _count().alias("points"),
        F.approx_count_distinct("point_server", rsd).alias("servers"),
    )


def shots_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average shots per point for each round, ordered by the round's sort order."""
    p = _points_with_match(spark, base_dir, "inner").where(F.col("number_of_shots_in_point").isNotNull())
    per_round = p.groupBy("match_round").agg(
        _count().alias("points"), F.avg("number_of_shots_in_point").alias("avg_shots")
    )
    # Joined after the aggregate: both sides hold one row per round, and Spark
    # picks the join from their measured sizes.
    rounds = staging.read_rounds(spark, base_dir)
    return per_round.join(rounds, "match_round").select(
        "match_round", "match_round_name", "match_round_sort", "points", "avg_shots"
    ).orderBy("match_round_sort", "match_round")


def point_result_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point winner: points won by each result label."""
    p = pt.enriched_points(spark, base_dir).where(
        F.col("point_winner").isNotNull() & F.col("point_result").isNotNull()
    )
    return p.groupBy(F.col("point_winner").alias("player"), "point_result").agg(_count().alias("points"))


def match_point_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match with points: points charted, points won by each listed player, and
    whether the player with more points won is the match winner."""
    # The match columns ride along with each point; grouping by them beside the
    # URL costs no shuffle, as the point model is already partitioned by match.
    p = pt.enriched_points(spark, base_dir).where(F.col("_match_found"))
    j = p.groupBy("match_url", "match_player_one", "match_player_two", "match_winner").agg(
        _count().alias("points"),
        F.count_if(F.col("point_winner") == F.col("match_player_one")).alias("one_won"),
        F.count_if(F.col("point_winner") == F.col("match_player_two")).alias("two_won"),
    )
    leader = F.when(F.col("one_won") > F.col("two_won"), F.col("match_player_one")).when(
        F.col("two_won") > F.col("one_won"), F.col("match_player_two")
    )
    return j.select(
        "match_url", "points", "one_won", "two_won",
        F.when(F.col("match_winner").isNotNull() & leader.isNotNull(), F.col("match_winner") == leader).alias("agrees"),
    )


def daily_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches per calendar day from the first to the last match date, zero where none."""
    m = mt.matches(spark, base_dir).where(F.col("match_date").isNotNull())
    per_day = m.groupBy(F.col("match_date").alias("date_day")).agg(_count().alias("matches"))
    bounds = per_day.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi"))
    spine = date_spine_between(bounds, "lo", "hi")
    return spine.join(per_day, "date_day", "left").select(
        "date_day", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def player_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, each change of current singles rank between consecutive versions."""
    ranks = staging.staged_player_ranks(spark, base_dir)
    w = Window.partitionBy("player_url").orderBy("loaded_at")
    r = ranks.select(
        "player_url", "loaded_at", F.col("current_singles_rank").alias("current_rank"),
        F.lag("current_singles_rank").over(w).alias("previous_rank"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") > 1) & ~F.col("previous_rank").eqNullSafe(F.col("current_rank"))
    return r.where(changed).select(
        "player_url", "loaded_at", "previous_rank", "current_rank",
        (F.col("current_rank") - F.col("previous_rank")).alias("change"),
    )


def hold_record(points: DataFrame) -> DataFrame:
    """Per server: service games played, held and broken (tiebreak games excluded).

    A game's server serves its last point, and the game goes to that point's
    winner.  Games are first reduced to one row each (an aggregate per match
    and game, a few points per group), then counted per server.
    """
    p = points.where(
        F.col("game_number_in_match").isNotNull()
        & (F.col("game_score_in_set") != "6-6")
        & F.col("point_number_in_game").isNotNull()
    )
    games = p.groupBy("match_url", "game_number_in_match").agg(
        F.max_by(F.struct("point_server", "point_winner"), F.col("point_number_in_game")).alias("_last")
    ).where(F.col("_last.point_winner").isNotNull())
    return games.groupBy(F.col("_last.point_server").alias("player")).agg(
        _count().alias("service_games"),
        F.count_if(F.col("_last.point_winner") == F.col("_last.point_server")).alias("held"),
        F.count_if(F.col("_last.point_winner") != F.col("_last.point_server")).alias("broken"),
    )


def serve_hold_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: service games with a known winner, games held and games broken."""
    return hold_record(pt.enriched_points(spark, base_dir))


def tiebreak_points(points: DataFrame) -> DataFrame:
    """Per player: tiebreak points played and won (game score 6-6, winner known)."""
    p = points.where((F.col("game_score_in_set") == "6-6") & F.col("point_winner").isNotNull())
    # Each point once per side, exploded in one pass so the model is derived once.
    sides = p.select(
        F.explode(F.array("point_server", "point_receiver")).alias("player"), "point_winner"
    ).where(F.col("player").isNotNull())
    return sides.groupBy("player").agg(
        _count().alias("points"),
        F.count_if(F.col("point_winner") == F.col("player")).alias("won"),
    )


def tiebreak_point_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: points played and won inside tiebreak games."""
    return tiebreak_points(pt.enriched_points(spark, base_dir))


def box_scores(points: DataFrame) -> DataFrame:
    """Serve figures, break points, winners, errors and points won, per match and listed player.

    Each point counts for both players in one pass; the points are partitioned by match already.
    """
    listed = F.array_distinct(F.array("match_player_one", "match_player_two"))
    p = points.where("_match_found").select("*", F.explode(listed).alias("player")).where("player IS NOT NULL")
    player, result = F.col("player"), F.col("point_result")
    served = (player == F.col("point_server")) & F.col("_usable").isNotNull()
    second = F.col("_usable").ilike("%2nd serve%")
    won = player == F.col("point_winner")
    chance = is_break_point() & (player == F.col("point_receiver"))
    counted = {
        "serve_points": served,
        "first_in": served & ~second,
        "first_won": served & ~second & won,
        "second_won": served & second & won,
        "aces": served & (result == "ace"),
        "double_faults": served & (result == "double fault"),
        "winners": won & (result == "winner"),
        "unforced_errors": (player == F.col("point_loser")) & (result == "unforced error"),
        "break_chances": chance,
        "breaks": chance & won,
        "points_won": won,
    }
    return p.groupBy("match_url", "player").agg(*[F.count_if(rule).alias(name) for name, rule in counted.items()])


def match_box_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The box score of both players of every charted match."""
    return box_scores(pt.enriched_points(spark, base_dir))


def hold_chances(points: DataFrame) -> DataFrame:
    """From each point score: in how many service games it was reached, and how many of them the server won.

    A game belongs to the server and the winner of its last point; tiebreaks and games without a known winner are
    left out. A score reached several times in a game counts once.
    """
    p = points.where(
        "set_number_in_match IS NOT NULL AND game_number_in_set IS NOT NULL AND NOT game_score_in_set <=> '6-6'"
    )
    # The scores of a game are few, so they travel as one small array.
    games = p.groupBy("match_url", "set_number_in_match", "game_number_in_set").agg(
        F.first("match_gender").alias("match_gender"),
        F.max(F.struct("point_number_in_match", "point_server", "point_winner")).alias("last"),
        F.collect_set(F.struct("point_server", "point_score_server", "point_score_receiver")).alias("scores"),
    )
    reached = games.where("last.point_winner IS NOT NULL").select("match_gender", "last", F.inline("scores"))
    reached = reached.where(
        "point_server = last.point_server AND point_score_server IS NOT NULL AND point_score_receiver IS NOT NULL"
    )
    return reached.groupBy("match_gender", "point_score_server", "point_score_receiver").agg(
        _count().alias("games"),
        F.count_if(F.col("last.point_winner") == F.col("last.point_server")).alias("held"),
    ).withColumn("held_share", F.col("held") / F.col("games"))


def hold_chance_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the server went on to win the game from each point score, per gender."""
    return hold_chances(pt.enriched_points(spark, base_dir))


PROFILE_COLUMNS = ["handedness", "backhand_type", "country_abbreviation", "height_in_centimeters", "date_of_birth"]


def player_profiles(matches: DataFrame, players: DataFrame, profile_site: str) -> DataFrame:
    """Both players of every match with their staged profile and their age in years on the day of the match.

    Players without a profile keep their URL and have NULLs. Someone born on 29 February turns a year older on
    1 March in other years.
    """
    listed = F.array_distinct(F.array("match_player_one", "match_player_two"))
    sides = matches.select("match_url", "match_date", "match_gender", F.explode(listed).alias("player"))
    sides = sides.where("player IS NOT NULL").withColumn(
        "player_url", pages.player_url(F.col("match_gender"), F.col("player"), profile_site)
    )
    found = sides.join(players.select("player_url", *PROFILE_COLUMNS), "player_url", "left")
    born, day = F.col("date_of_birth"), F.col("match_date")
    before_birthday = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    age = F.when(day >= born, F.year(day) - F.year(born) - before_birthday.cast("int")).cast("int")
    return found.select("match_url", "player", "player_url", *PROFILE_COLUMNS, age.alias("age_years"))


def match_player_profiles(
    spark: SparkSession, base_dir: str, profile_site: str = ingest.PLAYER_BASE
) -> DataFrame:
    """Both players of every match with their current profile and their age on the day."""
    players = staging.staged_players(spark, base_dir).where("is_record_active")
    return player_profiles(mt.matches(spark, base_dir), players, profile_site)
