"""Match and set models.

``matches``: one clean row per active match.  The curated date wins over the
date spelled in the URL; the winner is the text before `` d. `` in the result
line and the loser the other listed player; a missing or ``404 Not Found``
title is rebuilt from the URL fields; the score is what follows the loser's
name.

``match_sets``: one row per set, parsed from that score (match winner's games
first).  Sets come from the result line, not from the point log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions import text as tx
from rallyframe.plans import staging
from rallyframe.sources import tables

# A set token: the match winner's games, '-', the loser's games, and for a
# tiebreak the loser's tiebreak points in parentheses.
SET_TOKEN = r"^([0-9]+)-([0-9]+)(\(([0-9]+)\))?\z"


def apply_date_fixes(staged: DataFrame, date_fixes: DataFrame) -> DataFrame:
    """Adds ``match_date_valid``: the curated date for the URL if any, else the parsed URL date.

    The fixes table is joined on ``match_url`` (left); it holds only the few
    matches whose URL date is impossible, so Spark broadcasts it by size.
    """
    fixes = date_fixes.select("match_url", F.col("match_date").alias("_fixed_date"))
    return staged.join(fixes, "match_url", "left").withColumn(
        "match_date_valid", F.coalesce(F.col("_fixed_date"), tx.parse_yyyymmdd("match_date"))
    )


def matches_model(staged_active: DataFrame, date_fixes: DataFrame) -> DataFrame:
    """The match model from staged active match rows and staged date fixes."""
    m = apply_date_fixes(staged_active, date_fixes)
    winner = F.split_part(F.col("match_result"), F.lit(" d. "), F.lit(1))
    m = m.select("*", winner.alias("match_winner"), F.year("match_date_valid").cast("int").alias("match_year"))
    m = m.select("*", tx.other_player("match_winner", "match_player_one", "match_player_two").alias("match_loser"))
    rebuilt = tx.concat_skip_nulls(
        F.col("match_year").cast("string"), F.lit(" "), "match_tournament", F.lit(" "),
        "match_round", F.lit(": "), "match_player_one", F.lit(" vs "), "match_player_two",
    )
    title = F.when(
        F.col("match_title").isNull() | (F.col("match_title") == "404 Not Found"), rebuilt
    ).otherwise(F.col("match_title"))
    score = F.split_part(
        F.col("match_result"), F.concat(F.col("match_loser"), F.lit(" ")), F.lit(2)
    )
    return m.select(
        "match_url",
        "match_gender",
        "match_tournament",
        F.col("match_date_valid").alias("match_date"),
        "match_year",
        "match_round",
        "match_player_one",
        "match_player_two",
        title.alias("match_title"),
        "match_result",
        "match_winner",
        "match_loser",
        score.alias("match_score"),
    )


def explode_sets(matches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per space-separated token of a non-empty match score, numbered from 1."""
    scored = matches.where(F.col("match_score").isNotNull() & (F.col("match_score") != ""))
    return scored.select(
        "match_url",
        *carry,
        "match_winner",
        "match_loser",
        F.posexplode(F.split(F.col("match_score"), " ")).alias("_pos", "set_token"),
    ).withColumn("set_number_in_match", (F.col("_pos") + 1).cast("int"))


def sets_model(matches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The set model: winner, loser and games of every parsable set token.

    ``carry`` names further match columns to keep on each set row (after the
    URL), so a report by, say, gender needs no join back to the matches.
    """
    tokens = explode_sets(matches, carry).where(F.col("set_token").rlike(SET_TOKEN))
    a = F.regexp_extract("set_token", SET_TOKEN, 1).try_cast("int")
    b = F.regexp_extract("set_token", SET_TOKEN, 2).try_cast("int")
    tb = F.nullif(F.regexp_extract("set_token", SET_TOKEN, 4), F.lit("")).try_cast("int")
    s = tokens.select("*", a.alias("_a"), b.alias("_b"), tb.alias("set_tiebreaker_score"))
    a, b = F.col("_a"), F.col("_b")
    winner_first = a > b
    loser_first = b > a
    return s.select(
        "match_url",
        *carry,
        "set_number_in_match",
        F.when(winner_first | loser_first, F.concat_ws("-", F.greatest(a, b).cast("string"), F.least(a, b).cast("string"))).alias("set_score"),
        "set_tiebreaker_score",
        F.when(winner_first, F.col("match_winner")).when(loser_first, F.col("match_loser")).alias("set_winner"),
        F.when(winner_first | loser_first, F.greatest(a, b)).alias("set_winner_score"),
        F.when(winner_first, F.col("match_loser")).when(loser_first, F.col("match_winner")).alias("set_loser"),
        F.when(winner_first | loser_first, F.least(a, b)).alias("set_loser_score"),
    )


# --------------------------------------------------------------------------
# (spark, folder) entry points


def matches(spark: SparkSession, base_dir: str, conflicts: str = "fail") -> DataFrame:
    """One clean row per active match (``conflicts``: see ``staging.match_history``)."""
    active = staging.stage_active_matches(
        staging.active_match_rows(tables.match_batches(spark, base_dir), conflicts=conflicts)
    )
    return matches_model(active, staging.read_date_fixes(spark, base_dir))


def match_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per set of each active match."""
    return sets_model(matches(spark, base_dir))


def finals_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner, loser and score of every final, per tournament, year and gender."""
    return matches(spark, base_dir).where(F.col("match_round") == "F").select(
        "match_url", "match_tournament", "match_year", "match_gender", "match_date",
        "match_winner", "match_loser", "match_score",
    )
