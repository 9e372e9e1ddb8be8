"""Players across sources and time: names that may be one player's, and the ranks players had on the day of a match."""

from __future__ import annotations

import sys
import unicodedata

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions import text as tx
from rallyframe.plans import ingest, staging
from rallyframe.plans import matches as mt
from rallyframe.sources import pages, tables

#: Letters of a name whose deletions are joined: names two edits apart also meet by their beginnings.
JOINED_LETTERS = 24


def letters(name: str) -> str:
    """The name's letters alone, without accents and in lower case."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] == "L").lower()


def deletions(column: str, times: int) -> str:
    """SQL for the distinct texts left after deleting up to ``times`` characters of a text column."""
    kept = f"array({column})"
    for _ in range(times):
        fewer = "transform(sequence(1, length(t)), n -> concat(left(t, n - 1), substr(t, n + 1)))"
        kept = f"array_distinct(concat({kept}, flatten(transform(filter({kept}, t -> t <> ''), t -> {fewer}))))"
    return kept


def similar_names(names: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of different names (column ``name``) that are at most ``most`` edits apart: ``name_a``, ``name_b``, ``distance``.

    Case, accents and everything but letters don't matter; names without letters are left out. Two texts that few edits
    part have a common text that the same number of deletions leaves of each, so a join on those texts finds every pair
    without comparing all names with each other; the edit distance then decides.
    """
    spelled = F.pandas_udf(lambda s: s.map(letters), "string")
    distinct = names.where("name IS NOT NULL").distinct()
    plain = distinct.withColumn("letters", spelled("name")).where("letters <> ''")
    # Names that differ in accents or spaces only share one spelling, which is compared once.
    spellings = plain.select("letters").distinct()
    start = spellings.select("letters", F.left("letters", F.lit(JOINED_LETTERS)).alias("start"))
    keyed = start.select("letters", F.explode(F.expr(deletions("start", most))).alias("key"))
    keyed = keyed.select("letters", F.xxhash64("key").alias("key"))
    other = keyed.select(F.col("letters").alias("other"), "key")
    met = keyed.join(other, "key").where("letters < other").select("letters", "other").distinct()
    near = met.withColumn("distance", F.levenshtein("letters", "other", most)).where("distance >= 0")
    near = near.unionByName(spellings.select("letters", F.col("letters").alias("other"), F.lit(0).alias("distance")))
    one, two = (plain.select(F.col("name").alias(n), F.col("letters").alias(c)) for n, c in (("_one", "letters"), ("_two", "other")))
    pairs = near.join(one, "letters").join(two, "other").where("distance > 0 OR _one < _two")
    return pairs.select(F.least("_one", "_two").alias("name_a"), F.greatest("_one", "_two").alias("name_b"), "distance")


def similar_player_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names in matches, points and profiles that may be one player spelt differently.

    ``met`` tells whether the two are the listed players of one match, and so two persons.
    """
    m = mt.matches(spark, base_dir)
    points = staging.stage_active_points(staging.active_point_rows(tables.point_batches(spark, base_dir)))
    profiles = staging.staged_player_text(spark, base_dir).where("is_record_active")
    names = [m.select(F.explode(F.array("match_player_one", "match_player_two"))), points.select("point_server"), profiles.select("full_name")]
    pairs = similar_names(names[0].union(names[1]).union(names[2]).toDF("name"))
    listed = F.col("match_player_one"), F.col("match_player_two")
    opponents = m.where(listed[0] != listed[1]).select(
        F.least(*listed).alias("name_a"), F.greatest(*listed).alias("name_b"), F.lit(True).alias("_met")
    ).distinct()
    return pairs.join(opponents, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "distance", F.col("_met").isNotNull().alias("met")
    )


def ranks_on_the_day(matches: DataFrame, history: DataFrame, profile_site: str) -> DataFrame:
    """Both players of every match with the ranks of their profile as it was on the day of the match.

    That is the latest version in the player ``history`` that had begun by the end of the day (UTC), whether or not it
    had been replaced, as run clocks can go back. A player's versions are few and travel as one array, so the join
    never multiplies matches.
    """
    version = F.struct(F.col("start_at").alias("profile_from"), "run_id",
                       tx.clean_rank("currentrank").alias("singles_rank"), tx.clean_rank("current_dubs").alias("doubles_rank"))
    versions = history.groupBy("player_url").agg(F.collect_list(version).alias("_versions"))
    listed = F.array_distinct(F.array("match_player_one", "match_player_two"))
    sides = matches.select("match_url", "match_date", "match_gender", F.explode(listed).alias("player")).where("player IS NOT NULL")
    sides = sides.withColumn("player_url", pages.player_url(F.col("match_gender"), F.col("player"), profile_site))
    day = F.expr("array_max(filter(_versions, v -> CAST(v.profile_from AS date) <= match_date))")
    found = sides.join(versions, "player_url", "left").withColumn("_day", day)
    return found.select("match_url", "player", "player_url", "_day.profile_from", "_day.singles_rank", "_day.doubles_rank")


def match_player_ranks(spark: SparkSession, base_dir: str, profile_site: str = ingest.PLAYER_BASE) -> DataFrame:
    """The ranks that both players of every match had on the day."""
    history = staging.player_history(tables.player_batches(spark, base_dir))
    return ranks_on_the_day(mt.matches(spark, base_dir), history, profile_site)


# The spelling function runs in Python tasks; ship it by value so the tasks need nothing but PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
