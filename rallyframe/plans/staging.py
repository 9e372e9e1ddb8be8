"""Staging: readable, typed views over every version of the three histories and the seeds.

Staged tables keep inactive versions; their audit flag and start time become
``is_record_active`` and ``loaded_at``.  Nothing here aggregates or joins, so
each staging step is a projection that fuses into the scan's code-generated
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions import text as tx
from rallyframe.operators import history as hist
from rallyframe.sources import tables


def _audit_stage() -> list:
    """The version's active flag and start time, as staged tables name them."""
    return [F.col("is_active").alias("is_record_active"), F.col("start_at").alias("loaded_at")]


# --------------------------------------------------------------------------
# histories rebuilt from the landed runs


# ``conflicts`` chooses what two different rows of one key in one run do:
# "fail" the job (as a load does) or "keep" one of them (as the quality report
# does, which counts such runs and still checks the row).


def match_history(batches: DataFrame, delete_missing: bool = False, conflicts: str = "fail") -> DataFrame:
    """Every version of every match, as loading all landed runs in order produces."""
    return hist.replay_history(
        batches, tables.MATCH_KEY, tables.MATCH_PAYLOAD, delete_missing=delete_missing, conflicts=conflicts
    )


def point_history(batches: DataFrame, conflicts: str = "fail") -> DataFrame:
    """Every version of every point-log row, keyed by match URL and point number text, partitioned by match."""
    return hist.replay_history(tables.by_match(batches), tables.POINT_KEY, tables.POINT_PAYLOAD, conflicts=conflicts)


def player_history(batches: DataFrame, conflicts: str = "fail") -> DataFrame:
    """Every version of every player profile; failed pages never blank a known player."""
    return hist.replay_history(
        batches,
        tables.PLAYER_KEY,
        tables.PLAYER_PAYLOAD,
        failed_columns=tables.PLAYER_PROFILE_VARS,
        conflicts=conflicts,
    )


def active_match_rows(batches: DataFrame, conflicts: str = "fail") -> DataFrame:
    """Keys and payload of the active match versions, without building the whole history."""
    return hist.latest_payload(batches, tables.MATCH_KEY, tables.MATCH_PAYLOAD, conflicts=conflicts)


def active_point_rows(batches: DataFrame) -> DataFrame:
    """Keys and payload of the active point versions, without building the whole history, partitioned by match."""
    return hist.latest_payload(tables.by_match(batches), tables.POINT_KEY, tables.POINT_PAYLOAD)


# --------------------------------------------------------------------------
# staged histories


def _match_columns() -> list:
    return [
        F.col("match_url"),
        F.col("match_date"),
        F.col("match_gender"),
        tx.underscores_to_spaces("match_tournament").alias("match_tournament"),
        F.col("match_round"),
        tx.underscores_to_spaces("match_player_one").alias("match_player_one"),
        tx.underscores_to_spaces("match_player_two").alias("match_player_two"),
        F.col("match_title"),
        F.col("match_result"),
    ]


def stage_matches(history: DataFrame) -> DataFrame:
    """Match versions with spaces for underscores in tournament and player names."""
    return history.select(*_match_columns(), *_audit_stage())


def stage_active_matches(active: DataFrame) -> DataFrame:
    """The staged form of active match rows (no audit columns)."""
    return active.select(*_match_columns())


def _point_columns() -> list:
    return [
        F.col("match_url"),
        tx.to_int("point_number").alias("point_number_in_match"),
        tx.repair_spaces("server").alias("point_server"),
        tx.repair_hyphens("sets").alias("set_score_in_match"),
        tx.repair_hyphens("games").alias("game_score_in_set"),
        tx.repair_hyphens("points").alias("point_score_in_game"),
        F.col("point_description"),
    ]


def stage_points(history: DataFrame) -> DataFrame:
    """Point versions with an integer point number and repaired Unicode in names and scores."""
    return history.select(*_point_columns(), *_audit_stage())


def stage_active_points(active: DataFrame) -> DataFrame:
    """The staged form of active point rows (no audit columns)."""
    return active.select(*_point_columns())


def _player_key() -> list:
    return [F.col("player_url"), *_audit_stage()]


def _gender_label(m_label: str, w_label: str):
    g = F.col("player_gender")
    return F.when(g == "M", F.lit(m_label)).when(g == "W", F.lit(w_label))


def player_rank_columns() -> dict:
    return {
        "current_singles_rank": tx.clean_rank("currentrank"),
        "peak_singles_rank": tx.clean_rank("peakrank"),
        "live_rank": tx.clean_rank("liverank"),
        "current_doubles_rank": tx.clean_rank("current_dubs"),
        "peak_doubles_rank": tx.clean_rank("peak_dubs"),
    }


def player_text_columns() -> dict:
    return {
        "photograph_credit": tx.clean_text("photog_credit"),
        "tour_id": tx.clean_text("atp_id"),
        "tour_id_type": _gender_label("atp_id", "wta_id"),
        "photograph_link": tx.clean_text("photog_link"),
        "full_name": tx.clean_text("fullname"),
        "twitter_handle": tx.clean_text("twitter"),
        "photograph": tx.clean_text("photog"),
        "handedness": tx.clean_text("hand"),
        "country_abbreviation": tx.clean_text("country"),
        "backhand_type": tx.clean_text("backhand"),
        "team_cup_id": tx.clean_text("dc_id"),
        "team_cup_id_type": _gender_label("dc_id", "bjkc_id"),
        "last_name": tx.clean_text("lastname"),
        "itf_id": tx.clean_text("itf_id"),
        "wikipedia_id": tx.clean_text("wiki_id"),
    }


def player_fact_columns() -> dict:
    dubs = F.col("peakfirst_dubs")
    return {
        "first_peak_singles_rank_on": tx.parse_yyyymmdd("peakfirst"),
        "last_peak_singles_rank_on": tx.parse_yyyymmdd("peaklast"),
        "date_of_birth": tx.parse_yyyymmdd("dob"),
        "first_peak_doubles_rank_on": F.when(dubs != F.lit('""'), tx.parse_yyyymmdd(dubs)),
        "height_in_centimeters": tx.to_int("ht"),
        "is_player_active": F.when(F.col("active") == "1", F.lit(True)).when(
            F.col("active") == "0", F.lit(False)
        ),
        "chart_agg": F.col("chartagg"),
        "full_name_parameter": F.col("nameparam"),
        "short_list": F.col("shortlist"),
        "career_js": F.col("careerjs"),
    }


def stage_player_ranks(history: DataFrame) -> DataFrame:
    """Per player version: the five rank columns as integers, cleaned of quotes."""
    return history.select(*_player_key(), *[c.alias(n) for n, c in player_rank_columns().items()])


def stage_player_text(history: DataFrame) -> DataFrame:
    """Per player version: thirteen text columns without single quotes, empties as NULL."""
    return history.select(*_player_key(), *[c.alias(n) for n, c in player_text_columns().items()])


def stage_player_facts(history: DataFrame) -> DataFrame:
    """Per player version: dates, height, active flag and raw pass-through columns."""
    return history.select(*_player_key(), *[c.alias(n) for n, c in player_fact_columns().items()])


def stage_players(history: DataFrame) -> DataFrame:
    """All 32 cleaned profile columns per player version, plus the two audit columns."""
    cols = {"player_url": F.col("player_url"), "player_gender": F.col("player_gender")}
    cols.update(player_rank_columns())
    cols.update(player_text_columns())
    cols.update(player_fact_columns())
    return history.select(
        *[c.alias(n) for n, c in cols.items()], *_audit_stage()
    )


# --------------------------------------------------------------------------
# seeds and lookups


def stage_rounds(rounds: DataFrame) -> DataFrame:
    """Round code, name and integer sort order (round robin sorts between R32 and R16)."""
    return rounds.select(
        "match_round", "match_round_name", F.col("match_round_sort").cast("int").alias("match_round_sort")
    )


def stage_levels(levels: DataFrame) -> DataFrame:
    """Tournament level code and name."""
    return levels.select("tournament_level", "tournament_level_name")


def stage_date_fixes(fixes: DataFrame) -> DataFrame:
    """Curated match dates: an eight-digit number becomes a date (NULL if not a real date)."""
    return fixes.select("match_url", tx.parse_yyyymmdd("valid_match_date").alias("match_date"))


DESCRIPTION_FIX_COLUMNS = [
    "match_url",
    "point_number_in_match",
    "point_server",
    "set_score_in_match",
    "game_score_in_set",
    "point_score_in_game",
    "point_description_old",
    "point_description_new",
    "notes",
]


def stage_description_fixes(fixes: DataFrame) -> DataFrame:
    """Curated description corrections with their seven identifying columns."""
    return fixes.select(
        *[
            F.col(c).cast("int").alias(c) if c == "point_number_in_match" else F.col(c)
            for c in DESCRIPTION_FIX_COLUMNS
        ]
    )


# --------------------------------------------------------------------------
# (spark, folder) entry points


def read_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_rounds(tables.read_table(spark, base_dir, "round_codes"))


def read_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_levels(tables.read_table(spark, base_dir, "tournament_levels"))


def read_date_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_date_fixes(tables.read_table(spark, base_dir, "match_date_fixes"))


def read_description_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_description_fixes(tables.read_table(spark, base_dir, "point_description_fixes"))


def staged_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_matches(match_history(tables.match_batches(spark, base_dir)))


def staged_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_points(point_history(tables.point_batches(spark, base_dir)))


def staged_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_players(player_history(tables.player_batches(spark, base_dir)))


def staged_player_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_player_ranks(player_history(tables.player_batches(spark, base_dir)))


def staged_player_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_player_text(player_history(tables.player_batches(spark, base_dir)))


def staged_player_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_player_facts(player_history(tables.player_batches(spark, base_dir)))
