"""Declared data-quality checks of the staged tables and models, and the reports built on them."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions.calendar import calendar
from rallyframe.functions.text import repair_hyphens
from rallyframe.operators import history as hist
from rallyframe.operators import quality as q
from rallyframe.plans import matches as mt
from rallyframe.plans import points as pt
from rallyframe.plans import staging
from rallyframe.sources import tables

GENDERS = ["M", "W"]
POINT_RESULTS = ["ace", "double fault", "forced error", "unforced error", "service winner", "winner"]
POINT_SIDES = ["ad", "deuce"]
SET_NUMBERS = [1, 2, 3, 4, 5]

MATCH_REQUIRED = [
    "match_url", "match_gender", "match_tournament", "match_date", "match_year", "match_round",
    "match_player_one", "match_player_two", "match_title",
]
SET_REQUIRED = ["match_url", "set_number_in_match"]
POINT_REQUIRED = [
    "match_url", "point_number_in_match", "point_server", "point_receiver", "point_description",
    "point_winner", "point_loser", "point_score_in_game", "point_score_server",
    "point_score_receiver", "point_number_in_set", "point_number_in_game", "set_score_in_match",
    "set_score_server", "set_score_receiver", "set_number_in_match", "game_score_in_set",
    "game_score_server", "game_score_receiver", "game_number_in_match", "game_number_in_set",
]

DECLARED = {
    "matches": q.ModelChecks(
        "matches", not_null=MATCH_REQUIRED, unique=["match_url"],
        accepted_values={"match_gender": GENDERS},
    ),
    "match_sets": q.ModelChecks(
        "match_sets", not_null=SET_REQUIRED, unique_combination=[["match_url", "set_number_in_match"]],
    ),
    "match_points": q.ModelChecks(
        "match_points", not_null=POINT_REQUIRED,
        unique_combination=[["match_url", "point_number_in_match"]],
        accepted_values={
            "point_side": POINT_SIDES + [None],
            "point_result": POINT_RESULTS + [None],
            "set_number_in_match": SET_NUMBERS,
        },
    ),
    "stage_matches": q.ModelChecks(
        "stage_matches",
        not_null=["match_url", "match_date", "match_gender", "match_tournament", "match_round",
                  "match_player_one", "match_player_two", "is_record_active", "loaded_at"],
        unique_combination=[["match_url", "is_record_active", "loaded_at"]],
        accepted_values={"match_gender": GENDERS},
    ),
    "stage_points": q.ModelChecks(
        "stage_points",
        not_null=["match_url", "point_number_in_match", "point_server", "set_score_in_match",
                  "game_score_in_set", "point_score_in_game", "point_description",
                  "is_record_active", "loaded_at"],
        unique_combination=[["match_url", "point_number_in_match", "is_record_active", "loaded_at"]],
    ),
    "stage_players": q.ModelChecks(
        "stage_players",
        not_null=["player_url", "player_gender", "is_record_active", "loaded_at"],
        unique_combination=[["player_url", "is_record_active", "loaded_at"]],
        accepted_values={
            "player_gender": GENDERS,
            "tour_id_type": ["atp_id", "wta_id", None],
            "handedness": ["L", "R", None],
            "backhand_type": ["1", "2", None],
            "team_cup_id_type": ["bjkc_id", "dc_id", None],
        },
    ),
    "stage_rounds": q.ModelChecks(
        "stage_rounds", not_null=["match_round", "match_round_name"],
        unique=["match_round", "match_round_sort"],
    ),
    "stage_levels": q.ModelChecks(
        "stage_levels", not_null=["tournament_level", "tournament_level_name"], unique=["tournament_level"],
    ),
    "stage_date_fixes": q.ModelChecks(
        "stage_date_fixes", not_null=["match_url", "match_date"], unique=["match_url"],
    ),
    "stage_description_fixes": q.ModelChecks(
        "stage_description_fixes",
        not_null=["match_url", "point_number_in_match", "point_server", "set_score_in_match",
                  "game_score_in_set", "point_score_in_game", "point_description_old",
                  "point_description_new"],
        unique_combination=[["match_url", "point_number_in_match"]],
    ),
    "date_spine": q.ModelChecks("date_spine", not_null=["date_day"], unique=["date_day"]),
}


def required_null_counts(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """NULL counts of every required column of the match and set models, zeros included."""
    def one(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        return counts.selectExpr(
            f"'{model}' as model", f"stack({len(cols)}, {stack}) as (column_name, failures)"
        )

    return one(matches, "matches", MATCH_REQUIRED).unionByName(one(sets, "match_sets", SET_REQUIRED)).select(
        "model", "column_name", F.col("failures").cast("long").alias("failures")
    )


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count NULLs in each required column of the match and set models."""
    m = mt.matches(spark, base_dir)
    return required_null_counts(m, mt.sets_model(m))


def check_unique_match_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match URLs that occur more than once in the match model (empty when sound)."""
    return q.check_unique(mt.matches(spark, base_dir), "match_url").select(
        "match_url", F.col("occurrences").cast("long")
    )


def check_unique_point_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged point key tuples that repeat, NULLs grouping together."""
    cols = ["match_url", "point_number_in_match", "is_record_active", "loaded_at"]
    return q.check_unique_combination(staging.staged_points(spark, base_dir), cols).select(
        *cols, F.col("occurrences").cast("long")
    )


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the accepted lists for gender, result, side and set number."""
    p = pt.enriched_points(spark, base_dir)
    return q.accepted_value_violations([
        (mt.matches(spark, base_dir), "match_gender", GENDERS),
        (p, "point_result", POINT_RESULTS),
        (p, "point_side", POINT_SIDES),
        (p, "set_number_in_match", SET_NUMBERS),
    ]).select("column_name", "value", F.col("occurrences").cast("long"))


def check_player_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged player values outside the accepted lists for gender, hand, backhand and id types."""
    players = staging.staged_players(spark, base_dir)
    checks = DECLARED["stage_players"].accepted_values
    return q.accepted_value_violations([(players, c, v) for c, v in checks.items()]).select(
        "column_name", "value", F.col("occurrences").cast("long")
    )


def winners_disagree(points: DataFrame) -> DataFrame:
    """Points where the score-based and rally-based winners are both known and differ."""
    return points.where(winners_differ()).select(
        "match_url", "point_number_in_match", "point_server", "point_description",
        "point_winner_next_point", "point_winner_rally", "number_of_shots_in_point", "point_result",
    )


def check_winners_agree(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners_disagree(pt.enriched_points(spark, base_dir))


def winners_differ() -> F.Column:
    """True for a point whose two winner inferences are both known and differ."""
    nxt, rally = F.col("point_winner_next_point"), F.col("point_winner_rally")
    return nxt.isNotNull() & rally.isNotNull() & (nxt != rally)


LANDED = {
    "match_batches": (tables.MATCH_KEY, tables.MATCH_PAYLOAD),
    "point_batches": (tables.POINT_KEY, tables.POINT_PAYLOAD),
    "player_batches": (tables.PLAYER_KEY, tables.PLAYER_PAYLOAD),
}


def landed_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed table, the (key, run) groups with two different rows, which a load refuses."""
    parts = []
    for name, (keys, payload) in LANDED.items():
        batches = tables.read_table(spark, base_dir, name)
        fields = ["loaded_at", *[c for c in payload if c in batches.columns]]
        found = hist.conflicting_runs(batches, keys, fields)
        parts.append(found.selectExpr(
            f"'{name}' AS model", "'one_row_per_key_in_run' AS check", "count(1) AS failures"
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.selectExpr("model", "check", "CAST(failures AS BIGINT) AS failures")


def count_failures(checked: dict[str, DataFrame]) -> DataFrame:
    """Failures of every declared check of the given tables and models (named as in ``DECLARED``), a pass over each."""
    parts = []
    for name, df in checked.items():
        rules = DECLARED[name]
        if name == "match_points":
            rules = replace(rules, row_rules={"winners_agree": winners_differ()})
        parts.append(q.failure_counts(df, rules))
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, base_dir: str, spine_end=None) -> DataFrame:
    """Every declared check of the landed and staged tables and the models, with its failure count.

    All rules of a model are counted in one pass over it.  Landed runs that
    hold two different rows for one key are counted as failures of their table
    and one of the rows is checked further, so a bad run is reported instead of
    stopping the report.  The staged points, the largest table, are written
    once to the shared work folder; their checks and the point model read them
    there.
    """
    keep = "keep"
    m = mt.matches(spark, base_dir, keep)
    fixes = staging.read_description_fixes(spark, base_dir)
    path = tables.new_work_path(spark, "staged_points")
    staging.stage_points(staging.point_history(tables.point_batches(spark, base_dir), keep)).write.parquet(path)
    staged = spark.read.parquet(path)
    active = staged.where("is_record_active").drop("is_record_active", "loaded_at")
    model = pt.points_model(tables.by_match(active), m, fixes)
    checked = {
        "matches": m,
        "match_sets": mt.sets_model(m),
        "match_points": model,
        "stage_matches": staging.stage_matches(
            staging.match_history(tables.match_batches(spark, base_dir), conflicts=keep)
        ),
        "stage_points": staged,
        "stage_players": staging.stage_players(staging.player_history(tables.player_batches(spark, base_dir), keep)),
        "stage_rounds": staging.read_rounds(spark, base_dir),
        "stage_levels": staging.read_levels(spark, base_dir),
        "stage_date_fixes": staging.read_date_fixes(spark, base_dir),
        "stage_description_fixes": fixes,
        "date_spine": calendar(spark, spine_end),
    }
    return landed_conflicts(spark, base_dir).unionByName(count_failures(checked))


# --------------------------------------------------------------------------
# landed rows that cannot feed the models

SCORE_SHAPE = r"^[^-]+-[^-]+\z"


def point_row_problem() -> F.Column:
    """First failing rule of a landed point row, or NULL when it can feed the models."""
    n = F.col("point_number")
    good_number = n.rlike(r"^[0-9]+\z") & (n.try_cast("long") > 0)

    def shaped(c: str) -> F.Column:
        return F.coalesce(repair_hyphens(c).rlike(SCORE_SHAPE), F.lit(False))
    good_scores = shaped("sets") & shaped("games") & shaped("points")
    usable = pt.usable_description(F.col("point_description")).isNotNull()
    return (
        F.when(~F.coalesce(good_number, F.lit(False)), F.lit("bad_number"))
        .when(~good_scores, F.lit("bad_score"))
        .when(~usable, F.lit("unusable_description"))
    )



def quarantined_points(marked: DataFrame) -> DataFrame:
    """One row per distinct landed (run, match URL, point number) with a ``reason``, the first one."""
    rank = F.when(F.col("reason") == "bad_number", 1).when(F.col("reason") == "bad_score", 2).otherwise(3)
    return marked.where(F.col("reason").isNotNull()).groupBy("run_id", "match_url", "point_number").agg(
        F.min_by("reason", rank).alias("reason")
    ).select(F.col("run_id").cast("long"), "match_url", "point_number", "reason")


def quarantine_bad_points(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Writes landed point rows that cannot feed the models apart, with the reason.

    One pass writes all rows under ``target``: the good ones to the folder
    ``accepted=true`` (for the point load to continue with), the bad ones to
    ``accepted=false``.  Returns the quarantined points.
    """
    marked = tables.point_batches(spark, base_dir).withColumn("reason", point_row_problem())
    marked = marked.withColumn("accepted", F.col("reason").isNull())
    target = target or tables.new_work_path(spark, "point_quarantine")
    marked.write.partitionBy("accepted").parquet(target)
    return quarantined_points(spark.read.schema(marked.schema).parquet(target).where("NOT accepted"))
