"""Model refresh: rebuild the staged tables and models, publish them as SQL views, and store them for later sessions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions.calendar import calendar
from rallyframe.operators import history as hist
from rallyframe.operators import history_store as store
from rallyframe.plans import checks, ingest, staging
from rallyframe.plans import matches as mt
from rallyframe.plans import points as pt
from rallyframe.sources import tables

#: The published view of each staged table and model, by the name its declared checks use.
VIEWS = {
    "stage_matches": "stg_matches",
    "stage_points": "stg_match_points",
    "stage_players": "stg_players",
    "stage_rounds": "stg_match_rounds",
    "stage_levels": "stg_tournament_levels",
    "stage_date_fixes": "stg_valid_match_dates",
    "stage_description_fixes": "stg_valid_point_descriptions",
    "matches": "matches",
    "match_sets": "match_sets",
    "match_points": "match_points",
    "date_spine": "date_spine",
}


def curated_tables(spark: SparkSession, base_dir: str, spine_end=None) -> dict[str, DataFrame]:
    """The staged lookups and corrections, and the calendar."""
    return {
        "stage_rounds": staging.read_rounds(spark, base_dir),
        "stage_levels": staging.read_levels(spark, base_dir),
        "stage_date_fixes": staging.read_date_fixes(spark, base_dir),
        "stage_description_fixes": staging.read_description_fixes(spark, base_dir),
        "date_spine": calendar(spark, spine_end),
    }


def publish(models: dict[str, DataFrame]) -> None:
    tables.publish_views({VIEWS[name]: df for name, df in models.items()})


def model_refresh(spark: SparkSession, base_dir: str, spine_end=None) -> DataFrame:
    """Publishes every model as a temporary view and returns the point model read through SQL."""
    m = mt.matches(spark, base_dir)
    publish(curated_tables(spark, base_dir, spine_end) | {
        "stage_matches": staging.staged_matches(spark, base_dir),
        "stage_points": staging.staged_points(spark, base_dir),
        "stage_players": staging.staged_players(spark, base_dir),
        "matches": m,
        "match_sets": mt.sets_model(m),
        "match_points": pt.match_points(spark, base_dir),
    })
    return spark.sql("SELECT * FROM match_points")


#: The lasting tables, by name.
LASTING = {("calendar" if name == "date_spine" else name): name for name in VIEWS}


def store_models(spark: SparkSession, base_dir: str, target: str, spine_end=None) -> None:
    """Writes all eleven models under ``target``, where ``open_models`` finds them in any later session.

    Each call writes a new edition and then marks it complete, so readers always see one whole edition and a stopped
    job leaves the former one in place.
    """
    m = mt.matches(spark, base_dir)
    models = curated_tables(spark, base_dir, spine_end) | {
        "stage_matches": staging.staged_matches(spark, base_dir),
        "stage_points": staging.staged_points(spark, base_dir),
        "stage_players": staging.staged_players(spark, base_dir),
        "matches": m,
        "match_sets": mt.sets_model(m),
        "match_points": pt.match_points(spark, base_dir),
    }
    edition = f"{len(tables.list_dir(spark, f'{target}/editions')):010d}-{uuid.uuid4().hex}"
    for name, source in LASTING.items():
        models[source].write.parquet(f"{target}/{edition}/{name}")
    tables.mark(spark, f"{target}/editions/{edition}")


def open_models(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Makes the latest stored models readable by name in this session, and returns them."""
    editions = tables.list_dir(spark, f"{target}/editions")
    if not editions:
        raise FileNotFoundError(f"no models stored under {target}")
    return tables.publish_views({name: spark.read.parquet(f"{target}/{max(editions)}/{name}") for name in LASTING})


def lasting_models(spark: SparkSession, base_dir: str, target: str | None = None, spine_end=None) -> DataFrame:
    """Stores all models beyond this session and returns their columns and rows as a new session finds them."""
    target = target or tables.new_work_path(spark, "models")
    store_models(spark, base_dir, target, spine_end)
    later = spark.newSession()
    names = list(open_models(later, target))
    counts = [later.sql(f"SELECT '{n}' AS model, {len(later.table(n).columns)} AS column_count, count(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, counts)


def _merged(spark: SparkSession, base_dir: str, ingested: Callable, folder: str, batches: DataFrame, keys, payload) -> DataFrame:
    """The history under ``folder`` after an ingest has merged its new records into it."""
    ingested(spark, base_dir, folder)
    return store.read_history(spark, folder, hist.history_schema(batches.schema, keys, payload))


def match_progress(matches: DataFrame, points: DataFrame, landed_matches: DataFrame, landed_points: DataFrame) -> DataFrame:
    """Per match: its result, points charted and won by each player, and whether match and points were new to the landed runs."""
    won = {"one_won": "match_player_one", "two_won": "match_player_two"}
    charted = points.groupBy("match_url").agg(
        F.count(F.lit(1)).alias("points"),
        *[F.count_if(F.col("point_winner") == F.col(player)).alias(name) for name, player in won.items()],
    )
    before = [df.select("match_url", F.lit(True).alias(c)).distinct() for df, c in ((landed_matches, "_match"), (landed_points, "_points"))]
    found = matches.join(charted, "match_url", "left").join(before[0], "match_url", "left").join(before[1], "match_url", "left")
    return found.select(
        "match_url", "match_winner", "match_score",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("points", *won)],
        F.col("_match").isNull().alias("new_match"),
        (F.col("points").isNotNull() & F.col("_points").isNull()).alias("new_points"),
    )


def pages_to_models(spark: SparkSession, base_dir: str, target: str | None = None, spine_end=None) -> DataFrame:
    """Takes newly listed and fetched pages up to current models, and returns the progress of every active match.

    New records are landed and merged into the histories under ``target`` (folders ``matches``, ``points`` and
    ``players``), which first take the landed runs they lack. All models are rebuilt from the merged histories and
    published as views, the two that others read as written tables. The failures of every declared check are written
    beside them and published as ``quality``. Run again on the same target, the job adds no versions.
    """
    target = target or tables.new_work_path(spark, "pages_to_models")
    landed = tables.match_batches(spark, base_dir), tables.point_batches(spark, base_dir), tables.player_batches(spark, base_dir)
    matches = _merged(spark, base_dir, ingest.match_ingest, f"{target}/matches", landed[0], tables.MATCH_KEY, tables.MATCH_PAYLOAD)
    points = _merged(spark, base_dir, ingest.point_ingest, f"{target}/points", landed[1], tables.POINT_KEY, tables.POINT_PAYLOAD)
    players = _merged(spark, base_dir, ingest.player_ingest, f"{target}/players", landed[2], tables.PLAYER_KEY, tables.PLAYER_PAYLOAD)

    built = f"{target}/models-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{built}/{name}")
        return spark.read.parquet(f"{built}/{name}")

    models = curated_tables(spark, base_dir, spine_end)
    m = written(mt.matches_model(staging.stage_active_matches(hist.active_rows(matches)), models["stage_date_fixes"]), "matches")
    p = pt.points_model(staging.stage_active_points(tables.by_match(hist.active_rows(points))), m, models["stage_description_fixes"])
    p = written(p.select(*[c for c in p.columns if not c.startswith("_")]), "match_points")
    models |= {
        "stage_matches": staging.stage_matches(matches),
        "stage_points": staging.stage_points(points),
        "stage_players": staging.stage_players(players),
        "matches": m,
        "match_sets": mt.sets_model(m),
        "match_points": p,
    }
    publish(models)
    tables.publish_views({"quality": written(checks.count_failures(models), "quality")})
    return match_progress(m, p, landed[0], landed[1])
