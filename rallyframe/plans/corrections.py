"""Which curated corrections still apply.

A correction names the row it repairs by its content, so it stops applying when that row changes. The report says so
for every correction, with the value found now, so that a curator can repair the stale ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions import text as tx
from rallyframe.plans import points as pt
from rallyframe.plans import staging
from rallyframe.sources import tables

DATE_FIXES = "match_url string, valid_match_date string"
DESCRIPTION_FIXES = ", ".join(
    f"{c} {'int' if c == 'point_number_in_match' else 'string'}" for c in staging.DESCRIPTION_FIX_COLUMNS
)


def _status(found: str, applies: Column) -> Column:
    return F.when(F.col(found).isNull(), "missing").when(applies, "applied").otherwise("stale").alias("status")


def date_fix_status(matches: DataFrame, fixes: DataFrame) -> DataFrame:
    """For each date correction, the date text of its active match and whether the correction takes effect."""
    current = matches.select("match_url", F.col("match_date").alias("current_value"), F.lit(True).alias("_found"))
    return fixes.join(current, "match_url", "left").select(
        F.lit("date").alias("kind"),
        "match_url",
        F.lit(None).cast("int").alias("point_number_in_match"),
        F.lit(None).cast("string").alias("expected_value"),
        "current_value",
        _status("_found", tx.parse_yyyymmdd("valid_match_date").isNotNull()),
    )


def description_fix_status(points: DataFrame, fixes: DataFrame) -> DataFrame:
    """For each description correction, the description of its active point and whether all seven columns agree."""
    number, identity = ["match_url", "point_number_in_match"], [*pt.FIX_KEYS, "point_description_old"]
    # Only points of corrected matches go on; both groupings keep the partitioning by match.
    named = points.join(fixes.select("match_url").distinct(), "match_url", "left_semi")
    named = named.withColumnRenamed("point_description", "point_description_old")
    current = named.groupBy(*number).agg(F.min("point_description_old").alias("current_value"), F.first(F.lit(True)).alias("_found"))
    same = named.select(*identity).distinct().withColumn("_same", F.lit(True))
    return fixes.select(*identity).join(current, number, "left").join(same, identity, "left").select(
        F.lit("description").alias("kind"),
        *number,
        F.col("point_description_old").alias("expected_value"),
        "current_value",
        _status("_found", F.col("_same").isNotNull()),
    )


def correction_status(
    spark: SparkSession, base_dir: str, date_fixes: str | None = None, description_fixes: str | None = None
) -> DataFrame:
    """One row per correction of the two curated CSV files: ``applied``, ``stale`` or ``missing`` (no such row).

    ``date_fixes`` and ``description_fixes`` are the paths of the files (with a header); the landed matches and points
    are read from ``base_dir``. Without a path, that correction table of ``base_dir`` is exported for curators first.
    """
    date_fixes, description_fixes = (
        path or tables.export_seed(tables.read_table(spark, base_dir, name), tables.new_work_path(spark, name))
        for path, name in ((date_fixes, "match_date_fixes"), (description_fixes, "point_description_fixes"))
    )
    matches = staging.active_match_rows(tables.match_batches(spark, base_dir))
    points = staging.stage_active_points(staging.active_point_rows(tables.point_batches(spark, base_dir)))
    return date_fix_status(matches, tables.load_seed(spark, date_fixes, DATE_FIXES)).unionByName(
        description_fix_status(points, tables.load_seed(spark, description_fixes, DESCRIPTION_FIXES))
    )
