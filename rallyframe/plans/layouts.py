"""Layouts of fetched pages, and how many pages of each yield no data.

A site that changes its pages doesn't make extraction fail: it gives NULLs or no rows. A layout that is new, and whose
pages yield nothing, shows such a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyframe.sources import pages as pg
from rallyframe.sources import tables


def _described(pages: DataFrame, source: str, text: str, content: Column) -> DataFrame:
    """Layout and time of each page, and the part of its text that data come from."""
    # Names hold no white space, so a layout travels as one string.
    layout = F.coalesce(F.array_join(pg.element_names(F.col("html")), " "), F.lit("")).alias("_layout")
    return pages.select(F.lit(source).alias("source"), layout, "fetched_at", content.alias(text))


def page_layouts_of(match_pages: DataFrame, player_pages: DataFrame) -> DataFrame:
    """One row per kind of page and set of element names: its pages, their time span and how many yield no data.

    Repeated pages count each time. A NULL page has no elements and yields no data.
    """
    logs = _described(match_pages, "match", "_log", pg.script_var(F.col("html"), "pointlog"))
    matches = pg.with_extraction(logs, "_log", pg.has_table_rows, "_data", T.BooleanType())
    scripts = _described(player_pages, "player", "_script", pg.profile_script(F.col("html")))
    values = F.coalesce(*[pg.script_var(F.col("_script"), v) for v in tables.PLAYER_PROFILE_VARS])
    players = scripts.withColumn("_data", values.isNotNull()).drop("_script")
    found = matches.unionByName(players).groupBy("source", "_layout").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_if(~F.col("_data")).alias("pages_without_data"),
    )
    elements = F.filter(F.split("_layout", " "), lambda name: name != "").alias("elements")
    return found.select("source", elements, "pages", "first_fetched", "last_fetched", "pages_without_data")


def page_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The layouts of all fetched match and player pages."""
    return page_layouts_of(tables.read_table(spark, base_dir, "match_pages"), tables.read_table(spark, base_dir, "player_pages"))
