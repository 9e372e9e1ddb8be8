"""Ingest runs whose point descriptions are distributed unlike those of all earlier runs.

Checks of single rows miss a change that leaves every row plausible, such as descriptions cut short. Here each run's
distribution is stored once, as the number of rows for each value of a measure. Such counts add up over runs, so a new
run is judged by stored counts alone; their number depends on the length of descriptions, not on the points landed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyframe.operators import history as hist
from rallyframe.sources import tables

#: A run is reported where its distance passes this level of the two-sample test of Kolmogorov and Smirnov (0.1 %).
LEVEL = 1.95
COUNTS = "run_id long, measure string, value int, points long"


def count_values(points: DataFrame) -> DataFrame:
    """Rows of each run for each value of each measure; identical rows of one run count once.

    A NULL description has NULL values, which count as rows of the run and lie beyond all others.
    """
    text = F.col("point_description")
    values = {"characters": F.length(text), "shots": F.when(text.isNotNull(), F.size(F.split(text, ";")))}
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in values])
    # Copies of a row meet by two hashes of it (96 bits) within their run, so no text is kept or shuffled.
    row = [F.expr(hist.row_hash(points.columns)).alias("_row"), F.hash(*points.columns).alias("_again")]
    rows = points.where("run_id IS NOT NULL").select("run_id", *row, *[value.alias(name) for name, value in values.items()]).distinct()
    return rows.select("run_id", F.inline(measures)).groupBy("run_id", "measure", "value").agg(F.count(F.lit(1)).alias("points"))


def stored_counts(spark: SparkSession, target: str) -> DataFrame:
    """The stored counts of all runs; a folder counts once Spark has marked it as written."""
    paths = [f"{target}/{name}" for name in tables.list_dir(spark, target)]
    done = [p for p in paths if "_SUCCESS" in tables.list_dir(spark, p)]
    return spark.read.schema(COUNTS).parquet(*done) if done else spark.createDataFrame([], COUNTS)


def store_counts(points: DataFrame, target: str) -> DataFrame:
    """Adds the counts of runs that ``target`` lacks; returns those of all runs. Points of stored runs aren't read."""
    spark = points.sparkSession
    known = [r.run_id for r in stored_counts(spark, target).select("run_id").distinct().collect()]
    new = points.where(~F.col("run_id").isin(known)) if known else points
    if new.select("run_id").head(1):
        count_values(new).write.parquet(f"{target}/{uuid.uuid4().hex}")
    return stored_counts(spark, target)


def judge_runs(counts: DataFrame) -> DataFrame:
    """Compares each run with all before it: the greatest distance of the two cumulative distributions.

    Every run is looked at for every value that occurs, so that both distributions are known there. The first run has
    nothing to be compared with.
    """
    runs = [r.run_id for r in counts.select("run_id").distinct().collect()]
    by_value = counts.groupBy("measure", "value").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "points"))).alias("_points"))
    each = F.explode(F.array(*map(F.lit, runs)).cast("array<bigint>")).alias("run_id")
    grid = by_value.select("measure", "value", "_points", each)
    grid = grid.select("measure", "value", "run_id", F.coalesce(F.try_element_at("_points", F.col("run_id")), F.lit(0)).alias("_own"))
    before = Window.partitionBy("measure", "value").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("_earlier", F.coalesce(F.sum("_own").over(before), F.lit(0)))
    run = Window.partitionBy("run_id", "measure")
    up_to = run.orderBy(F.col("value").asc_nulls_last())
    own, earlier = F.sum("_own").over(run), F.sum("_earlier").over(run)
    distance = F.abs(F.sum("_own").over(up_to) / own - F.try_divide(F.sum("_earlier").over(up_to), earlier))
    judged = grid.select("run_id", "measure", own.alias("points"), earlier.alias("earlier_points"), distance.alias("_distance"))
    judged = judged.groupBy("run_id", "measure", "points", "earlier_points").agg(F.max("_distance").alias("drift"))
    n, m = F.col("points").cast("double"), F.col("earlier_points").cast("double")
    shifted = F.coalesce(F.col("drift") > LEVEL * F.sqrt(F.try_divide(n + m, n * m)), F.lit(False))
    return judged.select("run_id", "measure", "points", "earlier_points", "drift", shifted.alias("shifted"))


def run_drift(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """One row for each landed run of points and each measure: its distance from all earlier runs, and whether it is large.

    ``target`` keeps the distributions between calls.
    """
    return judge_runs(store_counts(tables.point_batches(spark, base_dir), target or tables.new_work_path(spark, "run_drift")))
