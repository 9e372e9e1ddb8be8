"""Ordering operators: contiguous positions over a large ordered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(
    df: DataFrame, group_col: str, order_col: str, out_col: str, bucket_size: int = 100_000
) -> DataFrame:
    """Adds ``out_col``: the 1-based rank of each row in the order (``group_col``, ``order_col``).

    A plain ``row_number`` over the whole table would sort every row in one
    task.  Instead rows are cut into buckets of ``bucket_size`` consecutive
    ``order_col`` values per group; only the per-bucket counts (one row per
    bucket) are ordered globally to give each bucket its offset, and each row
    is ranked within its bucket.  No task holds more than one bucket.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    counts = b.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(group_col, "_bucket").orderBy(order_col)
    ranked = b.join(offsets, [group_col, "_bucket"]).withColumn(
        out_col, F.col("_offset") + F.row_number().over(within)
    )
    return ranked.drop("_bucket", "_offset")
