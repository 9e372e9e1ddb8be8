"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm.store import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for each node of the links ``a``, ``b`` (long, not NULL).

    Alternates two steps that hang the neighbours of each node on the smallest of them, first the larger neighbours,
    then the smaller ones, until nothing changes; the number of rounds grows with the logarithm of the longest path.
    No step gathers the neighbours of a node, only their minimum, so a node with very many links is no obstacle.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = links.select(F.explode(F.expr("array(struct(a, b), struct(b AS a, a AS b))")).alias("x")).select("x.*")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = keep(smaller.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
