"""rallyframe: point-by-point tennis charting data as Spark DataFrame jobs.

The library turns fetched web pages into landed match, point and player
records, merges landed runs into versioned (type-2) histories, stages and
cleans them, derives match, set and point models, and checks the results
with data-quality rules.  Every job is a function over DataFrames; Spark
plans, partitions and shuffles the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
