"""An archive of fetched pages, so that they can be extracted anew without being fetched again.

The archive is a Parquet table, partitioned by the month of the fetch and sorted by its time: a time range reads the
months it touches, and in their files only the row groups it needs. Equal rows are stored once with their number. Rows
are added by comparison with what is there, so archiving the same pages again, also after a job was cut off, adds only
what is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rallyframe.sources import tables

PAGE = ["page_url", "html", "fetched_at"]
STORED = "page_url string, html string, fetched_at timestamp_ntz, digest string, copies long, month string"


def _month() -> Column:
    return F.date_format("fetched_at", "yyyy-MM")


def archive_pages(pages: DataFrame, path: str) -> None:
    """Adds the rows of ``pages`` (``page_url``, ``html``, ``fetched_at``) that the archive under ``path`` lacks.

    If a row occurs n times in ``pages``, the archive holds it n times at least. Pages are compared by a digest, so the
    archived text isn't read again, and only months that occur in ``pages`` are looked at.
    """
    spark = pages.sparkSession
    pages = pages.select("page_url", "html", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
    rows = pages.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.select("*", F.sha2(F.col("html").cast("binary"), 256).alias("digest"), _month().alias("month"))
    if tables.list_dir(spark, path):
        months = [r.month for r in pages.select(_month().alias("month")).distinct().collect()]
        held = _stored(spark.read, path).where(F.col("month").isin(months) | F.col("month").isNull())
        key = ["page_url", "fetched_at", "digest"]
        held = held.groupBy(*key).agg(F.sum("copies").alias("_held")).select(*[F.col(c).alias(f"_{c}") for c in key], "_held")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        rows = rows.join(held, same, "left").withColumn("copies", F.col("copies") - F.coalesce("_held", F.lit(0))).where("copies > 0")
    rows = rows.select(*PAGE, "digest", "copies", "month").repartitionByRange("fetched_at", "page_url")
    rows.sortWithinPartitions("month", "fetched_at").write.mode("append").partitionBy("month").parquet(path)


def _stored(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.schema(STORED).parquet(path)


def _time(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def read_archive(
    spark: SparkSession, path: str, since: dt.datetime | None = None, until: dt.datetime | None = None, stream: bool = False,
) -> DataFrame:
    """The archived rows with since <= fetched_at < until, at once or as a stream that follows the archive."""
    rows = _stored(spark.readStream if stream else spark.read, path)
    if since is not None:
        rows = rows.where((F.col("month") >= f"{since:%Y-%m}") & (F.col("fetched_at") >= _time(since)))
    if until is not None:
        rows = rows.where((F.col("month") <= f"{until:%Y-%m}") & (F.col("fetched_at") < _time(until)))
    return rows.select(*PAGE, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).select(*PAGE)


def page_archive(
    spark: SparkSession, base_dir: str, path: str | None = None, since: dt.datetime | None = None, until: dt.datetime | None = None,
) -> DataFrame:
    """Archives all fetched match pages under ``path`` and reads those of a time range back."""
    path = path or tables.new_work_path(spark, "page_archive")
    archive_pages(tables.read_table(spark, base_dir, "match_pages"), path)
    return read_archive(spark, path, since, until)
