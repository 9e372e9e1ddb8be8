"""Archived pages come back unchanged, at once, as a stream and for a time range."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from rallyframe.sources import archive

SCHEMA = "page_url string, html string, fetched_at timestamp_ntz"
AT = dt.datetime(2025, 1, 31, 23, 59, 59, 999999)
PAGES = [
    ("a", "<p>one\r\n&amp; two\n\n \U0001f3be</p>", AT),
    ("a", "<p>one\r\n&amp; two\n\n \U0001f3be</p>", AT),
    ("a", "<p>later</p>", AT + dt.timedelta(microseconds=1)),
    ("b", "", AT),
    ("b", None, None),
    (None, " ", dt.datetime(2026, 7, 1)),
]


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_pages_come_back(spark, work_dir):
    path = f"{work_dir}/archive"
    archive.archive_pages(spark.createDataFrame(PAGES[1:4], SCHEMA), path)
    for _ in range(2):  # what is there already is not added again
        archive.archive_pages(spark.createDataFrame(PAGES, SCHEMA), path)
        assert counted(archive.read_archive(spark, path)) == Counter(PAGES)
    stream = archive.read_archive(spark, path, stream=True).writeStream.trigger(availableNow=True)
    stream.option("checkpointLocation", f"{work_dir}/checkpoint").start(f"{work_dir}/copy", format="parquet").awaitTermination()
    assert counted(spark.read.parquet(f"{work_dir}/copy")) == Counter(PAGES)


def test_a_time_range_reads_its_months(spark, work_dir):
    archive.archive_pages(spark.createDataFrame(PAGES, SCHEMA), f"{work_dir}/archive")
    since, until = AT + dt.timedelta(microseconds=1), dt.datetime(2026, 7, 1)
    got = archive.read_archive(spark, f"{work_dir}/archive", since, until)
    assert counted(got) == Counter(PAGES[2:3])
    assert counted(archive.read_archive(spark, f"{work_dir}/archive", until=since)) == Counter(PAGES[:2] + PAGES[3:4])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThanOrEqual(fetched_at" in plan


def test_empty_table(spark, work_dir):
    archive.archive_pages(spark.createDataFrame([], SCHEMA), f"{work_dir}/archive")
    assert archive.read_archive(spark, f"{work_dir}/archive").collect() == []
