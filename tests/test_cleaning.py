"""Text cleaning, rank parsing and the calendar spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rallyframe.functions import text as tx


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    assert _one(spark, ["'R'", "''", "'O'Dell'", '""', None], tx.clean_text) == ["R", None, "ODell", '""', None]


def test_clean_rank(spark):
    assert _one(spark, ["12", '"7"', "'UNR'", "-3", "' 5'", None, "''", "12\n"], tx.clean_rank) == [12, 7, None, None, None, None, None, None]


def test_parse_dates(spark):
    got = _one(spark, ["20040822", "2004082", "20041341", '"20040822"', None, "20040822\n"], tx.parse_yyyymmdd)
    assert got == [dt.date(2004, 8, 22), None, None, None, None, None]


def test_point_score_value(spark):
    assert _one(spark, ["0", "15", "40", "AD", "x", None], tx.point_score_value) == [0, 15, 40, 41, None, None]
