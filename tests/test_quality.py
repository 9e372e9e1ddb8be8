"""Data-quality counts: the one-pass report agrees with the per-rule violation queries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from rallyframe.operators import history as hist
from rallyframe.operators import quality as q


def _frame(spark):
    rows = [
        ("a", 1, "M", "x"),
        ("a", 1, "W", "x"),
        ("a", 2, "W", None),
        ("b", None, "X", "y"),
        ("b", None, None, "y"),
        (None, 3, "M", "z"),
        (None, 3, "M", "z"),
        (None, 4, "?", "z"),
        ("c", 5, "M", "w"),
    ]
    return spark.createDataFrame(rows, "k string, n int, g string, v string")


def test_failure_counts_match_rule_queries(spark):
    df = _frame(spark)
    rules = q.ModelChecks(
        "t", not_null=["k", "n", "v"], unique=["k", "v"], unique_combination=[["k", "n"], ["k", "n", "g"]],
        accepted_values={"g": ["M", "W", None]},
        row_rules={"g_missing_with_v": F.col("g").isNull() & F.col("v").isNotNull()},
    )
    got = {r["check"]: r["failures"] for r in q.failure_counts(df, rules).collect()}
    expected = {
        "not_null(k)": q.check_not_null(df, "k").count(),
        "not_null(n)": q.check_not_null(df, "n").count(),
        "not_null(v)": q.check_not_null(df, "v").count(),
        "unique(k)": q.check_unique(df, "k").count(),
        "unique(v)": q.check_unique(df, "v").count(),
        "unique_combination(k, n)": q.check_unique_combination(df, ["k", "n"]).count(),
        "unique_combination(k, n, g)": q.check_unique_combination(df, ["k", "n", "g"]).count(),
        "accepted_values(g)": q.check_accepted_values(df, "g", ["M", "W", None]).agg(
            F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0],
        "g_missing_with_v": 1,
    }
    assert got == expected
    # Worked by hand: k repeats for 'a' and 'b' (NULL never counts for unique);
    # (k, n) repeats for (a, 1), (b, NULL) and (NULL, 3), NULLs grouping together.
    assert got["unique(k)"] == 2
    assert got["unique_combination(k, n)"] == 3
    assert got["unique(v)"] == 3
    assert got["accepted_values(g)"] == 2


def test_failure_counts_on_empty_frame(spark):
    df = _frame(spark).where("false")
    got = q.failure_counts(df, q.ModelChecks("t", not_null=["k"], unique=["k"])).collect()
    assert {(r["check"], r["failures"]) for r in got} == {("not_null(k)", 0), ("unique(k)", 0)}


def test_conflicting_runs_and_lenient_collapse(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("1", 1, t, "a"), ("1", 1, t, "a"),      # copies: one row
        ("2", 1, t, "a"), ("2", 1, t, "b"),      # two different rows: a conflict
        ("2", 2, t, "c"),
        (None, 1, t, "d"), (None, 1, t, "e"),    # NULL keys group together
    ]
    df = spark.createDataFrame(rows, "k string, run_id long, loaded_at timestamp, v string")
    found = {(r["k"], r["run_id"]) for r in hist.conflicting_runs(df, ["k"], ["loaded_at", "v"]).collect()}
    assert found == {("2", 1), (None, 1)}
    kept = hist.collapse_run_rows(df, ["k"], ["v"], ["run_id"], conflicts="keep").collect()
    # One row for each key and run, also where rows differ.
    assert sorted((str(r["k"]), r["run_id"]) for r in kept) == [("1", 1), ("2", 1), ("2", 2), ("None", 1)]
    assert {(r["k"], r["run_id"], r["_row"]["v"]) for r in kept} <= {tuple((r["k"], r["run_id"], r["v"])) for r in df.collect()}


def test_rows_that_differ_in_where_a_null_stands_conflict(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("1", 1, t, "a", None), ("1", 1, t, None, "a"), ("2", 1, t, "a", None), ("2", 1, t, "a", None)]
    df = spark.createDataFrame(rows, "k string, run_id long, loaded_at timestamp, v string, w string")
    assert [r["k"] for r in hist.conflicting_runs(df, ["k"], ["loaded_at", "v", "w"]).collect()] == ["1"]


def _hash_shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
