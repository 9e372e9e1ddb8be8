"""Versioned history: the merge rules, the one-pass replay and the resumable loader."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rallyframe.operators import history as hist
from rallyframe.operators import history_store as store
from rallyframe.plans import staging
from rallyframe.sources import tables
from tests.conftest import rows_of, table_dir

T = [dt.datetime(2025, 1, d) for d in range(1, 11)]


def _batch(spark, rows, cols="k string, v string"):
    return spark.createDataFrame(rows, cols)


def _counts(h):
    return h.count(), h.where("is_active").count()


def test_golden_sequence(spark):
    h = hist.empty_history(spark, _batch(spark, []).schema, ["k"], ["v"])
    steps = [
        ([("1", "a"), ("2", "b")], {}, (2, 2)),
        ([("1", "a"), ("2", "c"), ("3", "d")], {}, (4, 3)),
        ([("1", "a"), ("2", "c"), ("3", "d")], {}, (4, 3)),
        ([("2", "c"), ("3", "d")], {"delete_missing": True}, (4, 2)),
        ([("1", "a")], {}, (5, 3)),
    ]
    for i, (rows, opts, expected) in enumerate(steps):
        h = hist.merge_run(h, _batch(spark, rows), ["k"], ["v"], i + 1, T[i], **opts)
        h = spark.createDataFrame(h.collect(), h.schema)
        assert _counts(h) == expected, i
    deleted = h.where("k = '1' and record_type = 'delete'").collect()
    assert len(deleted) == 1 and deleted[0]["deleted_at"] == T[3] and deleted[0]["end_at"] == T[3]
    back = h.where("k = '1' and is_active").collect()
    assert back[0]["record_type"] == "insert" and back[0]["start_at"] == T[4]

    # a new column: key 2 compares equal (NULL = NULL), key 3 gets a version
    b6 = _batch(spark, [("2", "c", None), ("3", "d", "x")], "k string, v string, w string")
    h = hist.align_history(h, b6.schema, ["k"])
    h = hist.merge_run(h, b6, ["k"], ["v", "w"], 6, T[5])
    h = spark.createDataFrame(h.collect(), h.schema)
    assert _counts(h) == (6, 3)
    # (NULL, c) differs from (c, NULL): compared column by column
    h = hist.merge_run(h, _batch(spark, [("2", None, "c")], "k string, v string, w string"), ["k"], ["v", "w"], 7, T[6])
    h = spark.createDataFrame(h.collect(), h.schema)
    assert _counts(h) == (7, 3)
    # a new key landed twice in one run is inserted once
    b8 = _batch(spark, [("4", "e", "y"), ("4", "e", "y")], "k string, v string, w string")
    h = hist.merge_run(h, b8, ["k"], ["v", "w"], 8, T[7])
    h = spark.createDataFrame(h.collect(), h.schema)
    assert _counts(h) == (8, 4)
    # an empty run keeps its schema and changes nothing
    h2 = hist.merge_run(h, _batch(spark, [], "k string, v string, w string"), ["k"], ["v", "w"], 9, T[8])
    assert rows_of(h2) == rows_of(h)
    # the closed version keeps its own audit values
    closed = h.where("k = '2' and not is_active and v = 'b'").collect()[0]
    assert (closed["record_type"], closed["end_at"], closed["updated_at"]) == ("insert", T[1], T[1])


def test_conflicting_rows_fail(spark):
    h = hist.empty_history(spark, _batch(spark, []).schema, ["k"], ["v"])
    bad = hist.merge_run(h, _batch(spark, [("1", "a"), ("1", "b")]), ["k"], ["v"], 1, T[0])
    with pytest.raises(Exception, match="two different rows for one key"):
        bad.collect()


def test_failed_page_does_not_blank_a_known_key(spark):
    cols = "k string, g string, v string, u string"
    h = hist.empty_history(spark, _batch(spark, [], cols).schema, ["k"], ["g", "v", "u"])
    h = hist.merge_run(h, _batch(spark, [("1", "M", "a", "b")], cols), ["k"], ["g", "v", "u"], 1, T[0], failed_columns=["v", "u"])
    # made-up failed page: both profile columns NULL
    h = hist.merge_run(h, _batch(spark, [("1", "M", None, None), ("2", "W", None, None)], cols), ["k"],
                       ["g", "v", "u"], 2, T[1], failed_columns=["v", "u"])
    rows = {r["k"]: r for r in h.collect()}
    assert h.count() == 2 and rows["1"]["v"] == "a" and rows["2"]["record_type"] == "insert"


def _fold(spark, batches, keys, payload, **opts):
    schema = hist.history_schema(batches.schema, keys, payload)
    h = spark.createDataFrame([], schema)
    runs = batches.groupBy("run_id").agg(F.min("loaded_at").alias("t")).orderBy("run_id").collect()
    for r in runs:
        h = hist.merge_run(h, batches.where(F.col("run_id") == r["run_id"]), keys, payload, r["run_id"], r["t"], **opts)
        h = spark.createDataFrame(h.collect(), schema)
    return h


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_with_deletes_equals_run_by_run(spark, folder):
    b = tables.match_batches(spark, table_dir(folder))
    replay = staging.match_history(b, delete_missing=True)
    folded = _fold(spark, b, tables.MATCH_KEY, tables.MATCH_PAYLOAD, delete_missing=True)
    assert rows_of(replay.select(*folded.columns)) == rows_of(folded)
    assert replay.where("record_type = 'delete'").count() > 0


def test_one_active_version_per_key(spark):
    h = staging.point_history(tables.point_batches(spark, table_dir("odd")))
    assert h.where("is_active").groupBy("match_url", "point_number").count().where("count > 1").count() == 0


def _random_batches(spark, seed):
    """Made-up landed runs: copies, NULL payloads, failed rows (all profile columns NULL), keys that skip runs."""
    import random

    rnd = random.Random(seed)
    rows = []
    for run in range(1, 6):
        t = T[run]
        for k in ["a", "b", "c", "d", "e"]:
            if rnd.random() < 0.3:
                continue
            v = rnd.choice(["x", "y", None])
            w = rnd.choice(["p", None])
            if rnd.random() < 0.2:
                v = w = None
            row = (k, run, t, rnd.choice(["M", "W"]) if run == 1 else "M", v, w)
            rows.append(row)
            if rnd.random() < 0.3:
                rows.append(row)
    return spark.createDataFrame(rows, "k string, run_id long, loaded_at timestamp, g string, v string, w string")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_and_latest_payload_equal_run_by_run(spark, seed):
    b = _random_batches(spark, seed)
    opts = {"failed_columns": ["v", "w"]}
    folded = _fold(spark, b, ["k"], ["g", "v", "w"], **opts)
    replay = hist.replay_history(b, ["k"], ["g", "v", "w"], **opts)
    assert rows_of(replay.select(*folded.columns)) == rows_of(folded)
    latest = hist.latest_payload(b, ["k"], ["g", "v", "w"], **opts)
    assert rows_of(latest) == rows_of(folded.where("is_active").select("k", "g", "v", "w"))


def _merged(spark, parts, target):
    for part in parts:
        got = store.load_history(spark, part, target, tables.MATCH_KEY, tables.MATCH_PAYLOAD)
    return rows_of(got)


@pytest.mark.parametrize("case", ["late run", "run in parts", "delivered twice"])
def test_deliveries_in_any_order_give_the_history_of_one_load(spark, work_dir, case):
    b = tables.match_batches(spark, table_dir("sf0.01"))
    runs = [r[0] for r in b.select("run_id").distinct().orderBy("run_id").collect()]
    half = F.crc32(F.col("match_url").cast("binary")) % 2 == 0
    parts = {
        "late run": [b.where(F.col("run_id") != runs[1]), b.where(F.col("run_id") == runs[1])],
        "run in parts": [b.where((F.col("run_id") < runs[-1]) | half), b.where((F.col("run_id") == runs[-1]) & ~half)],
        "delivered twice": [b, b.where(F.col("run_id") == runs[0]), b],
    }[case]
    assert _merged(spark, parts, f"{work_dir}/h") == rows_of(staging.match_history(b))


def test_latest_row_of_a_run_counts(spark):
    rows = [("1", 1, T[0], "a"), ("1", 1, T[1], "b"), ("1", 1, T[1], "b")]
    b = spark.createDataFrame(rows, "k string, run_id long, loaded_at timestamp, v string")
    assert [(r["v"], r["start_at"]) for r in hist.replay_history(b, ["k"], ["v"]).collect()] == [("b", T[1])]


def _bytes(spark, target, kind):
    return {f.last: f.opened + f.closed for f in store.Contents(spark, target).runs.values() if f.kind == kind}


def test_a_run_writes_only_what_it_changes(spark, work_dir):
    n, target = 200_000, f"{work_dir}/h"
    rows = spark.range(n).selectExpr("uuid() AS k", "uuid() AS v", "id")
    rows.write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    for run in range(1, 6):
        # Each later run brings all keys, of which one in a hundred has changed.
        changed = F.when(F.col("id") % 100 == run, F.concat("v", F.lit(str(run)))).otherwise(F.col("v")) if run > 1 else F.col("v")
        batch = rows.select("k", changed.alias("v"), F.lit(run).cast("long").alias("run_id"), F.lit(T[run]).alias("loaded_at"))
        h = store.load_history(spark, batch, target, ["k"], ["v"])
        assert h.where("is_active").count() == n
    written = _bytes(spark, target, "run")
    assert max(size for run, size in written.items() if run > 2) < 0.06 * written[1]
    # Run 2 changes one hundredth; later ones also change the previous run's keys back.
    assert h.count() == n + n // 100 + 3 * (n // 50)


def test_active_versions_are_written_together_now_and_then(spark, work_dir, monkeypatch):
    b = tables.match_batches(spark, table_dir("sf0.01"))
    want = rows_of(staging.match_history(b))
    monkeypatch.setattr(store, "MOST_RUNS", 1)
    assert rows_of(store.load_history(spark, b, f"{work_dir}/h", tables.MATCH_KEY, tables.MATCH_PAYLOAD)) == want
    assert store.Contents(spark, f"{work_dir}/h").active.last == max(store.applied_runs(spark, f"{work_dir}/h"))
    assert _merged(spark, [b], f"{work_dir}/h") == want


def test_history_follows_changing_columns(spark, work_dir):
    target = f"{work_dir}/h"

    def load(run, rows, columns):
        batch = spark.createDataFrame(rows, columns).withColumns({"run_id": F.lit(run).cast("long"), "loaded_at": F.lit(T[run])})
        return store.load_history(spark, batch, target, ["k"], None)

    load(1, [("1", "7"), ("2", "x7")], "k string, v string")
    load(2, [("1", "7", "new"), ("2", "x7", None)], "k string, v string, w string")
    h = load(3, [("1", 7), ("3", 9)], "k string, v int")
    assert [f.simpleString() for f in h.schema][:3] == ["k:string", "v:int", "w:string"]
    versions = {(r["k"], r["run_id"]): (r["v"], r["w"], r["is_active"], r["record_type"]) for r in h.collect()}
    assert versions == {
        ("1", 1): (7, None, False, "insert"), ("1", 2): (7, "new", True, "update"),
        ("2", 1): (None, None, True, "insert"), ("3", 3): (9, None, True, "insert"),
    }
    assert rows_of(load(3, [("1", 7), ("3", 9)], "k string, v int")) == rows_of(h)
    # A late run takes the history back to the one before it, with the columns of that time.
    h = load(2, [("4", "5", "late")], "k string, v string, w string")
    assert {(r["k"], r["v"], r["w"]) for r in h.where("run_id = 2").collect()} == {("1", 7, "new"), ("4", 5, "late")}
