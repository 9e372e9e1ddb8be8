"""Seeds, landing and the ingest-then-merge path."""

from __future__ import annotations

import datetime as dt
import math

from rallyframe.operators import history as hist
from rallyframe.operators import history_store as store
from rallyframe.plans import ingest
from rallyframe.sources import tables
from tests.conftest import rows_of, table_dir


def test_seed_with_quoted_commas(spark, work_dir):
    path = f"{work_dir}/fixes.csv"
    with open(path, "w") as f:
        f.write("match_url,point_number_in_match,note\n")
        f.write('u1,78,"first serve, then ""ace"""\n')
        f.write("u2,3,\n")
    df = tables.load_seed(spark, path, "match_url string, point_number_in_match int, note string")
    assert sorted(tuple(r) for r in df.collect()) == [("u1", 78, 'first serve, then "ace"'), ("u2", 3, None)]


def test_land_batch_is_text_with_nulls_for_nan(spark, work_dir):
    batch = spark.createDataFrame([("a", 1.5), ("b", math.nan), ("c", None)], "k string, x double")
    landed = tables.land_batch(batch, f"{work_dir}/landing")
    assert [f.dataType.simpleString() for f in landed.schema.fields] == ["string", "string"]
    assert sorted(tuple(r) for r in landed.collect()) == [("a", "1.5"), ("b", None), ("c", None)]


def test_empty_landing_keeps_schema_and_merges_to_nothing(spark, work_dir):
    empty = tables.land_batch(spark.createDataFrame([], "k string, v string"), f"{work_dir}/empty")
    assert empty.columns == ["k", "v"] and empty.count() == 0
    h = hist.empty_history(spark, empty.schema, ["k"], ["v"])
    assert hist.merge_run(h, empty, ["k"], ["v"], 1, dt.datetime(2025, 1, 1)).count() == 0


def _history(spark, landed, target, keys, payload):
    return store.read_history(spark, target, hist.history_schema(landed.schema, keys, payload))


def test_point_ingest_merges_pages_without_points(spark, work_dir):
    d, target = table_dir("sf0.01"), f"{work_dir}/p"
    got = ingest.point_ingest(spark, d, target=target)
    landed = tables.point_batches(spark, d)
    known = {r[0] for r in landed.select("match_url").distinct().collect()}
    urls = {r[0] for r in got.select("match_url").distinct().collect()}
    assert urls and not urls & known
    merged = _history(spark, landed, target, tables.POINT_KEY, tables.POINT_PAYLOAD)
    assert merged.where("is_active").join(got.select(*tables.POINT_KEY), tables.POINT_KEY).count() == got.count()
