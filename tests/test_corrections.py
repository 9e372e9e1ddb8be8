"""The state of curated corrections, read from CSV files, against answers worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from rallyframe.plans import corrections
from rallyframe.sources import tables

DATES = """match_url,valid_match_date
m1,20240229
m2,20230229
m9,20240101
m1,20240229
"""
HEADER = "match_url,point_number_in_match,point_server,set_score_in_match,game_score_in_set,point_score_in_game,point_description_old,point_description_new,notes\n"
DESCRIPTIONS = HEADER + '''m1,1,Ann Ash,0-0,0-0,0-0,"1st serve wide, ace.","1st serve, ace.",
m1,1,Ann Ash,0-0,0-0,0-0,"1st serve wide, ace. ",x,"a ""quoted"", note"
m1,2,Ann Ash,0-0,0-0,0-0,"serve, winner.",x,
m1,7,Ann Ash,0-0,0-0,0-0,old,"x
on two lines",
'''


def test_exported_corrections_read_back_unchanged(spark, work_dir):
    text = ' a "quoted", text\nof two lines '
    rows = [("m1", text), ("m2", None), ("m3", "")]
    path = tables.export_seed(spark.createDataFrame(rows, "k string, v string"), f"{work_dir}/seed")
    assert sorted(map(tuple, tables.load_seed(spark, path, "k string, v string").collect()))[0] == ("m1", text)
    assert tables.load_seed(spark, path, "k string, v string").count() == 3


def test_every_correction_has_its_state(spark, work_dir):
    for name, text in (("dates", DATES), ("descriptions", DESCRIPTIONS)):
        with open(f"{work_dir}/{name}.csv", "w") as file:
            file.write(text)
    landed = spark.range(1).select(F.lit(1).cast("long").alias("run_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("loaded_at"))
    matches = spark.createDataFrame([("m1", "20240230"), ("m2", "20230230")], "match_url string, match_date string")
    others = [F.lit(None).cast("string").alias(c) for c in tables.MATCH_PAYLOAD[1:]]
    matches.join(landed).select("*", *others).write.parquet(f"{work_dir}/match_batches.parquet")
    points = spark.createDataFrame(
        [("m1", "1", "Ann Ash", "0-0", "0-0", "0-0", "1st serve wide, ace."),
         # Two texts of one number: the smaller one is shown, either may be corrected.
         ("m1", "2", "Ann Ash", "0-0", "0-0", "0-0", "serve, winner."), ("m1", "02", "Ann Ash", "0-0", "0-0", "0-0", "ace.")],
        ", ".join(f"{c} string" for c in [*tables.POINT_KEY, *tables.POINT_PAYLOAD]),
    )
    points.join(landed).write.parquet(f"{work_dir}/point_batches.parquet")
    got = corrections.correction_status(spark, work_dir, f"{work_dir}/dates.csv", f"{work_dir}/descriptions.csv")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("date", "m1", None, None, "20240230", "applied"),
        ("date", "m1", None, None, "20240230", "applied"),
        ("date", "m2", None, None, "20230230", "stale"),  # no leap year
        ("date", "m9", None, None, None, "missing"),
        ("description", "m1", 1, "1st serve wide, ace.", "1st serve wide, ace.", "applied"),
        ("description", "m1", 1, "1st serve wide, ace. ", "1st serve wide, ace.", "stale"),
        ("description", "m1", 2, "serve, winner.", "ace.", "applied"),
        ("description", "m1", 7, "old", None, "missing"),
    ], key=repr)
