"""Page layouts on pages made up for the test."""

from __future__ import annotations

import datetime as dt

from rallyframe.plans import layouts
from rallyframe.sources import tables

SCHEMA = "page_url string, html string, fetched_at timestamp_ntz"
ROW = "<tr><td>A</td><td>0-0</td><td>0-0</td><td>0-0</td><td>ace.</td></tr>"


def day(n):
    return dt.datetime(2025, 1, n)


def test_layouts(spark):
    log = f"<Script>\nvar pointlog = '<table><tr></tr>{ROW}</table>';</script>"
    moved = log.replace("pointlog", "points")  # the site renamed the variable
    matches = [("a", log, day(1)), ("b", "<table/>" + log + "<td\n>", day(3)), ("c", moved, day(2)), ("d", "1 < 2 <3 </p>", day(4)), ("e", None, day(5)), ("f", "<a<B", day(6))]
    script = "<script language='JavaScript'>\nvar {} = 'x';\n</script>"
    players = [("p", script.format(tables.PLAYER_PROFILE_VARS[-1]), day(1)), ("q", script.format("other"), day(2)), ("q", script.format("other"), day(2))]
    got = layouts.page_layouts_of(spark.createDataFrame(matches, SCHEMA), spark.createDataFrame(players, SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        ("match", [], 2, day(4), day(5), 2),
        ("match", ["a<b", "b"], 1, day(6), day(6), 1),
        ("match", ["script", "table", "td", "tr"], 3, day(1), day(3), 1),
        ("player", ["script"], 3, day(1), day(2), 2),
    ]
