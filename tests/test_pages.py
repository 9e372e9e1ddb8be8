"""Page extraction on small hand-written pages (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from rallyframe.plans import ingest
from rallyframe.sources import tables
from tests.conftest import table_dir

BASE = "https://charting.example.net/charting/"
T0 = dt.datetime(2026, 1, 1)


def _pages(spark, rows):
    return spark.createDataFrame([(u, h, T0) for u, h in rows], "page_url string, html string, fetched_at timestamp")


def test_links_of_last_paragraph(spark):
    html = '<p><a href="x.html">x</a></p><p><a href="m.html">m</a><a>n</a></p>'
    links = ingest.match_links(_pages(spark, [(BASE + "index.html", html)])).collect()
    assert [(r["position"], r["match_url"]) for r in links] == [(1, BASE + "m.html")]


def test_title_and_result(spark):
    html = ("<title>Lake &amp; Town Detailed Stats | Point Ledger</title>"
            "<b>Stats</b><b>Ann Ash d. Bea Birch 6-0 6-0</b>")
    row = ingest.page_fields(_pages(spark, [("u", html)])).collect()[0]
    assert (row["match_title"], row["match_result"]) == ("Lake & Town", "Ann Ash d. Bea Birch 6-0 6-0")
    # A result line may hold further elements; its whole text counts.
    row = ingest.page_fields(_pages(spark, [("u", "<b>d. </b><b><a href=x>Ann Ash</a> d. <i>Bea</i> Birch 6-0</b>")])).collect()[0]
    assert (row["match_title"], row["match_result"]) == (None, "Ann Ash d. Bea Birch 6-0")
    row = ingest.page_fields(_pages(spark, [("u", "<p>404 Not Found</p>")])).collect()[0]
    assert (row["match_title"], row["match_result"]) == (None, None)


def _log_page(rows):
    head = "<tr><th>Server</th><th>Sets</th><th>Games</th><th>Pts</th><th>Point Description</th></tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<script>\nvar pointlog = '<table>{head}{body}</table>';\n</script>"


def test_point_log_rows(spark):
    full = ["Ann Ash", "0-0", "0-0", "0-0", "1st serve wide, <b>ace</b>."]
    blank = ["Ann Ash", "0-0", "0-0", "&nbsp;", "x"]
    page = _log_page([full, blank, full])
    rows = ingest.extract_point_rows(_pages(spark, [("u", page)]).select("page_url", "html")).collect()
    assert [(r["point_number"], r["point_description"]) for r in rows] == [
        ("1", "1st serve wide,ace."), ("2", "1st serve wide,ace."),
    ]
    short = _log_page([full, ["Ann Ash", "0-0"]])
    assert ingest.extract_point_rows(_pages(spark, [("u", short)]).select("page_url", "html")).count() == 0
    assert ingest.extract_point_rows(_pages(spark, [("u", "<p>none</p>")]).select("page_url", "html")).count() == 0


def test_player_list_and_urls(spark):
    listing = _pages(spark, [("list.js", "var playerlist=['(W) Ann Ash', '(M) Cy Cole', '(M) D\\'Arcy Lee',];")])
    urls = sorted(r["player_url"] for r in ingest.player_urls(listing).collect())
    assert urls == [
        "https://charting.example.net/cgi-bin/player.cgi?p=CyCole",
        "https://charting.example.net/cgi-bin/player.cgi?p=D'ArcyLee",
        "https://charting.example.net/cgi-bin/wplayer.cgi?p=AnnAsh",
    ]


def test_profile_variables(spark):
    url = "https://charting.example.net/cgi-bin/player.cgi?p=CyCole"
    page = "<script language=\"JavaScript\">\nvar hand = 'R';\nvar ht = 175;\n</script>"
    urls = spark.createDataFrame([(url, "M")], "player_url string, player_gender string")
    row = ingest.profile_records(urls, _pages(spark, [(url, page)])).collect()[0]
    assert (row["hand"], row["ht"]) == ("'R'", "175")
    assert sum(row[v] is None for v in tables.PLAYER_PROFILE_VARS) == 27


def test_match_ingest_keeps_failed_pages(spark):
    d = table_dir("sf0.01")
    records = ingest.match_ingest(spark, d)
    known = {r[0] for r in tables.match_batches(spark, d).select("match_url").distinct().collect()}
    rows = records.collect()
    assert all(r["match_url"] not in known for r in rows)
    assert len({r["match_url"] for r in rows}) == len(rows)


def test_pending_positions_are_contiguous(spark):
    d = table_dir("sf0.01")
    pending = ingest.pending_point_pages(spark, d).orderBy("position").collect()
    assert [r["position"] for r in pending] == list(range(1, len(pending) + 1))
    capped = ingest.pending_point_pages(spark, d, limit=3).orderBy("position").collect()
    assert capped == pending[:3]


def test_positions_across_buckets(spark):
    from rallyframe.operators.sequence import ordered_positions

    rows = [("a", i) for i in range(1, 60)] + [("b", i) for i in range(5, 40, 3)]
    df = spark.createDataFrame(rows, "g string, p int")
    got = ordered_positions(df, "g", "p", "rank", bucket_size=7).orderBy("rank").collect()
    assert [(r["g"], r["p"]) for r in got] == sorted(rows)
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
