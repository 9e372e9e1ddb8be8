"""Match and set models on hand-built result lines, titles and dates."""

from __future__ import annotations

import datetime as dt

from rallyframe.plans import matches as mt
from rallyframe.plans import staging

URL = "https://example.org/charting/20210704-W-Lake_Town-F-Ann_Ash-Bea_Birch.html"
A, B = "Ann Ash", "Bea Birch"
COLS = ("match_url string, match_date string, match_gender string, match_tournament string, match_round string, "
        "match_player_one string, match_player_two string, match_title string, match_result string")


def _model(spark, result, title="t", date="20210704", fixes=()):
    raw = spark.createDataFrame(
        [(URL, date, "W", "Lake_Town", "F", "Ann_Ash", "Bea_Birch", title, result)], COLS
    )
    f = spark.createDataFrame(list(fixes), "match_url string, valid_match_date int")
    m = mt.matches_model(staging.stage_active_matches(raw), staging.stage_date_fixes(f))
    return m, mt.sets_model(m)


def test_result_lines(spark):
    cases = [
        ("Ann Ash d. Bea Birch 7-6(0) 3-6 6-2", A, B, "7-6(0) 3-6 6-2",
         [(1, "7-6", 0, A), (2, "6-3", None, B), (3, "6-2", None, A)]),
        ("Ann Ash d. Bea Birch 6-1 6-2\n", A, B, "6-1 6-2\n", [(1, "6-1", None, A)]),
        ("Bea Birch d. Ann Ash 6-4 2-2 RET", B, A, "6-4 2-2 RET", [(1, "6-4", None, B), (2, None, None, None)]),
        ("Anne Ash d. Bea Birch 6-0 6-0", "Anne Ash", None, None, []),
        ("Ann Ash d. B. Birch 6-0 6-0", A, B, "", []),
        (None, None, None, None, []),
    ]
    for result, winner, loser, score, sets in cases:
        m, s = _model(spark, result)
        row = m.collect()[0]
        assert (row["match_winner"], row["match_loser"], row["match_score"]) == (winner, loser, score), result
        got = sorted(
            (r["set_number_in_match"], r["set_score"], r["set_tiebreaker_score"], r["set_winner"]) for r in s.collect()
        )
        assert got == sets, result


def test_title_rebuilt_when_missing_or_not_found(spark):
    for title in (None, "404 Not Found"):
        m, _ = _model(spark, None, title=title)
        assert m.collect()[0]["match_title"] == "2021 Lake Town F: Ann Ash vs Bea Birch"
    m, _ = _model(spark, None, title="Real title")
    assert m.collect()[0]["match_title"] == "Real title"


def test_impossible_date_uses_fix_or_null(spark):
    m, _ = _model(spark, None, date="20210770", fixes=[(URL, 20210707)])
    row = m.collect()[0]
    assert (row["match_date"], row["match_year"]) == (dt.date(2021, 7, 7), 2021)
    m, _ = _model(spark, None, date="20210770")
    row = m.collect()[0]
    assert row["match_date"] is None
    m, _ = _model(spark, None, title=None, date="20210770")
    assert m.collect()[0]["match_title"] == " Lake Town F: Ann Ash vs Bea Birch"
