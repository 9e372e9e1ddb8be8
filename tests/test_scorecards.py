"""Box scores, hold chances and player profiles against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from rallyframe.plans import reports


def test_player_profiles(spark):
    day = dt.date
    matches = spark.createDataFrame(
        [("m1", day(2021, 2, 28), "W", "Ann Ash", "Bea Birch"), ("m2", day(2021, 3, 1), "W", "Ann Ash", "Ann Ash"),
         ("m3", None, "M", "Ann Ash", "Cy Cole"), ("m4", day(1999, 1, 1), "W", "Ann Ash", "Bea Birch")],
        "match_url string, match_date date, match_gender string, match_player_one string, match_player_two string",
    )
    players = spark.createDataFrame(
        [("http://p/wplayer.cgi?p=AnnAsh", "L", "2", "SUI", 180, day(2000, 2, 29))],
        "player_url string, handedness string, backhand_type string, country_abbreviation string, "
        "height_in_centimeters int, date_of_birth date",
    )
    rows = reports.player_profiles(matches, players, "http://p/").collect()
    got = {(r["match_url"], r["player"]): (r["player_url"][9:], r["handedness"], r["age_years"]) for r in rows}
    assert len(rows) == 7
    assert got == {
        ("m1", "Ann Ash"): ("wplayer.cgi?p=AnnAsh", "L", 20), ("m1", "Bea Birch"): ("wplayer.cgi?p=BeaBirch", None, None),
        ("m2", "Ann Ash"): ("wplayer.cgi?p=AnnAsh", "L", 21),
        ("m3", "Ann Ash"): ("player.cgi?p=AnnAsh", None, None), ("m3", "Cy Cole"): ("player.cgi?p=CyCole", None, None),
        ("m4", "Ann Ash"): ("wplayer.cgi?p=AnnAsh", "L", None), ("m4", "Bea Birch"): ("wplayer.cgi?p=BeaBirch", None, None),
    }
