"""Similar names against comparing all pairs, and ranks of the day against picking versions one by one."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from rallyframe.plans import players
from tests.conftest import rows_of, table_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names):
    spelled = {n: players.letters(n) for n in names if n is not None and players.letters(n)}
    found = ((*sorted(p, key=str.encode), edits(*(spelled[n] for n in p))) for p in itertools.combinations(spelled, 2))
    return sorted(f for f in found if f[2] <= 2)


def test_similar_names_equal_comparing_all_pairs(spark):
    rnd = random.Random(4)
    # Made-up names, some with accents, spaces and letters added, dropped or changed, some long, some without letters.
    names = ["".join(rnd.choice("abcé -'") for _ in range(rnd.randrange(9))) for _ in range(80)]
    for base in ("Ann Ash", "Zoë d'Arcy-Lund", "Maximiliana Featherstonehaugh Cholmondeley"):
        for _ in range(25):
            text = list(base)
            for _ in range(rnd.randrange(4)):
                at = rnd.randrange(len(text))
                text[at : at + rnd.randrange(2)] = rnd.choice(["", "x", "É"])
            names.append("".join(text))
    rows = [(n,) for n in [*names, *names[:9], None, "", "12", "Łę", "łe"]]
    got = players.similar_names(spark.createDataFrame(rows, "name string"))
    want = all_pairs({r[0] for r in rows})
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 500
    assert players.similar_names(spark.createDataFrame([], "name string")).count() == 0


def test_opponents_are_two_persons(spark):
    got = players.similar_player_names(spark, table_dir("sf0.01")).collect()
    pairs = {tuple(r)[:2] for r in players.mt.matches(spark, table_dir("sf0.01")).select("match_player_one", "match_player_two").collect()}
    assert got and all(r["met"] == ((r["name_a"], r["name_b"]) in pairs or (r["name_b"], r["name_a"]) in pairs) for r in got)


def test_ranks_of_the_day(spark):
    site = "x/"
    url = f"{site}player.cgi?p=AnnAsh"
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    versions = [(url, day(3, 23), 1, "'5'", "UNR"), (url, day(2), 2, "6", "7"), (url, day(2), 3, "8", None), (url, day(9), 4, "1", "1")]
    history = spark.createDataFrame(versions, "player_url string, start_at timestamp_ntz, run_id long, currentrank string, current_dubs string")
    matches = [(f"m{d}", d and dt.date(2025, 1, d), "M", "Ann Ash", "Ann Ash" if d == 4 else "Bea") for d in (None, 1, 2, 3, 4, 20)]
    m = spark.createDataFrame(matches, "match_url string, match_date date, match_gender string, match_player_one string, match_player_two string")
    got = {(r["match_url"], r["player"]): tuple(r)[3:] for r in players.ranks_on_the_day(m, history, site).collect()}
    assert len(got) == 11 and all(v == (None,) * 3 for (_, p), v in got.items() if p == "Bea")
    ann = {u: v for (u, p), v in got.items() if p == "Ann Ash"}
    none, old, new = (None,) * 3, (day(2), 8, None), (day(3, 23), 5, None)
    assert ann == {"mNone": none, "m1": none, "m2": old, "m3": new, "m4": new, "m20": (day(9), 1, 1)}


def test_each_player_of_each_match_has_one_row(spark):
    d = table_dir("sf0.01")
    got = players.match_player_ranks(spark, d)
    sides = players.mt.matches(spark, d).selectExpr("match_url", "explode(array_distinct(array(match_player_one, match_player_two))) AS player")
    assert rows_of(got.select("match_url", "player")) == rows_of(sides.where("player IS NOT NULL"))
    assert got.where("singles_rank IS NOT NULL").count() > 0
