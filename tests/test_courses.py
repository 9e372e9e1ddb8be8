"""Winners and chances that follow from the rules of play, against trying every course and every next point."""

from __future__ import annotations

import random

import pytest

from rallyframe.operators import scoring
from rallyframe.plans import courses
from tests.conftest import table_dir

NAMES = {n: text for text, n in scoring.POINT_NAMES.items()}
START = ((0, 0), (0, 0))


def written(sets, score):
    """A score as a match's record would show it to player 0."""
    return sets, score[0], tuple(str(n) if score[0] == (6, 6) else NAMES[n] for n in score[1])


def after(sets, score, winner):
    new, won = scoring.play(score, winner)
    return tuple(n + (won and w == winner) for w, n in enumerate(sets)), new


def cheapest_by_trying_all(seen, rally):
    found, limit = [], -1

    def go(t, sets, score, cost, winners):
        if cost <= limit and t == len(seen):
            found.append((cost, winners))
        elif cost <= limit:
            for w in (0, 1):
                misfit = seen[t] not in (None, written(sets, score))
                go(t + 1, *after(sets, score, w), cost + misfit + (rally[t] not in (None, w)), (*winners, w))
                go(t, *after(sets, score, w), cost + 1, winners)

    while not found:
        limit += 1
        go(0, (0, 0), START, 0, ())
    return limit, [{w[t] for _, w in found} for t in range(len(seen))]


def made_up_match(rnd, points):
    """A played match of which points are missing, scores mistyped or unseen, and rallies misread."""
    sets, score, seen, rally = (0, 0), START, [], []
    if rnd.random() < 0.3:
        score = ((6, 6), (0, 0))  # far from the start, so that courses must begin with a wrong score
    while len(seen) < points:
        w = rnd.randrange(2)
        if rnd.random() < 0.9:
            wrong = (sets, score[0], (rnd.choice([*NAMES.values(), "7"]), "15"))
            seen.append(rnd.choices([written(sets, score), None, wrong], [8, 1, 1])[0])
            rally.append(rnd.choices([w, None, 1 - w, 2], [7, 1, 1, 1])[0])
        sets, score = after(sets, score, w)
    return seen, rally


def test_cheapest_courses_equal_trying_all():
    rnd = random.Random(2)
    matches = [made_up_match(rnd, rnd.randrange(1, 8)) for _ in range(120)]
    found = scoring.Courses(*zip(*matches, strict=True))
    for n, (seen, rally) in enumerate(matches):
        winners = [{w for w in (0, 1) if found.can_win[w, n, t]} for t in range(len(seen))]
        assert (found.misfits[n], winners) == cheapest_by_trying_all(seen, rally)
    assert scoring.Courses([], []).misfits.size == 0


@pytest.mark.parametrize("needed", [2, 3])
def test_chances_satisfy_the_rules_at_every_score(needed):
    serve, longest = 0.62, 40
    model, scores = scoring.Chances(serve, needed), scoring.SetScores(longest).scores
    # Play on from each score: the chance is the mean of those after the next two or more points.
    for sets in [(0, 0), (needed - 1, 0), (needed - 1, needed - 1)]:
        for score in scores:
            if sum(score[1]) > longest - 2:
                continue
            for server in (0, 1):
                p = serve if server == 0 else 1 - serve
                want = p * model.after(sets, score, server, 0) + (1 - p) * model.after(sets, score, server, 1)
                assert model.before_point(sets, score, server) == pytest.approx(want, abs=1e-12)
    assert model.before_point((0, 0), START, 0) + model.before_point((0, 0), START, 1) == pytest.approx(1)


def test_chances_equal_played_matches():
    rnd, serve, needed, won, runs = random.Random(1), 0.6, 2, 0, 20_000
    start = ((5, 6), (1, 2))
    for _ in range(runs):
        sets, score, server, tiebreak = (1, 1), start, 0, []
        while needed not in sets:
            winner = server if rnd.random() < serve else 1 - server
            games = score[0]
            sets, score = after(sets, score, winner)
            if games == (6, 6) == score[0]:
                tiebreak.append(server)
                first = tiebreak[0]
                server = first if len(tiebreak) % 4 in (0, 3) else 1 - first
            elif games != score[0]:
                server = 1 - (tiebreak[0] if games == (6, 6) and tiebreak else server)
                tiebreak = []
        won += sets[0] == needed
    assert scoring.match_chance({}, serve, needed, 0, [1, 1], [5, 6], ["15", "30"])[0] == pytest.approx(won / runs, abs=0.015)


@pytest.mark.parametrize(
    "state",
    [(2, [0, 0], [0, 0], ["0", "0"]), (0, [2, 0], [0, 0], ["0", "0"]), (0, [0, 0], [6, 4], ["0", "0"]), (0, [0, None], [0, 0], ["0", "0"]),
     (0, [0, 0], [0, 0], ["AD", "30"]), (1, [0, 0], [6, 6], ["7", "5"]), (1, [0, 0], [6, 6], ["15", "0"]), (None, [0, 0], [0, 0], ["0", None])],
)
def test_impossible_scores_have_no_chance(state):
    assert scoring.match_chance({}, 0.6, 2, *state) is None


def test_points_are_worked_out_once_for_both_chances(spark, capsys):
    courses.match_win_chances(spark, table_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Window" not in plan
