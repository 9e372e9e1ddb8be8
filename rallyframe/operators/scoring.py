"""The rules of a match: which score follows a point, and which courses of a match fit its recorded points best.

A set is won with six games and a lead of two, a game with four points and a lead of two, and at 6-6 a tiebreak with
seven points and a lead of two. ``SetScores`` numbers every score of a set, so that courses of many matches advance
together by array lookups.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

Score = tuple[tuple[int, int], tuple[int, int]]
POINT_NAMES = {"0": 0, "15": 1, "30": 2, "40": 3, "AD": 4}


def play(score: Score, player: int) -> tuple[Score, bool]:
    """The score of games and points after ``player`` (0 or 1) wins a point, and whether that wins the set."""
    games, points = [*score[0]], [*score[1]]
    tiebreak = games == [6, 6]
    points[player] += 1
    if points[player] < (7 if tiebreak else 4) or points[player] - points[1 - player] < 2:
        deuce = points == [4, 4] and not tiebreak
        return (tuple(games), (3, 3) if deuce else tuple(points)), False
    games[player] += 1
    won = tiebreak or games[player] >= 6 and games[player] - games[1 - player] >= 2
    return ((0, 0) if won else tuple(games), (0, 0)), won


class SetScores:
    """Every score of a set, numbered from 0-0, with tiebreaks of up to ``longest`` points.

    ``after[w]`` is the number of the score that follows a point for player ``w``, and ``wins[w]`` whether it wins the set.
    """

    def __init__(self, longest: int):
        start = ((0, 0), (0, 0))
        self.number: dict[Score, int] = {start: 0}
        self.scores, steps = [start], []
        for score in self.scores:
            follow = [play(score, w) for w in (0, 1)]
            for new, _ in follow:
                if new not in self.number and sum(new[1]) <= max(longest, 13):
                    self.number[new] = len(self.scores)
                    self.scores.append(new)
            steps.append([(self.number.get(new, 0), won) for new, won in follow])
        self.after = np.array([[s[w][0] for s in steps] for w in (0, 1)], np.int64)
        self.wins = np.array([[s[w][1] for s in steps] for w in (0, 1)], np.int64)

    def find(self, games: tuple[int, int], points: tuple[str, str]) -> int | None:
        """The number of a written score; None if no set can reach it."""
        return self.number.get((games, read_points(games, points)))


def read_points(games: tuple[int, int], points: tuple[str, str]) -> tuple[int | None, ...]:
    """Written points of a game or, at 6-6, of a tiebreak as numbers of points won."""
    return tuple(whole(p) if games == (6, 6) else POINT_NAMES.get(p) for p in points)


def undecided(games: tuple[int, int], points: tuple[int, int]) -> bool:
    """Whether a set can stand at this score, the next point still to be played."""
    if min(*games, *points) < 0 or not (max(games) < 6 or games in ((6, 6), (6, 5), (5, 6))):
        return False
    if games == (6, 6):
        return max(points) < 7 or abs(points[0] - points[1]) < 2
    return max(points) < 4 or points in ((4, 3), (3, 4))


def whole(text: str) -> int | None:
    """A whole number as scores write it, without leading zeros; None for other text."""
    return int(text) if text.isascii() and text.isdigit() and str(int(text)) == text else None


def both(text: str | None) -> tuple[str, str] | None:
    """The two parts of a score 'a-b'."""
    parts = (text or "").split("-")
    return (parts[0], parts[1]) if len(parts) == 2 else None


# Each course is one number: match, sets of both players, and the score in the set; its cost takes the last bits.
COST_BITS = 14
COST = (1 << COST_BITS) - 1
NEVER = 1 << 30
#: Rows of the courses followed at a time, about; it bounds memory, not results.
MOST_ROWS = 4_000_000


class Courses:
    """All cheapest courses of some matches through their recorded points.

    ``seen[m]`` lists, for each point of match m, the score before it as (sets of both, games of both, points of both),
    all as player 0 sees them; None where it can't be seen. ``rally[m]`` lists who won each point by its rally: 0, 1,
    another number for anybody else, or None.
    """

    def __init__(self, seen: Sequence[Sequence[tuple | None]], rally: Sequence[Sequence[int | None]]):
        self.sizes = np.array([len(s) for s in seen], np.int64)
        self.misfits = np.zeros(len(seen), np.int64)
        self.can_win = np.zeros((2, len(seen), max(self.sizes, default=0)), bool)
        self.seen, self.rally = seen, rally
        open_, budget = np.arange(len(seen)), 2
        while len(open_):
            # A wider budget lets courses stray further, so fewer matches are followed at a time.
            step = max(1, MOST_ROWS // (int(self.sizes[open_].max()) + 1) // (8 * (budget + 1) ** 2))
            parts = [open_[n : n + step] for n in range(0, len(open_), step)]
            open_ = np.concatenate([self.follow(part, budget) for part in parts])
            budget *= 4

    def follow(self, matches: np.ndarray, budget: int) -> np.ndarray:
        """Settle the matches whose cheapest course costs at most ``budget``; returns the others."""
        sizes = self.sizes[matches]
        self.set_scores = SetScores(int(sizes.max()) + budget)
        self.width = len(self.set_scores.scores)
        self.most_sets = int(sizes.max() + budget) // 24 + 2
        self.stride = self.most_sets**2 * self.width
        before, won, extra = self.observed(matches)
        keys = (np.arange(len(matches)) * self.stride) << COST_BITS
        layers, ends = [], []
        for t in range(int(sizes.max()) + 1):
            done = sizes[(keys >> COST_BITS) // self.stride] == t
            ends.append(keys[done])
            keys = self.with_gaps(keys[~done], budget)
            layers.append(keys)
            if t < sizes.max():
                new = [(self.next(keys >> COST_BITS, w) << COST_BITS) + (keys & COST) + self.costs(keys, before[t], won[t], w) for w in (0, 1)]
                new = np.concatenate(new)
                keys = cheapest(new[(new & COST) <= budget])
        last = np.concatenate(ends)
        total = np.full(len(matches), NEVER)
        np.minimum.at(total, (last >> COST_BITS) // self.stride, last & COST)
        settled = total <= budget
        self.misfits[matches[settled]] = (total + extra)[settled]
        self.trace_back(matches, total, settled, layers, ends, before, won)
        return matches[~settled]

    def trace_back(self, matches, total, settled, layers, ends, before, won) -> None:
        """Mark who wins each point in any cheapest course."""
        total = np.where(settled, total, -1)
        ahead, left = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for t in range(len(layers) - 1, -1, -1):
            keys = layers[t]
            match = (keys >> COST_BITS) // self.stride
            keys = keys[(keys & COST) <= total[match]]
            codes, match = keys >> COST_BITS, (keys >> COST_BITS) // self.stride
            follow = [self.next(codes, w) for w in (0, 1)]
            if t < len(layers) - 1:
                ways = [self.costs(keys, before[t], won[t], w) + look_up(ahead, left, follow[w]) for w in (0, 1)]
                for w in (0, 1):
                    self.can_win[w, matches[match[(keys & COST) + ways[w] == total[match]]], t] = True
                now = np.minimum(*ways)
                while True:  # points that were not recorded
                    less = np.minimum(now, 1 + np.minimum(*(look_up(codes, now, f) for f in follow)))
                    if (less == now).all():
                        break
                    now = less
            else:
                now = np.full(len(codes), NEVER)
            end = ends[t] >> COST_BITS
            ahead, left = np.concatenate([codes, end]), np.concatenate([now, np.zeros(len(end), np.int64)])
            order = np.argsort(ahead)
            ahead, left = ahead[order], left[order]

    def observed(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By point and match: the course's number if it agrees with the score (-1: any), the rally's winner (-1: any).

        What no course can agree with costs each one the same, so it is added up apart.
        """
        longest = int(self.sizes[matches].max())
        before, won = np.full((2, longest, len(matches)), -1, np.int64)
        extra = np.zeros(len(matches), np.int64)
        for m, (scores, rally) in enumerate(zip((self.seen[n] for n in matches), (self.rally[n] for n in matches), strict=True)):
            for t, (score, winner) in enumerate(zip(scores, rally, strict=True)):
                if score is not None:
                    sets, games, points = score
                    place = self.set_scores.find(games, points) if max(sets) < self.most_sets and min(sets) >= 0 else None
                    if place is None:
                        extra[m] += 1
                    else:
                        before[t, m] = ((m * self.most_sets + sets[0]) * self.most_sets + sets[1]) * self.width + place
                if winner in (0, 1):
                    won[t, m] = winner
                elif winner is not None:
                    extra[m] += 1
        return before, won, extra

    def next(self, codes: np.ndarray, w: int) -> np.ndarray:
        """The courses after a point for player ``w``."""
        rest, place = np.divmod(codes, self.width)
        return (rest + self.set_scores.wins[w][place] * (1 if w else self.most_sets)) * self.width + self.set_scores.after[w][place]

    def costs(self, keys: np.ndarray, before: np.ndarray, won: np.ndarray, w: int) -> np.ndarray:
        """What a recorded point costs each course if player ``w`` wins it."""
        codes = keys >> COST_BITS
        match = codes // self.stride
        return ((before[match] >= 0) & (before[match] != codes)).astype(np.int64) + (won[match] == 1 - w)

    def with_gaps(self, keys: np.ndarray, budget: int) -> np.ndarray:
        """Also the courses that go on by points that were not recorded."""
        for cost in range(budget):
            now = keys[(keys & COST) == cost] >> COST_BITS
            if len(now):
                new = np.concatenate([self.next(now, w) for w in (0, 1)])
                keys = cheapest(np.concatenate([keys, (new << COST_BITS) + cost + 1]))
        return keys


def cheapest(keys: np.ndarray) -> np.ndarray:
    """Each course once, at its lowest cost, in order."""
    keys = np.sort(keys)
    codes = keys >> COST_BITS
    return keys[np.diff(codes, prepend=-1) != 0]


def look_up(codes: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked code in a sorted list; ``NEVER`` if it isn't there."""
    if not len(codes):
        return np.full(len(asked), NEVER)
    at = np.minimum(np.searchsorted(codes, asked), len(codes) - 1)
    return np.where(codes[at] == asked, values[at], NEVER)


class Chances:
    """Player 0's chances to win a match in which each server wins a point with chance ``serve``, and ``needed`` sets win.

    ``server`` is the player who serves the next point, or the next game.
    """

    def __init__(self, serve: float, needed: int):
        self.needed, self.wins_point = needed, (serve, 1 - serve)
        self.before_game = lru_cache(None)(self._before_game)
        self.before_point = lru_cache(None)(self._before_point)

    def _before_game(self, sets: tuple[int, int], games: tuple[int, int], server: int) -> float:
        return float(sets[0] == self.needed) if self.needed in sets else self.before_point(sets, (games, (0, 0)), server)

    def _before_point(self, sets: tuple[int, int], score: Score, server: int) -> float:
        games, points = score
        if points[0] == points[1] >= (6 if games == (6, 6) else 3):
            # Level near the end, the first to win two points in a row wins the game; in a tiebreak each serves one.
            one, two = self.wins_point[server], self.wins_point[1 - server if games == (6, 6) else server]
            win, lose = one * two, (1 - one) * (1 - two)
            ahead = [self.after(sets, (games, tuple(n + (w == k) for k, n in enumerate(points))), server, w, points) for w in (0, 1)]
            return (win * ahead[0] + lose * ahead[1]) / (win + lose)
        p = self.wins_point[server]
        return p * self.after(sets, score, server, 0) + (1 - p) * self.after(sets, score, server, 1)

    def after(self, sets: tuple[int, int], score: Score, server: int, winner: int, served: tuple[int, int] | None = None) -> float:
        """The chance once ``winner`` has won the point; ``server`` serves it, or the one at the points ``served``."""
        new, set_won = play(score, winner)
        played = sum(served or score[1])
        # In a tiebreak the first server serves one point, then both serve two each; the first receiver serves next.
        first = server if score[0] != (6, 6) or (played + 1) // 2 % 2 == 0 else 1 - server
        if new[0] == score[0]:
            return self.before_point(sets, new, first if score[0] != (6, 6) or played // 2 % 2 else 1 - first)
        return self.before_game(tuple(n + (set_won and w == winner) for w, n in enumerate(sets)), new[0], 1 - first)


def match_chance(
    models: dict[tuple[float, int], Chances], serve: float, needed: int, server: int | None,
    sets: Sequence[int | None], games: Sequence[int | None], points: Sequence[str | None],
) -> tuple[float, float] | None:
    """Player 0's chance before a point, and how much winning it adds to losing it.

    The scores are the server's and the receiver's; None if the server is neither player or no undecided match can
    have them. ``models`` keeps what was worked out for further points.
    """
    if server not in (0, 1) or None in (*sets, *games) or not all(0 <= n < needed for n in sets):
        return None
    order = -1 if server else 1
    games = tuple(games[::order])
    won = read_points(games, tuple(p or "" for p in points[::order]))
    if None in won or not undecided(games, won):
        return None
    model, sets, score = models.setdefault((serve, needed), Chances(serve, needed)), tuple(sets[::order]), (games, won)
    after = [model.after(sets, score, server, w) for w in (0, 1)]
    return model.before_point(sets, score, server), after[0] - after[1]


# These functions run in Python tasks; ship them by value so the tasks need nothing but PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
