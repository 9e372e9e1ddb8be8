"""Collocations against counting every phrase by itself."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rallyframe.llm import phrases


def plainly(rows, best, least, share):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[a : a + k]) for k in range(1, 5) for a in range(len(w) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for q in {p[s : s + k] for k in range(2, len(p)) for s in range(len(p) - k + 1)}:
                inside[q] = max(inside[q], a)
        scored = []
        for p, a in often.items():
            if 100 * inside[p] < share * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(6)
    # Made-up texts: common and rare words, set phrases, marks that end pieces, odd white space, NULLs, copies.
    words = ["the", "The", "of", "new", "york", "new york city", "a.b", "x,", "\t", " ", "\x1c", "é", "É", "end!\n", "\r\n", ";", "o'k", "\x0b"]
    rows = [(" ".join(rnd.choices(words, k=rnd.randrange(90))), rnd.choice(["en", "de", None])) for _ in range(250)]
    return [*rows, *rows[:20], (None, "en"), ("", None), ("of the new york city " * 3000, "de"), (None, "xx")]


@pytest.mark.parametrize(("chars", "best"), [(None, 2000), (900, 2000), (900, 7)])
def test_collocations_equal_counting_every_phrase(spark, rows, monkeypatch, chars, best):
    if chars:  # many blocks and ranges
        monkeypatch.setattr(phrases, "BLOCK_CHARS", chars)
        monkeypatch.setattr(phrases, "RANGE_CHARS", 20 * chars)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int")
    got = phrases.find_collocations(docs, best=best, least=5)
    assert sorted(map(tuple, got.collect())) == plainly(rows, best, 5, 80) != []


def test_no_texts(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.find_collocations(spark.createDataFrame([(None, None), (".", "en")], "text string, lang string")).count() == 0
