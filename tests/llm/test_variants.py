"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rallyframe.llm import variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def plainly(texts, shortest, least, times):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    n = {w: k for w, k in found.items() if len(w) >= shortest and k >= least}
    others = {w: sorted((-n[v], v) for v in n if near(w, v)) for w in n}
    form = {w: o[0][1] if o and -o[0][0] >= times * n[w] else None for w, o in others.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n[w], len(others[w]), form[w] and n[form[w]]) for w in n), key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of words and their misspellings, some of which are misspelt again; NULL, empty and odd ones."""
    rnd = random.Random(9)
    found = []
    for base in ("abcdef", "straße", "ÿabcdeÿ", "aaaaaaaa", "résumé"):
        for _ in range(60):
            word, often = base, rnd.choice([2, 5, 30, 200])
            for _ in range(rnd.randrange(4)):
                at = rnd.randrange(len(word))
                word = word[:at] + rnd.choice(["", "a", "z", "ÿ", "É", word[at] * 2]) + word[at + rnd.randrange(2) :]
                often = max(1, often // 5)
            found += [word] * often
    rnd.shuffle(found)
    return [None, "", "12 ж", "Ab" * 700 + " " + " ".join(["x" * 1100] * 6), *(" 1,-".join(found[n::40]) for n in range(40)), "Abcdef " * 4000]


@pytest.mark.parametrize("most", [None, 2])
def test_variants_equal_comparing_all_words(spark, texts, monkeypatch, most):
    if most:  # filters so small that they let nearly everything through
        monkeypatch.setattr(variants, "MOST_BLOCKS", most)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    for shortest, least, times in ((6, 5, 5), (1, 1, 2)):
        got = sorted(map(tuple, variants.group_variants(docs, shortest, least, times).collect()), key=repr)
        assert got == plainly(texts, shortest, least, times) and any(r[1] and r[1] != r[2] for r in got)


def test_no_words(spark):
    assert variants.group_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError, match="times"):
        variants.group_variants(spark.createDataFrame([], "text string"), times=1)
