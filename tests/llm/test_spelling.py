"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tierwise.llm.spelling import choose_pivots, group_spellings

SCHEMA = "text string, word string, n long, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(texts):
    count = Counter(r.translate(LOWER) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abéÉÿ") for _ in range(rng.randrange(3, 9))) for _ in range(120)]
    words += ["letter", "leter", "lettre", "aaaaa", "aaaaaa", "aaaaaaa", "Étude", "étude", "ababab", "bababa"]
    # Repeats grow, so that forms lead on to further forms.
    out = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    out += ["chain " * 3, "chaim " * 6, "chaimx chaimx2 claim-claim " * 7, "claım ŁŁŁŁŁŁ " * 3]
    return out + [None, "", "12 34", "x", "z" * 70_000 + " " + "word " * 3000, out[0], out[0]]


def test_forms_equal_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1, "y") for t in texts], SCHEMA)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs).collect())
    assert got == _expected(texts)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_empty_table_and_wrong_settings(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert group_spellings(empty).collect() == []
    with pytest.raises(ValueError):
        group_spellings(empty, min_length=3)


def test_pivots_are_the_lightest_that_do_not_overlap():
    weights = np.random.default_rng(1).integers(0, 50, (200, 9))
    for row, (a, b) in zip(weights, choose_pivots(weights)):
        assert b - a >= 2
        assert row[a] + row[b] == min(row[i] + row[j] for i, j in combinations(range(9), 2) if j - i >= 2)
