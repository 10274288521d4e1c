"""Near duplicates against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from tierwise.llm.minhash import band_count, least_matches, resembling_groups

SCHEMA = "doc_id long, text string, node string, keys string, row int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3)) if words)


def _expected(rows):
    """Least id that each row reaches, by comparing all pairs."""
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def _edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(30, 200))]
        # Up to nine edits: similarities on both sides of the threshold, and chains of links.
        texts += [_edited(rng, base, rng.randrange(10)) for _ in range(12)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} {_edited(rng, ['x'] * 40, 60)}" for _ in range(25)]
    texts += [None, "", " \t\n", "one", "One", "a b c", "a b c d", "a a a a a a", "Ä ä Ä ä", "long " * 50_000]
    texts += [texts[0], texts[0].upper()]
    rows = list(enumerate(texts))
    return rows + [rows[3], rows[3], (5, "another text under a known id"), (None, texts[14]), (None, "no id here at all"),
                   (None, None)]


@pytest.mark.parametrize("chunk", [2000, 4])
def test_groups_equal_those_of_all_pairs(spark, rows, chunk):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    got = resembling_groups(docs, chunk=chunk).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert resembling_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bands_and_limits_keep_the_chosen_miss():
    assert (1 - 0.8 ** 5) ** band_count(80, 1e-6) <= 1e-6
    draws = np.random.default_rng(0).random((20_000, 175)) < 0.8
    for n, least in least_matches(175, 80, 1e-6):
        assert (draws[:, :n].sum(1) >= least).all()
        assert least > n * 0.3
