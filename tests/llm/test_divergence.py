"""Source distances against plain sums. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tierwise.llm import divergence
from tierwise.llm.divergence import audit_sources
from tierwise.llm.perfect_hash import PerfectHash
from tierwise.llm.words import cut_words, strings

SCHEMA = "text string, lang string, source string, part string, total long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, top):
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        found[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= 3]
        sources = [s for a, s in counts if a == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for a in sources:
            pairs = sorted((-sum((own[a][t] - own[b][t]) ** 2 // own[b][t] for t in kept), b) for b in sources if b != a)
            terms = sorted((-((own[a][t] - usual[t]) ** 2 // usual[t]), t) for t in kept
                           if counts[lang, a][t] and own[a][t] > usual[t])
            out |= {(lang, a, "pair", b, -v, k + 1) for k, (v, b) in enumerate(pairs)}
            out |= {(lang, a, "term", t, -v, k + 1) for k, (v, t) in enumerate(terms[:top])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("ab", "É", "é", "ß", "日本", "zz")]
    rows = [(" ".join(rng.choice(words[k % 5 * 3:]) for _ in range(40)) + ", 'And-and' x1y", lang, f"s{k % 4}")
            for k in range(40) for lang in ("en", "de")]
    return rows + [(None, "en", "s1"), ("", "en", "silent"), ("aab aab", None, None), ("once", "fr", "s1"), (None, "fr", "s2"),
                   rows[0], rows[0], ("Word " * 60_000, "en", "s1")]


@pytest.mark.parametrize("small", [False, True])
def test_figures_equal_plain_sums(spark, rows, small, monkeypatch):
    if small:  # several shards, and a pass over the texts for each
        monkeypatch.setattr(divergence, "SHARD_TERMS", 7)
        monkeypatch.setattr(divergence, "BROADCAST_BYTES", 1)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = audit_sources(docs, top=9).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _expected(rows, 9)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 64, 65, 3000])
def test_perfect_hash_fills_all_slots_and_refuses_strangers(n):
    words = cut_words(pa.array([" ".join(f"k{i}" for i in range(n)) + " other strangers"]))
    prints, names = words.hashes(), strings(words, np.arange(n + 2))
    slots = PerfectHash(names[:n], prints[:n]).slots(names, prints)
    assert sorted(slots[:n]) == list(range(n))
    assert list(slots[n:]) == [-1, -1]
