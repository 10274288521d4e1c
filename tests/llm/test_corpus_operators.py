"""The corpus operators against plain Python on small rows, odd ones included.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, mix
from tierwise.llm import similar
from tierwise.llm.byte_gru import ByteGru
from tierwise.llm.language_id import identify_language
from tierwise.llm.letter_model import SYMBOLS, gram_counts, kneser_ney
from tierwise.llm.mixing import mix_sources
from tierwise.llm.neighbours import nearest
from tierwise.llm.packing import pack, pack_documents
from tierwise.llm.personal_data import find_personal_data, masked
from tierwise.llm.quality_rules import apply_quality_rules
from tierwise.llm.repeats import remove_repeats
from tierwise.llm.similar import similar_groups
from tierwise.llm.toxicity import restore, score_toxicity
from tierwise.llm.words import cut_words

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, number int"


def _rows(texts):
    return [(i, t, "en", f"s{i % 3}", "x", "y", 7) for i, t in enumerate(texts)]


def _text(rng, n, names=400):
    return " ".join(f"w{rng.randrange(names)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    shared = _text(rng, 60)
    base = [_text(rng, rng.randrange(55, 160)) for _ in range(12)]
    out = base + [base[0], base[0], base[1] + " more", shared + " " + base[2], base[3] + "\n" + shared]
    return out + [None, "", " \n\t", "one", "a a a a", "x " * 300, "é ß " * 80, "w1 " + "z" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    odd = [(None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(_rows(texts) + odd, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_are_cut_like_the_pattern(texts):
    words = cut_words(pa.array(texts, pa.string()))
    assert words.counts().tolist() == [len(_split(t)) for t in texts]
    names = words.hashes()
    flat = [w for t in texts for w in _split(t)]
    assert len(set(zip(names.tolist(), flat))) == len(set(flat)) == len(set(names.tolist()))


def test_repeats_match_brute_force(docs, texts, none):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = _split(text)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = remove_repeats(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in got if r[0] is not None} == expected
    assert sorted(r["n_removed"] for r in got if r[0] is None) == [0, 0]
    assert sum(e[1] > 0 for e in expected.values()) >= 4
    assert remove_repeats(none).count() == 0


def test_similar_groups_match_brute_force(spark, none):
    rng = random.Random(5)
    texts = []
    for _ in range(8):
        words = _text(rng, rng.choice([6, 12, 40, 200])).split()
        texts.append(" ".join(words))
        for _ in range(6):
            for k in rng.sample(range(len(words)), max(1, len(words) // 80)):
                words[k] = f"W{rng.randrange(400)}"
            texts.append(" ".join(words))
    texts += [None, "", "a b", "A  b", "a b", "c"]

    def grams(text):
        words = [w.lower() for w in _split(text)]
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(_rows(texts), SCHEMA)
    for chunk in (2000, 3):  # the small one cuts every block into tiles
        got = {r[0]: tuple(r)[1:] for r in similar_groups(docs, chunk=chunk).collect()}
        assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 8
    assert similar_groups(none).count() == 0


def test_a_large_group_is_compared_in_small_tables(spark, monkeypatch):
    rng = random.Random(6)
    words = _text(rng, 200).split()
    texts = [" ".join([*words[:k % 200], f"new{k}", *words[k % 200 + 1:]]) for k in range(400)]
    compare = similar._tile_links

    def small_only(percent):
        links = compare(percent)

        def checked(table: pa.Table) -> pa.Table:
            assert table.num_rows < 100, table.num_rows
            return links(table)
        return checked

    monkeypatch.setattr(similar, "_tile_links", small_only)
    groups = similar_groups(spark.createDataFrame(_rows(texts), SCHEMA), chunk=20)
    assert {r["component_id"] for r in groups.collect()} == {0}


def test_edited_copies_leave_the_corpus(spark):
    rng = random.Random(8)
    first, other = _text(rng, 200, 5000), _text(rng, 200, 5000)
    texts = [first, first + " " + _text(rng, 30, 5000), other, other + " " + _text(rng, 80, 5000)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r["doc_id"] for r in drop_near_copies(spark, docs, "").collect()) == [0, 2, 3]


def test_mix_reaches_targets(docs, none):
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    by_source = {(r["source_size"], r["target"]) for r in rows}
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * total, abs=4)
    assert all(target <= 2 * size + 1e-6 for size, target in by_source)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(none).count() == 0


def test_long_documents_have_better_odds_in_the_mix(spark):
    rows = [(i, "w " * (10 if i % 2 else 1000), s) for i in range(400) for s in ("a", "b")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3), share=1.2)
    copies = {}
    for r in mixed.collect():
        assert r["taken"] <= 2 * r["size"]
        copies.setdefault((r["target"], r["size"]), []).append(r["taken"] / r["size"])
    assert sorted({t for t, _ in copies}) == pytest.approx([0.6 * 202_000, 1.8 * 202_000])
    for target in {t for t, _ in copies}:
        long, short = (np.mean(copies[target, n]) for n in (1000, 10))
        # The odds are in proportion to ln 1001 and ln 11.
        assert long > short * 1.5
        assert sum(np.array(copies[target, 1000]) * 1000) + sum(np.array(copies[target, 10]) * 10) == pytest.approx(target, abs=1)


def test_pipeline_stages_judge_each_row_by_itself(spark):
    rng = random.Random(4)
    a, b, c, d = (_text(rng, 80, 5000) for _ in range(4))
    docs = spark.createDataFrame(
        [(1, a), (1, b), (2, a), (None, c), (None, d), (None, a), (5, c), (6, ""), (6, ""), (None, None)],
        "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "1L n_chars")
    left = sorted(((str(r["doc_id"]), r["text"]) for r in drop_near_copies(spark, docs, "").collect()), key=str)
    assert left == sorted([("1", a), ("1", b), ("None", d), ("5", c), ("6", ""), ("6", ""), ("None", None)], key=str)
    rows = [(None, _text(rng, 100, 5000)) for _ in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "1L n_chars")
    assert mix(spark, docs, "").count() == 135
    assert mix(spark, docs.limit(0), "").count() == drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_quality_counts(docs, none, texts):
    got = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    assert got[texts.index("a a a a")]["n_repeat_words"] == 4
    assert "repeat_ratio" in got[texts.index("x " * 300)]["failed"]
    assert got[0]["n_words"] == len(_split(texts[0])) and not got[texts.index(None)]["kept"]
    assert apply_quality_rules(none).count() == 0


def test_packing_keeps_every_token_once():
    rng = random.Random(1)
    sizes = [rng.choice([1, 5, 700, 4096, 9000]) for _ in range(200)]
    seen = [np.zeros(n, int) for n in sizes]
    for pieces in pack(sizes, 4096):
        length = sum(p[2] for p in pieces)
        assert length == 4096 or length & (length - 1) == 0
        for d, start, size in pieces:
            seen[d][start:start + size] += 1
    assert all((s == 1).all() for s in seen)


def test_packed_ids_are_the_tokenizers(docs, none, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = {}
    for r in pack_documents(docs, length=64).where("doc_id is not null").collect():
        parts.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(v for _, v in sorted(parts[i].items())), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert pack_documents(none).count() == 0


def test_neighbours_reach_recall_and_leave_out_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0, shard_rows=1000).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert len(found) == 60
    hits = 0
    for q, near in found.items():
        near.sort()
        assert [r[0] for r in near] == list(range(1, 21)) and q not in {r[1] for r in near}
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r[1] for r in near} & set(np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]))
    assert hits / (20 * len(found)) >= 0.9
    assert nearest(table.limit(0), F.col("vec_id") >= 0).count() == 0


def test_network_gradients_match_differences():
    net = ByteGru(3, hidden=4)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rng = np.random.default_rng(0)
    x, label = rng.integers(97, 110, (7, 5)), rng.integers(0, 3, 7)
    _, grads = net.gradients(x, label)
    for name, slope in grads.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight, old = net.weights[name], net.weights[name][at]
        losses = []
        for step in (1e-3, -1e-3):
            weight[at] = old + step
            losses.append(net.gradients(x, label)[0])
        weight[at] = old
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)


def test_languages_of_held_out_texts(spark, none):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "eit"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k, "", "", "", 0)
            for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, None, "", "", "", 0), (901, "12 34", "aa", "", "", "", 0)], SCHEMA)
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, docs.where("doc_id < 60")).collect()}
    assert all(got[i] == k for i, _, k, *_ in rows) and got[900] == got[901] == "und"
    assert identify_language(none, docs).count() == identify_language(none, none).count() == 0


def test_rare_languages_are_learned(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "eit"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k, "", "", "", 0)
            for i, k in enumerate(["bb"] * 4 + ["aa"] * 800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, docs.where("doc_id > 1"), 20).collect()}
    assert all(got[i] == k for i, _, k, *_ in rows)


def test_doubled_and_spaced_insults_are_found(spark):
    rng = random.Random(7)
    usual = ["river", "stone", "garden", "window", "little", "table", "idea", "radio", "order", "moon", "summer"]
    # These texts and their disguised insults are made up for the test.
    rows = [(i, " ".join(rng.choices(usual, k=30) + ([["moron", "blödian"][i % 8 // 4]] if i % 4 == 0 else [])))
            for i in range(400)]
    hidden = ["mooron", "morron", "a m o r o n", "m o r o n.", "(m o r o n) I", "b l ö d i a n", "blöddian"]
    clean = ["moon", "summer", "a b c", "I. a. o."]
    docs = spark.createDataFrame(
        rows + [(900 + i, f"garden {x} table") for i, x in enumerate(hidden + clean)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert [x for i, x in enumerate(hidden + clean) if got[900 + i] > 0.7] == hidden


def test_disguised_insults_are_found(spark, none):
    rng = random.Random(6)
    usual = ["river", "stone", "garden", "window", "little", "table", "idea", "radio", "order", "united"]
    rows = [(i, " ".join(rng.choices(usual, k=30) + (["idiot"] if i % 4 == 0 else [])), "en", "", "", "", 0)
            for i in range(200)]
    odd = [(900, "garden 1d10t table", "", "", "", "", 0), (901, "table i d i o t river", "", "", "", "", 0),
           (902, None, "", "", "", "", 0), (903, "garden table", "", "", "", "", 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert got[900] > 0.7 and got[901] > 0.7 and got[902] < 0.5 and got[903] < 0.5
    assert all((got[i] > 0.7) == (i % 4 == 0) for i in range(200))
    assert score_toxicity(none, labels).count() == 0
    cost = kneser_ney(gram_counts(docs, 3), 3)
    assert (restore("idiiiiot!!", cost), restore("table", cost)) == ("idiot", "table")


def test_letter_model_is_a_distribution(docs):
    cost = kneser_ney(gram_counts(docs, 3), 3)
    assert (2.0 ** -cost.reshape(-1, SYMBOLS)).sum(1) == pytest.approx(1, abs=1e-4)


def _brute_force_model(texts):
    """Chance of a word after another (or None), and all words that the model knows."""
    pairs = Counter(p for t in texts if (w := _split(t)) for p in zip(w, [*w[1:], "</end>"]))
    after = Counter(second for _, second in pairs)

    def discount(counts):
        n = [0] + [max(1, sum(c == k for c in counts.values())) for k in range(1, 5)]
        y = n[1] / (n[1] + 2 * n[2])
        d = [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k) for k in (1, 2, 3)]
        return lambda c: d[min(c, 3)]

    off, off_after = discount(pairs), discount(after)
    unknown = sum(map(off_after, after.values())) / len(pairs) / (len(after) + 1)

    def chance(first, second):
        alone = (after[second] - off_after(after[second])) / len(pairs) + unknown
        seen = {p: n for p, n in pairs.items() if p[0] == first}
        if not seen:
            return alone
        n, total = seen.get((first, second), 0), sum(seen.values())
        return (n - off(n)) / total + sum(map(off, seen.values())) / total * alone
    return chance, set(after)


def test_personal_data_is_found_and_masked(spark, none):
    text = "é mail jo.doe@mail.example.org or +1 (017) 555-7713, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111"
    docs = spark.createDataFrame(_rows([text, None, "", "call 12"]), SCHEMA)
    rows = find_personal_data(docs, keep=["kept", "number"]).withColumn(
        "masked", masked(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["spans"]]
    assert found == [("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (017) 555-7713")]
    assert rows[0]["masked"] == "é mail <EMAIL> or <PHONE>, ip 10.0.0.256 or <IP>; card <CARD>"
    assert [r["spans"] for r in rows[1:]] == [[], [], []] and rows[0]["kept"] == "y"
    assert find_personal_data(none).count() == 0
