"""Spelling variants: words one letter apart, each led to its commonest form.

Words that differ by one edit are found without comparing all of them. One edit
can break only one of two bigrams that don't overlap, so the other one still stands
in the near word, shifted by one place at most. Each word therefore chooses two such
*pivots*, the rarest possible, and looks them up among the rarest bigrams (the
*prefix*) of other words. Of two near words, the one whose prefix ends with the rarer
bigram is sure to find the other. An edit lies on one side of any place between the two
pivots, so all letters on the other side are unchanged: a lookup names the first pivot with
the letters before it and some behind it, or the second with those behind it and some
before. Finds whose letters differ too much are dropped, and the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import stored
from tierwise.llm.words import joined

#: Runs of letters: A to Z and the letters of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as common as the word it is given for.
RATIO = 2
#: Grams that one edit leaves at least one pivot of: 2 letters x 1 edit + 1.
PREFIX = 3
FAR = np.int64(1 << 40)
#: Letters between the pivots that a lookup may take in.
REACH = 3


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, A to Z in lower case."""
    lower = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def choose_pivots(weights: np.ndarray) -> np.ndarray:
    """Places of the two bigrams of each row that don't overlap and weigh least together.

    Scans the places once: the best pair that ends at a place is the bigram there and
    the best single one that ends two places earlier.
    """
    rows = np.arange(len(weights))
    single = np.zeros(len(weights), np.int64)
    best = weights[:, 0] + weights[:, 2]
    pair = np.tile(np.array([[0, 2]]), (len(weights), 1))
    for place in range(2, weights.shape[1]):
        better = weights[:, place - 2] < weights[rows, single]
        single[better] = place - 2
        total = weights[rows, single] + weights[:, place]
        better = total < best
        best[better] = total[better]
        pair[better, 0], pair[better, 1] = single[better], place
    return pair


def _ends(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bigram, a fingerprint of the word up to its end and one of the word from its start."""
    rows, length = letters.shape
    ahead, behind = np.empty((rows, length - 1), np.uint64), np.empty((rows, length - 1), np.uint64)
    before, after = letters[:, 0].astype(np.uint64), letters[:, -1].astype(np.uint64)
    for k in range(length - 1):
        ahead[:, k] = before = joined(before, letters[:, k + 1], 41)
        behind[:, -1 - k] = after = joined(after, letters[:, -2 - k], 42)
    return ahead, behind


def _index(codes: np.ndarray, ranks: np.ndarray, weights: np.ndarray):
    """Keys under which each word is looked up and found; ``codes`` lists all bigrams in order."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                letters = np.array([words[i] for i in rows], f"<U{length}").view(np.uint32)
                letters = letters.reshape(len(rows), length).astype(np.int64)
                at = np.searchsorted(codes, (letters[:, :-1] << 21) | letters[:, 1:])
                rank = ranks[at]
                last = np.partition(rank, PREFIX - 1, axis=1)[:, PREFIX - 1]
                listed = rank <= last[:, None]
                pivots = choose_pivots(np.where(listed, weights[at], FAR))
                ahead, behind = _ends(letters)
                within = [listed.copy(), listed.copy()]
                for k in range(1, min(REACH, length - 2) + 1):
                    within[0][:, k:] |= listed[:, :-k]
                    within[1][:, :-k] |= listed[:, k:]
                found = np.concatenate([joined(e, length, 43) for e in (ahead, behind)], axis=1).view(np.int64)
                found = [pa.array(f[m]) for f, m in zip(found, np.concatenate(within, axis=1))]
                middle = np.clip(length // 2, pivots[:, 0] + 2, pivots[:, 1])
                upto = np.minimum(middle, pivots[:, 0] + 2 + REACH) - 2
                start = np.maximum(middle, pivots[:, 1] - REACH)
                # The other word is as long, or longer or shorter by one letter.
                rest = np.arange(len(rows))
                sought = np.stack([joined(e, length + grow, 43) for e in (ahead[rest, upto], behind[rest, start])
                                   for grow in (-1, 0, 1)], axis=1).view(np.int64)
                odd = np.bitwise_xor.reduce(np.uint64(1) << (letters % 64).astype(np.uint64), axis=1)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("word"), taken.column("n"), pa.array(last), pa.array(odd.view(np.int64)),
                     pa.array(list(sought), pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                    ["word", "n", "last", "odd", "sought", "found"])
    return index


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words (word, n)`` one edit apart, in both directions.

    An edit inserts, deletes or replaces one code point. Words need four code points or more.
    """
    # At most the square of the alphabet: 8,100 bigrams of lower-case letters.
    grams = (words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))).alias("gram"))
        .groupBy("gram").agg(F.count("*").alias("weight")).orderBy("weight", "gram").toPandas())
    codes = np.array([(ord(g[0]) << 21) | ord(g[1]) for g in grams["gram"]], np.int64)
    order = np.argsort(codes)
    index = _index(codes[order], order.astype(np.int64), grams["weight"].to_numpy(np.int64)[order])
    indexed = stored(words.select("word", "n").mapInArrow(
        index, "word string, n long, last long, odd long, sought array<long>, found array<long>"), "pivots")
    seekers = indexed.select("word", "n", "last", "odd", F.explode(F.array_distinct("sought")).alias("key"))
    listed = indexed.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                            F.col("last").alias("near_last"), F.col("odd").alias("near_odd"),
                            F.explode("found").alias("key"))
    # Letters that occur an odd number of times: one edit changes two of them at most.
    alike = F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2
    pairs = (seekers.join(listed, "key").where(alike).where("last <= near_last and word != near")
             .where(F.levenshtein("word", "near", 1) == 1))
    ways = [F.struct(F.col(a).alias("word"), F.col(f"{x}n").alias("n"), F.col(b).alias("near"), F.col(f"{y}n").alias("near_n"))
            for a, x, b, y in (("word", "", "near", "near_"), ("near", "near_", "word", ""))]
    return pairs.select(F.inline(F.array(*ways))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the last form; each pass doubles the steps taken."""
    forms = stored(forms, "forms")
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.drop("moved")


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    ratio: float = RATIO) -> DataFrame:
    """Words of all texts with the form that each is probably a variant of.

    ``docs`` needs ``text``; other columns are not read. Returns ``word, form, root,
    n, n_near, form_n`` for each word of at least ``min_length`` letters (4 or more)
    that occurs ``min_count`` times. ``form`` is the commonest word one edit away,
    ties going to the first in code-point order, if it is ``ratio`` times as common
    (above 1), else null; ``root`` is where following forms ends. Null and empty
    texts have no words; texts of any length are read whole; repeated rows count each
    time. An empty table gives an empty one.
    """
    if min_length < 4 or ratio <= 1:
        raise ValueError("min_length must be 4 or more and ratio above 1")
    words = stored(word_counts(docs, min_length, min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(led, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, -F.col("best.less")).alias("form_n")), "spellings")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
