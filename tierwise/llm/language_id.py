"""Language of a text by a recurrent network over the bytes of its words.

The network reads each word in both directions and gives every byte the probabilities
of the languages; a text's probabilities are the means over all its bytes. As a byte's
label depends on its word only, each distinct word of a batch is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.byte_gru import ByteGru
from tierwise.llm.words import Words, cut_words, distinct_words, slices
from tierwise.sources.tables import read_table

SAMPLE_DOCS = 1500
SAMPLE_WORDS = 40_000
ROUNDS = 6
LONGEST = 24
UNKNOWN = "und"


def _short(words: Words) -> Words:
    """Words over the longest length cut into parts, so that all their bytes are read."""
    parts = -(-(words.ends - words.starts) // LONGEST)
    if not len(parts) or parts.max() == 1:
        return words
    own = np.repeat(np.arange(len(parts)), parts)
    starts = words.starts[own] + LONGEST * (np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts))
    return Words(words.data, starts, np.minimum(starts + LONGEST, words.ends[own]), words.text_of[own], words.n_texts)


def _by_length(words: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of some words those of each length: their places in ``which`` and their bytes."""
    size = (words.ends - words.starts)[which]
    for n in np.unique(size):
        at = np.flatnonzero(size == n)
        for k in range(0, len(at), 8192):
            part = at[k:k + 8192]
            yield part, words.data[words.starts[which[part]][:, None] + np.arange(n)]


def train(sample: list[tuple[str, str]], most_words: int = SAMPLE_WORDS, rounds: int = ROUNDS) -> tuple[ByteGru, list[str]]:
    """Fit the network on texts with their languages; returns it and the languages."""
    languages = sorted({lang for _, lang in sample})
    number = {lang: k for k, lang in enumerate(languages)}
    words = _short(cut_words(pa.array([t for t, _ in sample], pa.string()), lower=True))
    label = np.array([number[lang] for _, lang in sample], np.int64)[words.text_of]
    # Languages count alike, however many texts they have.
    share = 1 / np.bincount(label, minlength=len(languages))[label]
    rng = np.random.default_rng(1)
    which = rng.choice(len(label), min(most_words, len(label)), replace=False, p=share / share.sum())
    groups = [(x, label[which[at]]) for at, x in _by_length(words, which)]
    return ByteGru(len(languages)).fit(groups, rounds), languages


def _label(net: ByteGru, languages: list[str]):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _short(cut_words(batch.column("text"), lower=True))
            first, number = distinct_words(words)
            odds = np.zeros((len(first), len(languages)), np.float32)
            for at, x in _by_length(words, first):
                odds[at] = net.probabilities(x).sum(1)
            total = np.stack([np.bincount(words.text_of, odds[number, k], words.n_texts)
                              for k in range(len(languages))], axis=1)
            total /= np.maximum(total.sum(1, keepdims=True), 1e-30)
            best = total.argmax(1)
            known = np.asarray(batch.column("has_letter")) & (total.sum(1) > 0)
            names = np.array(languages, object)[best]
            names[~known] = UNKNOWN
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()),
                 pa.array(np.where(known, total.max(1), 0.0), pa.float64())], ["doc_id", "lang_pred", "score"])
    return label


def _share(sizes: list[int], most: int) -> int:
    """How many texts each language may give so that all together give at most ``most``.

    What rare languages leave of their share goes to the others; each gives one at least.
    """
    each = most
    for k, size in enumerate(sorted(sizes)):
        each = max(1, most // (len(sizes) - k))
        if size > each:
            break
        most -= size
    return each


def identify_language(docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The likeliest language of each text: ``doc_id, lang_pred, score``.

    ``docs`` needs ``doc_id, text``; ``labelled`` needs ``text, lang`` and may be large: the
    network is fitted on at most ``sample_docs`` of its rows, chosen by a hash of the text
    and spread evenly over the languages, so that rare ones are learned too. Rows without
    text or language teach nothing. Texts that are null or have no letter get ``und`` and
    score 0; so do all where nothing is labelled. Repeated rows get equal labels; an empty
    table gives an empty one.
    """
    # Only hashes are ranked, so no more than the sample's texts reach the driver.
    rows = (labelled.where("text is not null and lang is not null")
            .select("text", "lang", F.xxhash64("text").alias("mark")))
    marks = rows.select("lang", "mark").distinct()
    each = _share([r["count"] for r in marks.groupBy("lang").count().collect()], sample_docs)
    # Ranked in parts first, so that no task sorts all hashes of a common language.
    for part in (F.pmod("mark", F.lit(1024)), F.lit(0)):
        own = Window.partitionBy("lang", part).orderBy("mark")
        marks = marks.withColumn("place", F.row_number().over(own)).where(F.col("place") <= each).drop("place")
    last = marks.groupBy("lang").agg(F.max("mark").alias("last"))
    sample = (rows.join(F.broadcast(last), "lang").where("mark <= last")
              .groupBy("mark", "lang").agg(F.first("text").alias("text")))
    sample = [(r["text"], r["lang"]) for r in sorted(sample.collect()) if r["text"].split()]
    docs = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    if not sample:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(_label(*train(sample)), schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    out = identify_language(docs, docs.where(~_held_out()))
    return out.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
