"""Removal of long passages that an earlier document already holds.

Method: recompression. Every word gets a name, then runs of one word, then
over several rounds adjacent pairs of symbols. Symbols fall into left and right
ones by their name, and a left one directly before a right one becomes one new
symbol. A name is the fingerprint of what it stands for, so every task gives
equal runs and pairs equal names, and equal passages get equal symbols inside,
wherever they stand. A passage whose symbols are all known from other documents
is a likely repeat; only its windows are compared, by 128-bit fingerprints.

For each symbol the parse also keeps the stretch of words that settled it. A
window that holds the whole stretch of a symbol found in one document only
can't occur elsewhere, so leaving it out loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.storage import stored
from tierwise.llm.words import Words, cut_words, joined, lists, mixed, slices
from tierwise.sources.tables import read_table

WINDOW = 50
ROUNDS = 7


def recompress(words: Words, names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Each symbol's name, text, and the words ``low:high`` that settled it.

    A stretch that reaches a document's edge includes a place outside it.
    """
    text = words.text_of
    low = np.arange(len(names))
    high = low + 1
    if not len(names):
        return names, text, low, high
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(names)))
    # A run is settled by the words on both sides of it.
    names, text, low, high = names[at], text[at], at - 1, at + size + 1
    names[size > 1] = joined(names[size > 1], size[size > 1], 1)
    for k in range(rounds):
        left = (names * np.uint64(0x9E3779B97F4A7C15 + 4 * k)) >> np.uint64(63) == 0
        edge = np.flatnonzero(text[1:] != text[:-1])
        pair = left[:-1] & ~left[1:]
        pair[edge] = False
        # A left symbol that stays is settled by what follows it, a right one by what is before it.
        wide_low, wide_high = low.copy(), high.copy()
        wide_low[1:] = np.where(left[1:], low[1:], low[:-1])
        wide_high[:-1] = np.where(left[:-1], high[1:], high[:-1])
        wide_low[edge + 1] = low[edge + 1] - 1
        wide_high[edge] = high[edge] + 1
        wide_low[0] -= 1
        wide_high[-1] += 1
        at = np.flatnonzero(pair)
        names[at] = joined(names[at], names[at + 1], 2)
        wide_low[at] = np.minimum(low[at], low[at + 1])
        wide_high[at] = np.maximum(high[at], high[at + 1])
        keep = np.ones(len(names), bool)
        keep[at + 1] = False
        names, text, low, high = names[keep], text[keep], wide_low[keep], wide_high[keep]
    return names, text, low, high


def _windows_with(low: np.ndarray, high: np.ndarray, n: int, window: int) -> np.ndarray:
    """Whether the window from each word on holds one of the stretches whole."""
    fits = high - low <= window
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(high[fits] - window, 0, n), 1)
    np.add.at(change, np.clip(low[fits] + 1, 0, n), -1)
    return np.cumsum(change)[:n] > 0


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a whole window starts at each word."""
    last = words.firsts()[1:][words.text_of]
    return np.arange(len(last)) + window <= last


def _parse(window: int, rounds: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"))
            count = words.counts()
            hashes = words.hashes()
            names, text, low, high = recompress(words, hashes, rounds)
            fits = high - low <= window
            covered = _windows_with(low, high, len(words.starts), window)
            bare = np.bincount(words.text_of[_window_starts(words, window) & ~covered],
                               minlength=len(count)) > 0
            firsts = words.firsts()
            prints = [_text_print(hashes, words, firsts, seed) for seed in (11, 12)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()),
                 *(pa.array(p.view(np.int64)) for p in prints), pa.array(bare),
                 lists(names[fits].view(np.int64), np.bincount(text[fits], minlength=len(count)),
                       pa.int64())],
                ["doc_id", "n_words", "print_a", "print_b", "bare", "symbols"])
    return parse


def _text_print(names: np.ndarray, words: Words, firsts: np.ndarray, seed: int) -> np.ndarray:
    """A fingerprint of each text's sequence of words."""
    out = np.zeros(words.n_texts, np.uint64)
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        place = np.arange(len(names)) - firsts[words.text_of]
        out[full] = np.add.reduceat(joined(names, place, seed), firsts[full])
    return out


def _window_prints(names: np.ndarray, window: int, seed: int) -> np.ndarray:
    """A fingerprint of each ``window`` names from every place on, by doubling."""
    n = len(names) - window + 1
    whole, done, part, size = None, 0, names, 1
    while done < window:
        if window & size:
            piece = part[done:done + n]
            whole = piece.copy() if whole is None else joined(whole, piece, seed)
            done += size
        if done < window:
            part = joined(part[:len(part) - size], part[size:], seed + 1)
            size *= 2
    return whole


def _likely_windows(window: int, rounds: int):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"))
            n = len(words.starts)
            if n < window:
                continue
            hashes = words.hashes()
            names, text, low, high = recompress(words, hashes, rounds)
            known = np.asarray(batch.column("shared").flatten()).view(np.uint64)
            alone = ~np.isin(names, known)
            open_ = _window_starts(words, window) & ~_windows_with(low[alone], high[alone], n, window)
            at = np.flatnonzero(open_)
            if len(at):
                a, b = (_window_prints(hashes, window, seed)[at].view(np.int64) for seed in (21, 31))
                text = words.text_of[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(a), pa.array(b),
                     pa.array((at - words.firsts()[text]).astype(np.int32))],
                    ["doc_id", "a", "b", "place"])
    return likely


def _without(window: int):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"))
            count, firsts = words.counts(), words.firsts()
            change = np.zeros(len(words.starts) + window + 1, np.int64)
            places = batch.column("places")
            owner = np.repeat(np.arange(len(count)),
                              np.asarray(pc.list_value_length(places).fill_null(0)))
            at = firsts[owner] + np.asarray(places.flatten(), np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[:len(words.starts)] > 0
            gone |= np.asarray(batch.column("is_copy"))[words.text_of]
            removed = np.bincount(words.text_of[gone], minlength=len(count))
            kept = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                parts = (text or "").encode().split()
                if removed[i]:
                    stay = np.flatnonzero(~gone[firsts[i]:firsts[i + 1]])
                    parts = [parts[k] for k in stay]
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return without


def remove_repeats(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Take out every word inside a window that a document with a smaller id holds too.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are not
    read. Returns ``doc_id, n_words, n_removed, kept_text``, one row for each
    input row, the kept words joined by single spaces. A null text counts as
    empty; texts shorter than the window stay whole; rows with a null or the same
    id are never each other's original. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parsed = stored(docs.mapInArrow(
        _parse(window, rounds), "doc_id long, n_words long, print_a long, print_b long, "
                                "bare boolean, symbols array<long>"), "parsed-texts")
    long_ones = parsed.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    originals = (long_ones.groupBy("print_a", "print_b", "n_words")
                 .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    copies = (long_ones.join(originals.where("n > 1").withColumnRenamed("doc_id", "original"),
                             ["print_a", "print_b", "n_words"])
              .where("doc_id > original").select("doc_id").distinct())

    first = long_ones.join(copies, "doc_id", "left_anti")
    found = first.select("doc_id", F.explode("symbols").alias("symbol"))
    shared = (found.groupBy("symbol").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("symbol"))
    likely = (found.join(shared, "symbol").select("doc_id", "symbol")
              .unionByName(first.where("bare").select("doc_id", F.lit(None).cast("long").alias("symbol")))
              .groupBy("doc_id").agg(F.collect_set("symbol").alias("shared")))
    windows = stored(docs.join(likely, "doc_id").mapInArrow(
        _likely_windows(window, rounds), "doc_id long, a long, b long, place int"), "likely-windows")
    earliest = (windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"),
                                              F.max("doc_id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    repeated = (windows.join(earliest, ["a", "b"]).where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
                .withColumn("is_copy", F.lit(False))
                .unionByName(copies.select("doc_id", F.array().cast("array<int>").alias("places"),
                                           F.lit(True).alias("is_copy"))))
    return (docs.join(repeated, "doc_id", "left")
            .withColumn("is_copy", F.coalesce("is_copy", F.lit(False)))
            .mapInArrow(_without(window),
                        "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 50 words known from earlier ones.

    The kept text is given by its SHA-256, to compare runs without moving texts.
    """
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
