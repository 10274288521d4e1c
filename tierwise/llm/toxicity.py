"""Toxicity of texts, seen through disguises.

Insults are often written with digits and signs for letters, letters repeated, or
spaces between them. Such a word is the output of a noisy channel: its characters
span a lattice of what they may stand for, and the Viterbi path that a letter model
of the whole corpus finds likeliest restores it. Restored words and their beginnings
are then looked up among those that labelled texts show to be telling. A doubled letter
may be meant or not, so such a word is looked up both as written and as restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm.letter_model import SYMBOLS, gram_counts, kneser_ney
from tierwise.llm.words import Words, cut_words, distinct_words, slices
from tierwise.sources.tables import read_table

LABELLED_DOCS = 20_000
THRESHOLD = 0.7
ORDER = 3
STEMS = range(4, 9)
#: Each clue is judged as if it had also been seen in so many usual texts.
USUAL_TEXTS = 8
#: What signs and digits may stand for; a star hides any vowel.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Bits for leaving a sign out and for reading a letter in place of one.
LEFT_OUT, REPLACED = 14.0, 0.5
_EDGE = re.compile(r"^(?:([^\w\s])\1+|[^\w\s$@|+*!])+|(?:([^\w\s])\2+|[^\w\s$@|+*]|!)+$")
_PLAIN = re.compile(r"^(?:([^\W\d_])(?!\1))*$")
_RUNS = re.compile(r"(.)\1*", re.S)


def _number(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 29 + letter.encode()[-1] % 8


def restore(word: str, cost: np.ndarray) -> str:
    """The likeliest plain spelling of a word in lower case.

    ``cost`` has the bits of letter trigrams. Words of letters without a repeated one
    come back as they are.
    """
    return _likeliest(_EDGE.sub("", word), cost)


def _likeliest(word: str, cost: np.ndarray) -> str:
    if _PLAIN.match(word) or not any(c.isalpha() for c in word):
        return word
    paths = {(0, 0): (0.0, "")}
    for run in _RUNS.finditer(word):
        sign, count = run[1], len(run[0])
        if sign.isalpha():
            options = [(sign, 0.0)] + ([(sign * 2, 0.0)] if count > 1 else [])
        else:
            options = [(c * k, REPLACED * k) for c in STANDS_FOR.get(sign, "") for k in range(1, min(count, 2) + 1)]
            options.append(("", LEFT_OUT if sign in STANDS_FOR else 0.0))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (bits, text) in paths.items():
            for letters, price in options:
                x, y, total = a, b, bits + price
                for letter in letters:
                    z = _number(letter)
                    total += float(cost[(x * SYMBOLS + y) * SYMBOLS + z])
                    x, y = y, z
                if (x, y) not in after or total < after[x, y][0]:
                    after[x, y] = (total, text + letters)
        paths = after
    return min((bits + float(cost[(a * SYMBOLS + b) * SYMBOLS]), text) for (a, b), (bits, text) in paths.items())[1]


def _spellings(word: str, cost: np.ndarray) -> list[str]:
    """What a word without signs at its edges may be read as."""
    likeliest = _likeliest(word, cost)
    return [word, likeliest] if word != likeliest and word.isalpha() else [likeliest]


def _clues(spellings: list[str]) -> list[str]:
    """The spellings and their beginnings; these catch endings that were never seen."""
    return [c for word in map(str.lower, spellings)
            for c in (word, *(word[:k] + "~" for k in STEMS if k < len(word)))]


def _spaced(letters: list[str], cost: np.ndarray) -> list[str]:
    """What letters with spaces between them may be read as.

    The first and the last may be words of their own, such as "a" or "I".
    """
    runs = [letters[a:len(letters) - b] for a in (0, 1) for b in (0, 1)]
    return [s for run in runs if len(run) > 2 for s in _spellings(_EDGE.sub("", "".join(run)), cost)]


def _restored(words: Words, cost: np.ndarray) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Spellings of distinct words, with the number and the text of each occurrence.

    Three or more single characters in a row, signs at their edges aside, also count as
    one word.
    """
    first, number = distinct_words(words)
    raw = words.data.tobytes()
    written = [raw[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])]
    bare = [_EDGE.sub("", w) for w in written]
    found = [_spellings(w, cost) for w in bare]
    letters = [b or w for b, w in zip(bare, written)]
    text = words.text_of
    single = np.flatnonzero(np.array([len(x) == 1 for x in letters], bool)[number])
    new = np.flatnonzero((np.diff(single) > 1) | (np.diff(text[single]) > 0)) + 1
    joined = [run for run in np.split(single, new) if len(run) > 2]
    found += [_spaced([letters[k] for k in number[r]], cost) for r in joined]
    number = np.concatenate([number, len(first) + np.arange(len(joined))])
    return found, number, np.concatenate([text, np.array([text[r[0]] for r in joined], np.int64)])


def _count_clues(cost: np.ndarray):
    def count_clues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, number, text = _restored(cut_words(batch.column("text"), lower=True), cost)
            names: dict[str, int] = {}
            clues = [[names.setdefault(c, len(names)) for c in _clues(w)] for w in found]
            size = np.array([len(c) for c in clues], np.int64)
            flat = np.array([c for own in clues for c in own], np.int64)
            start = np.cumsum(size) - size
            pair = np.unique(text * len(found) + number)
            text, number = pair // max(1, len(found)), pair % max(1, len(found))
            many = size[number]
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start[number], many)
            pair = np.unique(np.repeat(text, many) * len(names) + flat[at])
            toxic = np.asarray(batch.column("toxic"))[pair // max(1, len(names))]
            clue = pair % max(1, len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(names), pa.string()), pa.array(np.bincount(clue, toxic, len(names)).astype(np.int64)),
                 pa.array(np.bincount(clue, minlength=len(names)).astype(np.int64))], ["clue", "toxic", "n"])
    return count_clues


def learn_clues(labelled: DataFrame, cost: np.ndarray) -> tuple[float, dict[str, float]]:
    """Log-odds of toxicity of a usual text, and what each telling clue adds to them.

    A clue is telling if chance alone would hardly give one of its kind among all clues.
    """
    base, docs = labelled.agg(F.avg("toxic"), F.count("*")).first()
    if not docs or not 0 < base < 1:
        return -20.0 if not base else 20.0, {}
    counts = (labelled.mapInArrow(_count_clues(cost), "clue string, toxic long, n long")
              .groupBy("clue").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    share = F.col("toxic") / F.col("n")
    rest = F.greatest(1 - share, F.lit(1e-9))
    surprise = F.col("n") * (share * F.log(share / base) + rest * F.log(rest / (1 - base)))
    telling = counts.where((F.col("toxic") > 3) & (share > 0.5) & (surprise > float(np.log(docs * 100.0))))
    usual = float(np.log(base / (1 - base)))
    chance = {r["clue"]: (r["toxic"] + USUAL_TEXTS * base) / (r["n"] + USUAL_TEXTS) for r in telling.collect()}
    return usual, {clue: float(np.log(p / (1 - p))) - usual for clue, p in sorted(chance.items())}


def _score(usual: float, clues: dict[str, float], cost: np.ndarray, kept: Sequence[str]):
    gains = np.array([0.0, *clues.values()])
    place = {clue: k for k, clue in enumerate(clues, 1)}

    def best(spellings: list[str]) -> int:
        return max((place.get(c, 0) for c in _clues(spellings)), key=gains.__getitem__)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, number, text = _restored(cut_words(batch.column("text"), lower=True), cost)
            clue = np.array([best(w) for w in found], np.int64)[number] if len(found) else number
            pair = np.unique(text[clue > 0] * len(gains) + clue[clue > 0])
            total = usual + np.bincount(pair // len(gains), gains[pair % len(gains)], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(1 / (1 + np.exp(-total)))], [*kept, "score"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED_DOCS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """A toxicity score from 0 to 1 for each text: ``doc_id``, the columns to ``keep``, ``score``.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; ``labels`` needs ``doc_id, toxic``
    (0 or 1, null ignored), of which ``most_labelled`` rows chosen by a hash of the id are
    learned from. Texts without a clue, null and empty ones too, get the share of toxic
    labels; without labels it is next to 0. Repeated rows score alike; an empty table
    gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *(c for c in keep if c != "text"))
    cost = kneser_ney(gram_counts(docs, ORDER), ORDER)
    # The limit bounds what is broadcast.
    sample = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most_labelled))
    usual, clues = learn_clues(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), cost)
    kept = docs.select("doc_id", *keep)
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_score(usual, clues, cost, kept.columns), schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of them is held out from training."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    out = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return out.select("doc_id", _held_out().alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
