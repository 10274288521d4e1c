"""Quality rules for web text: a table of thresholds, compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.text_sql import let, word_list
from tierwise.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on are as with he at be this from or by an "
    "der die und das den von zu mit ist im des ein eine nicht auf für als auch "
    "le la les de et un une des du en est que qui dans pour par au sur "
    "el los las y del se lo con por su al es para como más").split()


class Rule(NamedTuple):
    """A document fails where ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_ratio", None, 0.5),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.1),
    Rule("shout_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)
#: Of these two the base verdict is made.
BASE = ("n_words", "repeat_ratio")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the list.

    Each window becomes a number: its fingerprint in the high bits, its place in the
    low ones. Sorting brings equal windows together.
    """
    def windows(names: Column) -> Column:
        pairs = F.zip_with(F.slice(names, 1, F.size(names) - 1), F.slice(names, 2, F.size(names)),
                           lambda x, y: F.xxhash64(x, y))
        return F.zip_with(F.slice(pairs, 1, F.size(pairs) - 1), F.slice(names, 3, F.size(names)),
                          lambda x, y: F.xxhash64(x, y))

    def covered(windows_: Column, bits: Column) -> Column:
        mark = F.transform(windows_, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))

        def equal(x: Column, y: Column) -> Column:
            return F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0

        def place(x: Column) -> Column:
            return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)

        def places(s: Column) -> Column:
            twins = F.filter(F.zip_with(s, F.slice(s, 2, F.size(s)),
                                        lambda x, y: F.when(equal(x, y), F.struct(x.alias("x"), y.alias("y")))),
                             lambda t: t.isNotNull())
            return let(twins, lambda t: F.array_distinct(F.concat(
                F.transform(t, lambda v: place(v["x"])), F.transform(t, lambda v: place(v["y"])))))

        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            F.sort_array(let(F.sort_array(mark), places)), start,
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("n")),
            lambda s: s["n"])

    names = F.transform(words, lambda w: F.xxhash64(w))
    count = let(names, lambda n: covered(windows(n), F.length(F.bin(F.size(n)))))
    return F.when(F.size(words) > 3, count).otherwise(F.lit(0).cast("long"))


def measures(docs: DataFrame) -> DataFrame:
    """Count what the rules need: one row for each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("words")
    counted = docs.select("doc_id", text.alias("text"), word_list(text).alias("words")).select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_shouts"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        .alias("lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        repeated_words(words).alias("n_repeat_words"))
    return counted.withColumns({
        "n_lines": F.col("lines.n").cast("long"), "n_dup_lines": F.col("lines.dup").cast("long")}).drop("lines")


def judged(counted: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed``, the names of the rules that each document breaks."""
    per_word = F.greatest("n_words", F.lit(1))
    value = {
        "n_words": F.col("n_words"),
        "repeat_ratio": F.col("n_repeat_words") / per_word,
        "mean_word_length": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "shout_ratio": F.col("n_shouts") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    broken = []
    for rule in rules:
        out = F.lit(False)
        if rule.least is not None:
            out = out | (value[rule.measure] < rule.least)
        if rule.most is not None:
            out = out | (value[rule.measure] > rule.most)
        broken.append(F.when(out, F.lit(rule.measure)))
    return counted.withColumn("failed", F.array_compact(F.array(*broken)))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge each document by the threshold table.

    ``docs`` needs ``doc_id, text``; other columns are not read. Returns the counts,
    ``failed`` (names of broken rules) and ``kept`` for each input row. Null and empty
    texts have no words and fail; repeated rows are judged alike; an empty table gives
    an empty one.
    """
    return judged(measures(docs), rules).withColumn("kept", F.size("failed") == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    out = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base = F.lit(False)
    for name in BASE:
        base = base | F.array_contains("failed", name)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      base.alias("base_failed"), "kept", "failed")
