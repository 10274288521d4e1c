"""Expressions over comma-joined language lists.

Tokens are never trimmed and case counts, so ``'Go'``, ``' Go'`` and ``'go'`` are
three different languages. All expressions are native array functions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.columns import col_, round_half_even

UNKNOWN_LANGUAGE = "Unknown"


def language_tokens(c: Column | str) -> Column:
    """The list split on ','; null and '' both give the single token ''."""
    return F.split(F.coalesce(col_(c), F.lit("")), ",")


def distinct_language_count(c: Column | str) -> Column:
    """Number of distinct tokens; '' and null count as one (empty) token."""
    return F.size(F.array_distinct(language_tokens(c))).cast("int")


def language_entropy(c: Column | str, places: int = 4) -> Column:
    """Shannon entropy in bits of the token distribution of a language list.

    With n tokens and a distinct token seen k times, p = k / (n + 1e-9) and the
    entropy is -sum(p * log2(p + 1e-9)), rounded half-even; a null or '' list is 0.
    Adding 0.0 turns a rounded -0.0 into 0.0.
    """
    raw = col_(c)
    tokens = F.split(raw, ",")
    # Equal tokens are neighbours once sorted, so one walk over the list counts them all.
    start = F.struct(F.size(tokens).cast("double").alias("n"), F.lit(None).cast("string").alias("token"),
                     F.lit(0.0).alias("seen"), F.lit(0.0).alias("bits"))

    def bits(state: Column) -> Column:
        p = state["seen"] / (state["n"] + F.lit(1e-9))
        return state["bits"] - p * F.log2(p + F.lit(1e-9))

    def step(state: Column, token: Column) -> Column:
        same = token.eqNullSafe(state["token"])
        return F.struct(state["n"].alias("n"), token.alias("token"),
                        F.when(same, state["seen"] + 1.0).otherwise(F.lit(1.0)).alias("seen"),
                        F.when(same, state["bits"]).otherwise(bits(state)).alias("bits"))

    value = round_half_even(F.aggregate(F.array_sort(tokens), start, step, bits), places) + F.lit(0.0)
    return F.when(raw.isNull() | (raw == ""), F.lit(0.0)).otherwise(value)


def entropy_of_counts(counts: Column, places: int = 4) -> Column:
    """:func:`language_entropy` of a list that holds each language as often as ``counts`` says."""
    total = F.aggregate(counts, F.lit(0.0), lambda acc, k: acc + k)

    def term(acc: Column, k: Column) -> Column:
        p = k / (total + F.lit(1e-9))
        return acc - p * F.log2(p + F.lit(1e-9))

    return round_half_even(F.aggregate(counts, F.lit(0.0), term), places) + F.lit(0.0)


def primary_language(c: Column | str) -> Column:
    """Text before the first ',' (all of it if none); null or '' -> 'Unknown'."""
    raw = col_(c)
    return F.when(raw.isNull() | (raw == ""), F.lit(UNKNOWN_LANGUAGE)) \
        .otherwise(F.substring_index(raw, ",", 1))
