"""Mixing the documents of several sources to target weights.

Each source gets a number of words to supply. A document's expected number of copies
grows with the logarithm of its length, as longer texts teach more than their share of
short ones, and is scaled so that the source's copies add up to its target. Whole copies
are certain. The rest is a Pareto order sample: documents are ranked by random odds
``u / (1 - u)`` over the odds of their remaining share, and taken from the lowest rank on
until the words are reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.storage import stored
from tierwise.llm.text_sql import word_count
from tierwise.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 5_000
SEED = 20


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words that each source is to supply: ``source, source_no, source_size, target``.

    The weights repeat over the sources in order of name, null last. A source never
    supplies more than ``most`` times its size; what it can't is shared out again.
    """
    totals = stored(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .orderBy(F.col("source").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("at", 33)), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (totals.groupBy("part").agg(F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = stored(
        totals.join(parts, "part")
        .withColumn("source_no", F.col("earlier") + F.col("at") - F.shiftleft("part", 33))
        .withColumn("weight", F.get(cycle, F.pmod("source_no", F.lit(len(weights))).cast("int")))
        .withColumn("most", F.col("source_size") * float(most)), "weighted-sources")
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        row = totals.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
                         F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
                         F.count(F.when(capped, 1))).first()
        if row[3] == full or not row[2]:
            break
        full, level = row[3], (share * row[0] - row[1]) / row[2]
    return totals.select("source", "source_no", "source_size", "n_docs",
                         F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def expected_copies(sized: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Copies that a document of each size is to get on average: ``source_no, size, expected``.

    They are ``most`` or a multiple of ``ln(1 + size)``, whichever is less. The multiple
    follows from the sums over shorter documents, with the longer ones at ``most``: of all
    places to divide them, the right one gives the largest.
    """
    sizes = (sized.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("n"))
             .withColumn("weight", F.log1p("size")))
    upto = Window.partitionBy("source_no").orderBy("size")
    longer = Window.partitionBy("source_no").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("n") * F.col("size")
    level = ((F.col("target") - most * F.coalesce(F.sum(words).over(longer), F.lit(0)))
             / F.sum(words * F.col("weight")).over(upto))
    levels = (sizes.join(targets.select("source_no", "target"), "source_no").withColumn("level", level)
              .groupBy("source_no").agg(F.max("level").alias("level")))
    return sizes.join(levels, "source_no").select(
        "source_no", "size", F.least(F.lit(float(most)), F.col("level") * F.col("weight")).alias("expected"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id, text, source``; other columns are not read. Returns
    ``doc_id, row, size, source_size, target, taken`` for each input row, ``row`` being
    ``xxhash64(doc_id, text)``. ``taken`` counts repeats; it is a multiple of the size but
    for one document a source, of which the mix takes only the words that were missing.
    Null and empty texts have size 0, and nothing is taken of them; null is a source like
    others. Texts of any length are counted whole. The same rows always give the same mix,
    but which of several equal rows is taken more often is open. An empty table gives an
    empty one.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("row")), "sized-texts")
    targets = source_targets(sized, weights, share, most)
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    copies = stored(expected_copies(sized.select("source_no", "size"), targets, most), "expected-copies")
    # A share this close to a whole copy is one but for rounding.
    whole = F.floor(F.coalesce("expected", F.lit(0.0)) + 1e-9)
    u = (F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    chance = F.greatest(F.col("expected") - F.col("copies"), F.lit(1e-12))
    placed = (sized.join(copies, ["source_no", "size"], "left").withColumn("copies", whole)
              .withColumn("open", F.when(F.col("copies") < most, F.col("size")).otherwise(0))
              .withColumn("rank", F.coalesce(u / (1 - u) * (1 - chance) / chance, F.lit(0.0)))
              # Ranks from 0 to infinity are laid out from 0 to 1.
              .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.col("n_docs") / BUCKET_ROWS))))
    certain = placed.groupBy("source_no").agg(F.sum(F.col("copies") * F.col("size")).alias("certain"))
    buckets = placed.groupBy("source_no", "bucket").agg(F.sum("open").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.join(certain, "source_no").select(
        "source_no", "bucket", (F.col("certain") + F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("offset"))
    within = (Window.partitionBy("source_no", "bucket").orderBy("rank", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    missing = (F.round(F.col("target")).cast("long") - F.col("offset") - F.coalesce(F.sum("open").over(within), F.lit(0)))
    return (placed.join(buckets, ["source_no", "bucket"])
            .select("doc_id", "row", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")
                     + F.greatest(F.lit(0), F.least("open", missing))).cast("long").alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed 3 : 1 : 2 to one and a half corpora."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("row")
