"""From raw documents to packed training sequences, stage by stage.

Every stage gets what its predecessor kept, as a table with the columns
``doc_id, text, lang, source, n_chars``; the last one returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.mixing import mix_sources
from tierwise.llm.packing import pack_documents
from tierwise.llm.personal_data import find_personal_data, masked
from tierwise.llm.similar import similar_rows
from tierwise.llm.storage import stored
from tierwise.llm.text_sql import word_count
from tierwise.llm.toxicity import THRESHOLD, score_toxicity
from tierwise.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents that share this percentage of their runs of so many words are near copies.
COPY_WORDS, COPY_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic. Each row is judged by its own text."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"), keep=COLUMNS[1:])
    return scores.where(F.col("score") < THRESHOLD).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id.

    Texts without words are no copies and stay. A row without an id stays only where
    none of its copies has one.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    rows = similar_rows(docs, COPY_WORDS, COPY_PERCENT).where("group is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = rows.groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    wordless = docs.where(word_count(F.col("text")) == 0)
    first = docs.where(word_count(F.col("text")) > 0).join(kept, "row", "left_semi").dropDuplicates(["row"])
    return first.unionByName(wordless).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put labels in place of personal data."""
    found = find_personal_data(docs, keep=("lang", "source"))
    return (found.withColumn("text", masked(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights."""
    copies = (mix_sources(docs).groupBy("row", "size").agg(F.sum("taken").alias("taken"))
              .select("row", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies"))
              .where("copies > 0"))
    distinct = docs.withColumn("row", F.xxhash64("doc_id", "text")).dropDuplicates(["row"])
    return (distinct.join(copies, "row")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each one returns is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
