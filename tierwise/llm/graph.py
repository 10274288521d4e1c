"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges (u long, v long)`` can reach.

    Alternates two steps that hang a node's neighbours onto its least one, until
    every component is a star. Each step is a grouped minimum and a join, so a
    node with very many edges is combined map-side and split by the join; the
    driver sees one count and one checksum a round. Returns ``node, component``
    for the nodes with an edge to another one; no edges give an empty table.
    """
    edges = stored(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        around = _both_ways(edges)
        large = (around.join(_least_neighbour(around), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")))
        large = large.distinct()
        least = _least_neighbour(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select("u", F.col("least").alias("v"))))
        edges = stored(small.where("u != v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def least_ids(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group`` and ``component_id``, the least ``doc_id`` of the group, to rows of documents.

    ``rows`` has ``doc_id, n_shingles, node``, and ``groups`` the ``component`` of each
    linked ``node``. Rows without n-grams have no group and their own id.
    """
    placed = rows.join(groups, "node", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))).drop("component", "node")
    firsts = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    least = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return placed.join(firsts, "group", "left").withColumn("component_id", least).drop("least")
