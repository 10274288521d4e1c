"""Nearest neighbours of vectors by inner product.

Vectors are dealt at random into shards, each with its own small-world graph; a query
searches every shard, and the shards' results are merged. Equal vectors are searched
as one, and as many of each as a result can hold are listed from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.small_world import SmallWorld
from tierwise.llm.storage import stored
from tierwise.sources.tables import read_table

NEIGHBOURS = 20
SHARD_ROWS = 8192
BEAM = 160
QUERY_EVERY = 20


def _usable(vector: Column) -> Column:
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten()
    return np.asarray(flat, np.float64).reshape(table.num_rows, -1)


def _search_shard(n: int, beam: int):
    def search_shard(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not (points.num_rows and queries.num_rows):
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        points = points.sort_by("id")
        x, q = _matrix(points), _matrix(queries)
        length = np.sqrt((x ** 2).sum(1).max())
        best = SmallWorld(x / length).search(q / np.linalg.norm(q, axis=1)[:, None], n, beam)
        row, col = np.nonzero(best >= 0)
        found = best[row, col]
        return pa.table({"query": queries.column("id").take(pa.array(row)),
                         "found": points.column("id").take(pa.array(found)),
                         "score": np.einsum("ij,ij->i", q[row], x[found])})
    return search_shard


def nearest(vectors: DataFrame, is_query: Column, n: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS,
            beam: int = BEAM) -> DataFrame:
    """The ``n`` nearest vectors found for each query, itself left out.

    ``vectors`` needs ``vec_id`` (whole number) and ``embedding`` (array of numbers);
    ``is_query`` picks the queries by ``vec_id``. Returns ``query_id, rank, vec_id, score``,
    the score in double precision, ties to the smaller id. Null and zero vectors, and
    those with null or non-finite parts, take no part; nor do rows without an id. Only
    vectors of one length meet. Fewer candidates give fewer rows, none an empty table.
    """
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                       F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
        .withColumn("print", F.xxhash64("vector")), "vectors")
    equal = Window.partitionBy("print", "vector").orderBy("vec_id")
    listed = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= n + 1)
    firsts = stored(listed.where("place = 1").select(F.col("vec_id").alias("id"), "print", "vector"), "distinct-vectors")
    same = ["print", "vector"]
    members = listed.join(firsts, same).select(F.col("id").alias("found"), "vec_id")
    queries = stored(rows.where(is_query).join(firsts, same).select("vec_id", "id"), "queries")

    shards = firsts.count() // shard_rows + 1
    points = firsts.select(F.size("vector").alias("length"), "id", "vector",
                           F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    asked = (firsts.join(queries.select("id").distinct(), "id")
             .select(F.size("vector").alias("length"), F.col("id").alias("id"), F.col("vector").alias("vector"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    found = (points.groupBy("length", "shard").cogroup(asked.groupBy("length", "shard"))
             .applyInArrow(_search_shard(n + 1, beam), "query long, found long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = (found.join(members, "found").withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= n + 1).select(F.col("query").alias("id"), "place", "score",
                                                     F.col("vec_id").alias("near")))
    own = F.max(F.when(F.col("near") == F.col("vec_id"), F.col("place"))).over(Window.partitionBy("vec_id"))
    return (queries.join(merged, "id").withColumn("own", F.coalesce(own, F.lit(n + 2)))
            .where("near != vec_id")
            .withColumn("rank", F.col("place") - F.when(F.col("place") > F.col("own"), 1).otherwise(0))
            .where(F.col("rank") <= n)
            .select(F.col("vec_id").alias("query_id"), "rank", F.col("near").alias("vec_id"), "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
