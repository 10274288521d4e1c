"""Exact ranks and quantiles without a global sort.

A percentile rank or an order statistic needs, for every value, the number of
values below it. A window over the whole column puts every row in one task, so
instead:

1. count rows per distinct value (map-side combined; a hot value is one row),
2. cut the distinct values of each group into range buckets whose boundaries
   come from an approximate-quantile sketch (bounded size, broadcast),
3. run the cumulative sum inside each bucket, and
4. add each bucket's offset, computed from the per-bucket totals (one row per
   group and bucket, broadcast).

Groups are low-cardinality labels (a column name, a tier); they must not be
entity keys. Long-format input (``group..., value``) lets one job rank many
columns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 256


def _with_group(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str], bool]:
    if groups:
        return df, list(groups), False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def value_counts_with_offsets(long_df: DataFrame, groups: list[str], value: str = "value",
                              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct non-null values per group with their multiplicity and offsets.

    Returns ``groups + [value, cnt, below, n]`` where ``below`` counts the
    group's values strictly smaller than ``value`` and ``n`` its non-null values.
    """
    df, keys, synthetic = _with_group(long_df.select(*groups, value), groups)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = (counts.groupBy(*keys)
              .agg(F.percentile_approx(F.col(value).cast("double"), probs, 10000)
                   .alias("_bounds")))
    bucketed = (counts.join(F.broadcast(bounds), keys)
                .withColumn("_bucket",
                            F.size(F.filter("_bounds",
                                            lambda b: b < F.col(value).cast("double"))))
                .drop("_bounds"))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    per_group = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bcnt").over(per_group.orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_bcnt").over(per_group).alias("n"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_below_in", F.coalesce(F.sum("cnt").over(in_bucket),
                                                         F.lit(0)))
    out = (ranked.join(F.broadcast(offsets), keys + ["_bucket"])
           .select(*keys, value, "cnt",
                   (F.col("_offset") + F.col("_below_in")).cast("long").alias("below"),
                   F.col("n").cast("long").alias("n")))
    return out.drop("_all") if synthetic else out


def average_tie_pct(below: str = "below", cnt: str = "cnt", n: str = "n") -> F.Column:
    """(below + (ties + 1) / 2) / n: the average rank of a tie block over n."""
    return (F.col(below) + (F.col(cnt) + F.lit(1)) / F.lit(2.0)) / F.col(n)


def percentile_rank_long(long_df: DataFrame, groups: list[str], value: str = "value",
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Value -> average-tie percentile rank per group: ``groups + [value, pct]``."""
    ranked = value_counts_with_offsets(long_df, groups, value, buckets)
    return ranked.select(*groups, value, average_tie_pct().alias("pct"))


def percentile_rank(df: DataFrame, column: str, out: str = "pct") -> DataFrame:
    """Add the average-tie percentile rank of ``column`` over the whole table.

    Nulls get null and are not counted. The value -> pct map has one row per
    distinct value; the join back is left to AQE, which broadcasts the map when
    its measured size is under the broadcast threshold and otherwise keeps a
    shuffle join whose skewed partitions (a hot value) it splits.
    """
    ranks = percentile_rank_long(df.select(F.col(column).alias("_v")), [], "_v")
    joined = df.join(ranks.withColumnRenamed("pct", out), df[column] == F.col("_v"), "left")
    return joined.drop("_v")


def exact_quantiles(long_df: DataFrame, groups: list[str], probs: dict[str, float],
                    value: str = "value", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles per group: ``groups + list(probs)``.

    For sorted non-null values x0..x(n-1) and h = p*(n-1) the quantile is
    x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h]). Groups with no
    values are absent.
    """
    cum = value_counts_with_offsets(long_df, groups, value, buckets)
    df, keys, synthetic = _with_group(cum, groups)
    v = F.col(value).cast("double")
    aggs = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        hit_lo = (F.col("below") <= lo) & (lo < F.col("below") + F.col("cnt"))
        hit_hi = (F.col("below") <= hi) & (hi < F.col("below") + F.col("cnt"))
        aggs += [F.max(F.when(hit_lo, v)).alias(f"_{name}_lo"),
                 F.max(F.when(hit_hi, v)).alias(f"_{name}_hi")]
    aggs.append(F.max("n").alias("_n"))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo_v + frac * (hi_v - lo_v)).cast(T.DoubleType()).alias(name))
    out = grouped.select(*keys, *cols)
    return out.drop("_all") if synthetic else out


def unpivot_columns(df: DataFrame, columns: list[str], ids: list[str] | None = None,
                    name: str = "column", value: str = "value") -> DataFrame:
    """Long format ``ids + [name, value]`` with every value cast to double."""
    ids = ids or []
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(ids, columns, name, value)
