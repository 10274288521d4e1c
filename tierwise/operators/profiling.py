"""Statistical profiling of profile tables.

Per-column statistics are computed in one wide aggregation (one scan for all
columns) and turned into rows with ``unpivot``; exact quantiles go through the
bucketed rank helper so no column is ever sorted in a single task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.columns import ln1p, nan_to_null, pearson_r, round_half_even
from tierwise.operators.dedup import row_fingerprint
from tierwise.operators.ranking import exact_quantiles, unpivot_columns
from tierwise.schema import HEAVY_COUNTERS, LABEL, LOG_COUNTERS, PROFILE_SCHEMA, numeric_columns

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _column_list(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                 "column string, _pos int")


# -- quality_report ----------------------------------------------------------

def quality_summary(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, columns, null cells, repeated keys and repeated whole rows of one table.

    Whole-row repeats compare every column, nulls equal to nulls. Rows are
    compared through a 128-bit fingerprint, so the distinct count shuffles 16
    bytes per row instead of the rows themselves.
    """
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("rows"), null_cells.alias("null_cells"),
                   F.count_distinct(F.col(key)).alias("_keys"))
    distinct_rows = (df.select(*row_fingerprint(df)).distinct()
                     .agg(F.count(F.lit(1)).alias("_distinct")))
    return stats.crossJoin(distinct_rows).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.col("null_cells").cast("long"),
        (F.col("rows") - F.col("_keys")).cast("long").alias("duplicate_keys"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"))


def quality_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One quality row per ``name -> (table, key)``."""
    parts = [quality_summary(df, name, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- describe_columns / approx_describe --------------------------------------

def _moment_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, count, mean, std, min, max`` from a single wide aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.count(x).cast("long").alias("count"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
                             F.max(x).alias("max")).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot([], columns, "column", "s")
    return long.select("column", "s.*")


def describe_columns(df: DataFrame, columns: list[str] | None = None,
                     places: int | None = 3) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns."""
    columns = columns or numeric_columns(df.schema)
    moments = _moment_stats(df, columns)
    quarts = exact_quantiles(unpivot_columns(df, columns), ["column"], QUARTILES)
    joined = moments.join(quarts, "column", "left")
    return _describe_output(joined, columns, places)


def approx_describe(df: DataFrame, columns: list[str] | None = None,
                    accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_columns` with sketch quartiles (rank error <= n/accuracy)."""
    columns = columns or numeric_columns(df.schema)
    moments = _moment_stats(df, columns)
    long = unpivot_columns(df, columns)
    quarts = long.groupBy("column").agg(
        F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias("_q"))
    quarts = quarts.select("column", *[F.col("_q")[i].alias(k)
                                       for i, k in enumerate(QUARTILES)])
    return _describe_output(moments.join(quarts, "column", "left"), columns, None)


def _describe_output(joined: DataFrame, columns: list[str], places: int | None) -> DataFrame:
    def rnd(c: str) -> Column:
        return (round_half_even(c, places) if places is not None else F.col(c)).alias(c)
    order = _column_list(joined.sparkSession, columns)
    return (joined.join(F.broadcast(order), "column").orderBy("_pos")
            .select("column", F.col("count").cast("long"),
                    *[rnd(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]]))


# -- skewness_report / log_transform_effect ----------------------------------

def _corrected_skew(x: Column) -> Column:
    """Bias-corrected skewness G1 = g1 * sqrt(n(n-1)) / (n-2); null for n < 3."""
    n = F.count(x).cast("double")
    return F.when(n >= 3, F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def _corrected_kurtosis(x: Column) -> Column:
    """Bias-corrected excess kurtosis G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null for n < 4."""
    n = F.count(x).cast("double")
    return F.when(n >= 4, ((n + 1) * F.kurtosis(x) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def skewness_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Corrected skewness and kurtosis per column, the log1p advice and a skew rank."""
    columns = columns or numeric_columns(df.schema, exclude=(LABEL,))
    aggs = [F.struct(_corrected_skew(F.col(c).cast("double")).alias("sk"),
                     _corrected_kurtosis(F.col(c).cast("double")).alias("ku")).alias(c)
            for c in columns]
    long = df.agg(*aggs).unpivot([], columns, "column", "s")
    out = long.select("column", round_half_even("s.sk", 3).alias("skewness"),
                      round_half_even("s.ku", 3).alias("kurtosis"))
    rank = Window.orderBy(F.col("skewness").desc_nulls_last(), F.col("column"))
    return out.select(
        "column", "skewness", "kurtosis",
        F.when(F.abs("skewness") > 2, "log1p").otherwise("none").alias("recommendation"),
        F.row_number().over(rank).cast("int").alias("rank"))


def log_transform_effect(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Corrected skewness before and after ln(1 + x); 'fixed' when |after| < 1."""
    columns = columns or LOG_COUNTERS
    aggs = [F.struct(_corrected_skew(F.col(c).cast("double")).alias("b"),
                     _corrected_skew(ln1p(c)).alias("a")).alias(c) for c in columns]
    long = df.agg(*aggs).unpivot([], columns, "column", "s")
    return long.select(
        "column", round_half_even("s.b", 3).alias("skew_before"),
        round_half_even("s.a", 3).alias("skew_after"),
        F.when(F.abs("s.a") < 1, "fixed").otherwise("improved").alias("verdict"))


# -- class balance -----------------------------------------------------------

def class_distribution(df: DataFrame, attributes: tuple[str, ...] = (LABEL, "profile_type")
                       ) -> DataFrame:
    """Row count and share per value of each attribute (values as text)."""
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    parts = []
    for a in attributes:
        parts.append(df.groupBy(F.col(a).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("attribute", F.lit(a)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.crossJoin(F.broadcast(total)).select(
        "attribute", "value", F.col("rows").cast("long"),
        round_half_even(F.col("rows") / F.col("_n"), 4).alias("share"))


def gini_impurity(df: DataFrame, label: str = LABEL) -> DataFrame:
    """1 - sum p_k^2 over label shares; balanced when above 0.6."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    g = counts.agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("classes"),
                   F.sum(F.col("c").cast("double") ** 2).alias("sq"))
    gini = F.lit(1.0) - F.col("sq") / (F.col("rows").cast("double") ** 2)
    return g.select(F.col("rows").cast("long"), F.col("classes").cast("int"),
                    round_half_even(gini, 4).alias("gini"), (gini > 0.6).alias("balanced"))


# -- correlation -------------------------------------------------------------

def _pair_stats(columns: list[str], shift: np.ndarray):
    """mapInPandas body: pairwise-complete sums of one partition, flattened k x k."""
    k = len(columns)

    def run(batches):
        acc = {name: np.zeros((k, k)) for name in ("n", "sa", "saa", "sab")}
        acc["mn"] = np.full((k, k), np.inf)
        acc["mx"] = np.full((k, k), -np.inf)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype(float)
            xc = np.where(present, x - shift, 0.0)
            acc["n"] += m.T @ m
            acc["sa"] += xc.T @ m
            acc["saa"] += (xc * xc).T @ m
            acc["sab"] += xc.T @ xc
            for b in range(k):
                rows = present[:, b]
                if rows.any():
                    sub = np.where(present[rows], x[rows], np.nan)
                    with np.errstate(invalid="ignore"):
                        lo = np.where(present[rows].any(0), np.nanmin(
                            np.where(np.isnan(sub), np.inf, sub), axis=0), np.inf)
                        hi = np.where(present[rows].any(0), np.nanmax(
                            np.where(np.isnan(sub), -np.inf, sub), axis=0), -np.inf)
                    acc["mn"][:, b] = np.minimum(acc["mn"][:, b], lo)
                    acc["mx"][:, b] = np.maximum(acc["mx"][:, b], hi)
        yield pd.DataFrame({name: [v.ravel().tolist()] for name, v in acc.items()})
    return run


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns, diagonal included.

    Each partition reduces its rows to k x k sufficient statistics (counts,
    sums, sums of squares and cross products over rows where both values are
    present, plus per-pair minima and maxima to detect constant sides exactly)
    with NumPy; Spark sums them element-wise across partitions. Values are
    shifted by column means first to keep the sums well conditioned. A
    constant or empty side gives null; r(a, b) equals r(b, a).
    """
    columns = columns or numeric_columns(df.schema, exclude=(LABEL,))
    k = len(columns)
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = doubles.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    shift = np.array([float(means[c]) if means[c] is not None else 0.0 for c in columns])
    names = ["n", "sa", "saa", "sab", "mn", "mx"]
    parts = doubles.mapInPandas(_pair_stats(columns, shift),
                                ", ".join(f"{n} array<double>" for n in names))
    cells = parts.select(F.posexplode(F.arrays_zip(*names)).alias("pos", "s"))
    sums = cells.groupBy("pos").agg(
        F.sum("s.n").alias("n"), F.sum("s.sa").alias("sa"), F.sum("s.saa").alias("saa"),
        F.sum("s.sab").alias("sab"), F.min("s.mn").alias("mn"), F.max("s.mx").alias("mx"))
    sums = sums.select((F.col("pos") / k).cast("int").alias("a"), (F.col("pos") % k).alias("b"),
                       "n", "sa", "saa", "sab", "mn", "mx")
    other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("sa").alias("sb"),
                        F.col("saa").alias("sbb"), F.col("mn").alias("mn_b"),
                        F.col("mx").alias("mx_b"))
    j = sums.join(other, ["a", "b"])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varying = (F.col("mn") < F.col("mx")) & (F.col("mn_b") < F.col("mx_b"))
    raw = F.try_divide(cov, F.sqrt(va * vb))
    r = F.when((n >= 2) & varying,
               F.when(F.col("a") == F.col("b"), F.lit(1.0))
               .otherwise(F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))))
    # Mirror the upper triangle so both orders carry the identical value.
    upper = j.where(F.col("a") <= F.col("b")).select("a", "b", r.alias("r"))
    both = upper.unionByName(upper.where(F.col("a") < F.col("b"))
                             .select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    lookup = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, name string")
    return (both.join(F.broadcast(lookup.withColumnRenamed("i", "a")
                                  .withColumnRenamed("name", "col_a")), "a")
            .join(F.broadcast(lookup.withColumnRenamed("i", "b")
                              .withColumnRenamed("name", "col_b")), "b")
            .select("col_a", "col_b", "r"))


def collinear_pairs(df: DataFrame, threshold: float = 0.60, high: float = 0.85,
                    columns: list[str] | None = None) -> DataFrame:
    """Unordered column pairs with |r| above ``threshold``, graded and ranked."""
    columns = columns or numeric_columns(df.schema, exclude=(LABEL,))
    order = _column_list(df.sparkSession, columns)
    corr = correlation_matrix(df, columns)
    corr = (corr.join(F.broadcast(order.withColumnRenamed("column", "col_a")
                                  .withColumnRenamed("_pos", "_pa")), "col_a")
            .join(F.broadcast(order.withColumnRenamed("column", "col_b")
                              .withColumnRenamed("_pos", "_pb")), "col_b"))
    picked = corr.where((F.col("_pa") < F.col("_pb")) & (F.abs("r") > threshold))
    rank = Window.orderBy(F.abs("r").desc(), "col_a", "col_b")
    return picked.select(
        "col_a", "col_b", "r", F.abs("r").alias("abs_r"),
        F.when(F.abs("r") > high, "high").otherwise("moderate").alias("risk"),
        F.row_number().over(rank).cast("int").alias("rank"))


# -- outliers and group statistics -------------------------------------------

def iqr_fences(df: DataFrame, columns: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """``column, q1, q3, lower, upper``; the lower fence never goes below 0."""
    columns = columns or HEAVY_COUNTERS
    q = exact_quantiles(unpivot_columns(df, columns), ["column"], {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("column", "q1", "q3",
                    F.greatest(F.col("q1") - k * iqr, F.lit(0.0)).alias("lower"),
                    (F.col("q3") + k * iqr).alias("upper"))


def iqr_outliers(df: DataFrame, columns: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Fences plus the count and share of values strictly outside them."""
    columns = columns or HEAVY_COUNTERS
    fences = iqr_fences(df, columns, k)
    long = unpivot_columns(df, columns).where(F.col("value").isNotNull())
    counts = (long.join(F.broadcast(fences), "column")
              .groupBy("column")
              .agg(F.count_if((F.col("value") < F.col("lower"))
                              | (F.col("value") > F.col("upper"))).alias("outliers"),
                   F.count(F.lit(1)).alias("_n")))
    order = _column_list(df.sparkSession, columns)
    # A column without values keeps its row, with null fences and no outliers.
    return (F.broadcast(order).join(fences, "column", "left").join(counts, "column", "left").orderBy("_pos")
            .select("column", "q1", "q3", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    round_half_even(F.col("outliers") / F.col("_n"), 4).alias("outlier_share")))


def flag_outliers(df: DataFrame, columns: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """The input rows with one boolean ``<column>_outlier`` flag per column."""
    columns = columns or HEAVY_COUNTERS
    fences = iqr_fences(df, columns, k)
    wide = fences.groupBy().pivot("column", columns).agg(
        F.first(F.struct("lower", "upper")))
    wide = wide.select(*[F.col(c).alias(f"_f_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(wide))
    flags = {f"{c}_outlier": (F.col(c) < F.col(f"_f_{c}.lower"))
             | (F.col(c) > F.col(f"_f_{c}.upper")) for c in columns}
    return joined.withColumns(flags).drop(*[f"_f_{c}" for c in columns])


def group_stats(df: DataFrame, columns: list[str] | None = None, by: str = LABEL) -> DataFrame:
    """Per group and column: n, mean, sample and population std, median, q1, q3."""
    columns = columns or ["language_entropy", "has_tests_pct", "has_readme_pct", "has_ci_pct"]
    long = unpivot_columns(df, columns, ids=[by])
    moments = long.groupBy(by, "column").agg(
        F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_sample"),
        F.stddev_pop("value").alias("std_population"))
    q = exact_quantiles(long, [by, "column"], {"median": 0.5, "q1": 0.25, "q3": 0.75})
    return moments.join(q, [by, "column"], "left").select(
        F.col(by).cast("int").alias(by), "column", "n", "mean", "std_sample", "std_population",
        "median", "q1", "q3")


def class_gap(df: DataFrame, columns: list[str] | None = None, by: str = LABEL) -> DataFrame:
    """Per column: the mean of each tier side by side and expert / max(beginner, 0.001)."""
    columns = columns or ["has_tests_pct", "has_readme_pct", "has_ci_pct"]
    long = unpivot_columns(df, columns, ids=[by])
    means = (long.groupBy("column").pivot(by, [0, 1, 2]).agg(F.avg("value")))
    order = _column_list(df.sparkSession, columns)
    return (means.join(F.broadcast(order), "column").orderBy("_pos").select(
        "column", F.col("0").alias("mean_beginner"), F.col("1").alias("mean_intermediate"),
        F.col("2").alias("mean_expert"),
        (F.col("2") / F.greatest(F.col("0"), F.lit(0.001))).alias("ratio")))


def growth_report(df: DataFrame, by: str = LABEL,
                  column: str = "activity_decay_lambda") -> DataFrame:
    """Per tier: mean decay rate, % growing (lambda < 0), % stable (|lambda| < 0.02)."""
    lam = F.col(column)
    n = F.count(F.lit(1))
    return df.groupBy(by).agg(
        F.avg(lam).alias("mean_lambda"),
        (F.lit(100.0) * F.count_if(lam < 0) / n).alias("pct_growing"),
        (F.lit(100.0) * F.count_if(F.abs(lam) < 0.02) / n).alias("pct_stable")) \
        .select(F.col(by).cast("int").alias(by), "mean_lambda", "pct_growing", "pct_stable")


# -- tokens, histograms, z-scores --------------------------------------------

def top_tokens(df: DataFrame, column: str = "languages_used", k: int = 10,
               null_token: str = "nan") -> DataFrame:
    """The k most frequent comma-list tokens; ties by code point; every occurrence counts."""
    tokens = df.select(F.explode(F.split(F.coalesce(F.col(column), F.lit(null_token)), ","))
                       .alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("token")).limit(k)
    rank = Window.orderBy(F.col("count").desc(), F.col("token"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "token",
                      F.col("count").cast("long"))


def histogram(df: DataFrame, value: Column | None = None, by: str = LABEL,
              bins: int = 30) -> DataFrame:
    """Equal-width bins over each group's own range; the last bin holds the maximum.

    Every group gets all ``bins`` rows, empty ones with count 0.
    """
    v = value if value is not None else ln1p("total_commits")
    return _binned(df.select(F.col(by).alias("_g"), v.alias("_v")), bins) \
        .select(F.col("_g").cast("int").alias(by), "bin", "lower", "upper", "count")


def _binned(vals: DataFrame, bins: int) -> DataFrame:
    """``_g, bin, lower, upper, count`` of the non-null values ``_v`` of each group ``_g``."""
    vals = vals.where(F.col("_v").isNotNull())
    ranges = vals.groupBy("_g").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("w", width)
    idx = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)))
    counts = (vals.join(F.broadcast(ranges), "_g")
              .groupBy("_g", idx.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.crossJoin(F.broadcast(vals.sparkSession.range(bins)
                                        .select(F.col("id").cast("int").alias("bin"))))
    return (grid.join(counts, ["_g", "bin"], "left")
            .select("_g", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


NORMAL_FIT_COLUMNS = ["total_commits", "stars_received", "pull_requests_merged", "language_entropy",
                      "has_readme_pct", "commit_trend_slope"]


def normal_fit(df: DataFrame, columns: list[str] | None = None, bins: int = 55) -> DataFrame:
    """Log-scaled distribution of key signals next to a fitted normal curve, by bin.

    ``expected`` is the number of values that the curve puts in the bin; it is null
    for a column with a single distinct value.
    """
    columns = columns or NORMAL_FIT_COLUMNS
    vals = (df.select(*[nan_to_null(ln1p(c)).alias(c) for c in columns])
            .unpivot([], columns, "_g", "_v").where("_v is not null"))
    fitted = vals.groupBy("_g").agg(F.count("_v").alias("n"), F.avg("_v").alias("mean"),
                                    F.stddev_samp("_v").alias("sd"))
    width = F.col("upper") - F.col("lower")
    z = F.try_divide((F.col("lower") + F.col("upper")) / 2 - F.col("mean"), F.col("sd"))
    density = F.try_divide(F.exp(-z * z / 2), F.col("sd") * math.sqrt(2 * math.pi))
    return _binned(vals, bins).join(F.broadcast(fitted), "_g").select(
        F.col("_g").alias("column"), "bin", "lower", "upper", "count",
        (F.col("n") * width * density).alias("expected"))


def zscore(df: DataFrame, column: str = "total_commits",
           ids: tuple[str, ...] = ("developer_id", "captured_at")) -> DataFrame:
    """(x - mean) / (sample std + 1e-9) against the whole table, 3 places."""
    stats = df.agg(F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s"))
    return df.crossJoin(F.broadcast(stats)).select(
        *ids, column,
        round_half_even((F.col(column) - F.col("_m")) / (F.col("_s") + 1e-9), 3).alias("z"))


# -- linear association ------------------------------------------------------

def _betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 300) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b) by its continued fraction (Lentz)."""
    from math import lgamma
    out = np.full(x.shape, np.nan)
    for i in range(len(x)):
        ai, bi, xi = float(a[i]), float(b[i]), float(x[i])
        if not np.isfinite(xi) or not np.isfinite(ai) or not np.isfinite(bi):
            continue
        if xi <= 0.0:
            out[i] = 0.0
            continue
        if xi >= 1.0:
            out[i] = 1.0
            continue
        swap = xi > (ai + 1.0) / (ai + bi + 2.0)
        if swap:
            ai, bi, xi = bi, ai, 1.0 - xi
        lbeta = lgamma(ai + bi) - lgamma(ai) - lgamma(bi)
        front = np.exp(lbeta + ai * np.log(xi) + bi * np.log1p(-xi)) / ai
        tiny = 1e-300
        f, c, d = 1.0, 1.0, 0.0
        for m in range(iters + 1):
            if m == 0:
                num = 1.0
            elif m % 2 == 0:
                k = m // 2
                num = k * (bi - k) * xi / ((ai + 2 * k - 1) * (ai + 2 * k))
            else:
                k = (m - 1) // 2
                num = -(ai + k) * (ai + bi + k) * xi / ((ai + 2 * k) * (ai + 2 * k + 1))
            d = 1.0 + num * d
            d = tiny if abs(d) < tiny else d
            d = 1.0 / d
            c = 1.0 + num / c
            c = tiny if abs(c) < tiny else c
            f *= c * d
            if abs(1.0 - c * d) < 1e-15:
                break
        val = front * (f - 1.0)
        out[i] = 1.0 - val if swap else val
    return out


def student_t_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided p-value of Student's t: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, np.full(t.shape, 0.5), x)


@F.pandas_udf(T.DoubleType())
def _t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan),
                                           dof.to_numpy(dtype=float, na_value=np.nan)))


def linear_association(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r, two-sided p, least-squares line of y on x, and a strength label.

    One aggregation over the complete pairs; the p-value is evaluated on the
    single resulting row.
    """
    both = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
    s = both.agg(F.count(F.lit(1)).alias("n"), pearson_r(xs, ys).alias("r"),
                 slope.alias("slope"), F.avg(xs).alias("mx"), F.avg(ys).alias("my"),
                 (F.min(xs) < F.max(xs)).alias("varying"))
    s = s.withColumn("icpt", F.col("my") - F.col("slope") * F.col("mx"))
    ok = (F.col("n") >= 3) & F.col("varying")
    r = F.when(ok, F.col("r"))
    t = r * F.sqrt(F.try_divide(F.col("n") - 2, F.lit(1.0) - r * r))
    p = F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(_t_pvalue(t, F.col("n") - 2))
    return s.select(
        F.col("n").cast("long"), r.alias("r"), F.when(r.isNotNull(), p).alias("p_value"),
        F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("icpt")).alias("intercept"),
        F.when(r > 0.5, "strong").when(r > 0.3, "moderate").otherwise("weak").alias("strength"))


# -- SQL statements of the same profiles, used to test the operators ---------

EVENT_COLUMNS = ["event_id", "developer_id", "repo_id", "event_type", "committed_at",
                 "ingested_at", "additions", "deletions", "language", "message"]
EXTERNAL_COLUMNS = ["login", "user_id", "account_age_days", "account_age_years",
                    "total_commit_count_estimate", "active_days_last_90", "public_repos",
                    "pr_review_events", "issue_comment_events", "total_stars_received",
                    "languages_list", "has_readme_ratio", "forked_repos", "original_repos",
                    "has_bio", "has_company", "has_location", "has_blog", "bio_length",
                    "avg_repo_size_kb"]
PROFILE_NUMERIC = numeric_columns(PROFILE_SCHEMA)
PROFILE_NUMERIC_NO_LABEL = numeric_columns(PROFILE_SCHEMA, exclude=(LABEL,))


def _quality_sql(table: str, key: str, columns: list[str]) -> str:
    nulls = " + ".join(f"count(*) - count({c})" for c in columns)
    return (f"SELECT '{table}' AS table_name, count(*)::BIGINT AS rows, "
            f"{len(columns)}::INTEGER AS columns, ({nulls})::BIGINT AS null_cells, "
            f"(count(*) - count(DISTINCT {key}))::BIGINT AS duplicate_keys, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT "
            f"AS duplicate_rows FROM {table}")


def _long_sql(columns: list[str], ids: str = "") -> str:
    casts = ", ".join(f"{c}::DOUBLE AS {c}" for c in columns)
    names = ", ".join(columns)
    sel = f"{ids}, " if ids else ""
    return (f"(SELECT * FROM (SELECT {sel}{casts} FROM developer_profiles) "
            f"UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ({names})))")


def _order_sql(columns: list[str]) -> str:
    rows = ", ".join(f"('{c}', {i})" for i, c in enumerate(columns))
    return f"(VALUES {rows}) AS o(\"column\", pos)"


def _r(e: str, places: int) -> str:
    return f"round_even(({e}) * {10.0 ** places}, 0) / {10.0 ** places}"


QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality_sql("developer_profiles", "developer_id", [f.name for f in PROFILE_SCHEMA.fields]),
    _quality_sql("commit_events", "event_id", EVENT_COLUMNS),
    _quality_sql("external_users", "user_id", EXTERNAL_COLUMNS),
])

DESCRIBE_COLUMNS_SQL = f"""
SELECT l."column", count(value)::BIGINT AS count, {_r("avg(value)", 3)} AS mean,
  {_r("stddev_samp(value)", 3)} AS std, {_r("min(value)", 3)} AS min,
  {_r("quantile_cont(value, 0.25)", 3)} AS q25, {_r("quantile_cont(value, 0.5)", 3)} AS q50,
  {_r("quantile_cont(value, 0.75)", 3)} AS q75, {_r("max(value)", 3)} AS max
FROM {_long_sql(PROFILE_NUMERIC)} l
GROUP BY l."column"
"""

SKEWNESS_REPORT_SQL = f"""
WITH s AS (
  SELECT "column", {_r("skewness(value)", 3)} AS skewness, {_r("kurtosis(value)", 3)} AS kurtosis
  FROM {_long_sql(PROFILE_NUMERIC_NO_LABEL)} GROUP BY "column"
)
SELECT "column", skewness, kurtosis,
  CASE WHEN abs(skewness) > 2 THEN 'log1p' ELSE 'none' END AS recommendation,
  row_number() OVER (ORDER BY skewness DESC NULLS LAST, "column")::INTEGER AS rank
FROM s
"""

LOG_TRANSFORM_EFFECT_SQL = f"""
SELECT "column", {_r("skewness(value)", 3)} AS skew_before,
  {_r("skewness(ln(1.0 + value))", 3)} AS skew_after,
  CASE WHEN abs(skewness(ln(1.0 + value))) < 1 THEN 'fixed' ELSE 'improved' END AS verdict
FROM {_long_sql(LOG_COUNTERS)} GROUP BY "column"
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT 'developer_tier' AS attribute, developer_tier::VARCHAR AS value, count(*)::BIGINT AS rows,
  {_r("count(*) / (SELECT count(*) FROM developer_profiles)", 4)} AS share
FROM developer_profiles GROUP BY developer_tier
UNION ALL
SELECT 'profile_type', profile_type, count(*)::BIGINT,
  {_r("count(*) / (SELECT count(*) FROM developer_profiles)", 4)}
FROM developer_profiles GROUP BY profile_type
"""

GINI_IMPURITY_SQL = f"""
WITH c AS (SELECT developer_tier, count(*) AS c FROM developer_profiles GROUP BY 1)
SELECT sum(c)::BIGINT AS rows, count(*)::INTEGER AS classes,
  {_r("1 - sum(c * c) / (sum(c)::DOUBLE * sum(c))", 4)} AS gini,
  (1 - sum(c * c) / (sum(c)::DOUBLE * sum(c))) > 0.6 AS balanced
FROM c
"""


def _correlation_sql(columns: list[str]) -> str:
    return f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM developer_profiles),
long AS (
  SELECT * FROM (SELECT rid, {", ".join(f"{c}::DOUBLE AS {c}" for c in columns)} FROM base)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ({", ".join(columns)}))
), pairs AS (
  SELECT a."column" AS col_a, b."column" AS col_b, a.value AS x, b.value AS y
  FROM long a JOIN long b USING (rid)
), r AS (
  SELECT col_a, col_b,
    CASE WHEN col_a = col_b THEN
           CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0 THEN 1.0 END
         ELSE CASE WHEN isnan(corr(x, y)) THEN NULL ELSE corr(x, y) END END AS r
  FROM pairs GROUP BY col_a, col_b
)"""


CORRELATION_MATRIX_SQL = _correlation_sql(PROFILE_NUMERIC_NO_LABEL) + \
    "\nSELECT col_a, col_b, r FROM r"

COLLINEAR_PAIRS_SQL = _correlation_sql(PROFILE_NUMERIC_NO_LABEL) + f"""
, picked AS (
  SELECT col_a, col_b, r FROM r
  JOIN {_order_sql(PROFILE_NUMERIC_NO_LABEL)} ON o."column" = r.col_a
  JOIN {_order_sql(PROFILE_NUMERIC_NO_LABEL).replace(" AS o(", " AS p(")} ON p."column" = r.col_b
  WHERE o.pos < p.pos AND abs(r) > 0.6
)
SELECT col_a, col_b, r, abs(r) AS abs_r,
  CASE WHEN abs(r) > 0.85 THEN 'high' ELSE 'moderate' END AS risk,
  row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b)::INTEGER AS rank
FROM picked
"""

IQR_OUTLIERS_SQL = f"""
WITH l AS (SELECT * FROM {_long_sql(HEAVY_COUNTERS)} WHERE value IS NOT NULL),
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY 1
), f AS (
  SELECT "column", q1, q3, greatest(q1 - 3 * (q3 - q1), 0.0) AS lower, q3 + 3 * (q3 - q1) AS upper
  FROM q
)
SELECT f."column", q1, q3, lower, upper,
  count(*) FILTER (WHERE value < lower OR value > upper)::BIGINT AS outliers,
  {_r("count(*) FILTER (WHERE value < lower OR value > upper) / count(*)", 4)} AS outlier_share
FROM f JOIN l USING ("column") GROUP BY ALL
"""

GROUP_STATS_SQL = f"""
SELECT developer_tier::INTEGER AS developer_tier, "column", count(value)::BIGINT AS n,
  avg(value) AS mean, stddev_samp(value) AS std_sample, stddev_pop(value) AS std_population,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.75) AS q3
FROM {_long_sql(["language_entropy", "has_tests_pct", "has_readme_pct", "has_ci_pct"],
                "developer_tier")}
GROUP BY ALL
"""

CLASS_GAP_SQL = f"""
SELECT "column",
  avg(value) FILTER (WHERE developer_tier = 0) AS mean_beginner,
  avg(value) FILTER (WHERE developer_tier = 1) AS mean_intermediate,
  avg(value) FILTER (WHERE developer_tier = 2) AS mean_expert,
  avg(value) FILTER (WHERE developer_tier = 2)
    / greatest(avg(value) FILTER (WHERE developer_tier = 0), 0.001) AS ratio
FROM {_long_sql(["has_tests_pct", "has_readme_pct", "has_ci_pct"], "developer_tier")}
GROUP BY 1
"""

GROWTH_REPORT_SQL = """
SELECT developer_tier::INTEGER AS developer_tier, avg(activity_decay_lambda) AS mean_lambda,
  100.0 * count(*) FILTER (WHERE activity_decay_lambda < 0) / count(*) AS pct_growing,
  100.0 * count(*) FILTER (WHERE abs(activity_decay_lambda) < 0.02) / count(*) AS pct_stable
FROM developer_profiles GROUP BY 1
"""

TOP_TOKENS_SQL = """
WITH t AS (
  SELECT unnest(string_split(coalesce(languages_used, 'nan'), ',')) AS token
  FROM developer_profiles
), c AS (SELECT token, count(*) AS count FROM t GROUP BY 1)
SELECT row_number() OVER (ORDER BY count DESC, token COLLATE "C")::INTEGER AS rank, token,
  count::BIGINT AS count
FROM c ORDER BY count DESC, token COLLATE "C" LIMIT 10
"""

HISTOGRAM_SQL = """
WITH v AS (
  SELECT developer_tier, ln(1.0 + total_commits) AS v FROM developer_profiles
  WHERE total_commits IS NOT NULL
), r AS (
  SELECT developer_tier, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w
  FROM v GROUP BY 1
), b AS (
  SELECT developer_tier,
    (CASE WHEN w = 0 THEN 0 ELSE least(floor((v - lo) / w), 29) END)::INTEGER AS bin
  FROM v JOIN r USING (developer_tier)
), c AS (SELECT developer_tier, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT r.developer_tier::INTEGER AS developer_tier, g.bin::INTEGER AS bin,
  lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(cnt, 0)::BIGINT AS count
FROM r CROSS JOIN (SELECT range AS bin FROM range(30)) g
LEFT JOIN c ON c.developer_tier = r.developer_tier AND c.bin = g.bin
"""

ZSCORE_SQL = f"""
SELECT developer_id, captured_at, total_commits,
  {_r("(total_commits - (SELECT avg(total_commits) FROM developer_profiles)) / "
      "((SELECT stddev_samp(total_commits) FROM developer_profiles) + 1e-9)", 3)} AS z
FROM developer_profiles
"""


NORMAL_FIT_SQL = f"""
WITH x AS (
  SELECT * FROM (SELECT {", ".join(f"{c}::DOUBLE AS {c}" for c in NORMAL_FIT_COLUMNS)} FROM developer_profiles)
  UNPIVOT (x FOR col IN ({", ".join(NORMAL_FIT_COLUMNS)}))
), v AS (
  SELECT col, ln(1.0 + x) AS v FROM (SELECT * FROM x WHERE x > -1 AND NOT isnan(x))
), r AS (
  SELECT col, min(v) AS lo, (max(v) - min(v)) / 55.0 AS w, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd
  FROM v GROUP BY col
), c AS (
  SELECT col, (CASE WHEN w = 0 THEN 0 ELSE least(floor((v - lo) / w), 54) END)::INTEGER AS bin, count(*) AS cnt
  FROM v JOIN r USING (col) GROUP BY ALL
)
SELECT r.col AS "column", g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
  coalesce(cnt, 0)::BIGINT AS count,
  CASE WHEN sd > 0 THEN n * w * exp(-(((lo + (g.bin + 0.5) * w - mean) / sd) ** 2) / 2) / (sd * sqrt(2 * pi())) END
    AS expected
FROM r CROSS JOIN (SELECT range AS bin FROM range(55)) g
LEFT JOIN c ON c.col = r.col AND c.bin = g.bin
"""
