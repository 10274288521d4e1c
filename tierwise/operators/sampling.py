"""Seeded, key-hashed sampling: splits, folds, balancing, label noise, row samples,
class weights and train-only standard scaling.

Every random choice is a hash of (seed, developer_id), so assignments depend
only on the seed and the key, never on row order or partitioning. Exact
per-class counts come from ranking the hash inside each class; that rank uses
the bucketed rank helper (per class, range buckets of the hash) so no class is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.dedup import row_fingerprint
from tierwise.schema import LABEL

SPLITS_70_15_15 = {"train": 0.70, "validation": 0.15, "test": 0.15}
SPLITS_80_10_10 = {"train": 0.80, "validation": 0.10, "test": 0.10}
SPLITS_80_20 = {"train": 0.80, "test": 0.20}


def key_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform value in [0, 1) from the md5 of the seed and the key columns."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c) if isinstance(c, str) else c,
                                             F.lit("\u0000")).cast("string") for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    # 13 hex digits = 52 bits, exactly representable as a double.
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def rank_within_class(df: DataFrame, label: str, h: str,
                      buckets: int = 1024) -> DataFrame:
    """Append ``_rank`` (0-based position of ``h`` within the class) and ``_n`` (class size).

    Hash values are effectively unique; rows are range-bucketed by ``h``
    inside each class, ranked inside buckets and offset by the earlier
    buckets' sizes (a small broadcast table).
    """
    b = F.least(F.floor(F.col(h) * buckets), F.lit(buckets - 1)).cast("int")
    with_b = df.withColumn("_b", b)
    totals = with_b.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    per_class = Window.partitionBy(label)
    offsets = totals.select(
        label, "_b",
        F.coalesce(F.sum("_bc").over(per_class.orderBy("_b")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bc").over(per_class).alias("_n"))
    inner = F.row_number().over(Window.partitionBy(label, "_b").orderBy(h, "developer_id")) - 1
    ranked = with_b.withColumn("_r", inner)
    return (ranked.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_r"))
            .drop("_b", "_r", "_off"))


def stratified_split(df: DataFrame, fractions: dict[str, float] | None = None,
                     seed: int = 42, label: str = LABEL, key: str = "developer_id",
                     out: str = "split") -> DataFrame:
    """Assign each row to a split so each class holds each fraction within one row.

    Rows are ordered by hash within their class and cut at cumulative
    boundaries round(n * cumulative fraction).
    """
    fractions = fractions or SPLITS_70_15_15
    ranked = rank_within_class(df.withColumn("_h", key_hash(seed, key)), label, "_h")
    names = list(fractions)
    cum, expr = 0.0, None
    for name in names[:-1]:
        cum += fractions[name]
        cut = F.round(F.col("_n") * F.lit(cum))
        expr = (F.when(F.col("_rank") < cut, F.lit(name)) if expr is None
                else expr.when(F.col("_rank") < cut, F.lit(name)))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return ranked.withColumn(out, expr).drop("_h", "_rank", "_n")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL,
                     key: str = "developer_id", out: str = "fold") -> DataFrame:
    """Fold id = hash rank within the class modulo k (sizes differ by at most one)."""
    ranked = rank_within_class(df.withColumn("_h", key_hash(seed, key)), label, "_h")
    return ranked.withColumn(out, (F.col("_rank") % k).cast("int")).drop("_h", "_rank", "_n")


def balance_classes(df: DataFrame, slack: int = 133, seed: int = 42, label: str = LABEL,
                    key: str = "developer_id") -> DataFrame:
    """Keep min(n_c, smallest class + slack) rows per class, the lowest hashes, shuffled."""
    ranked = rank_within_class(df.withColumn("_h", key_hash(seed, key)), label, "_h")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    cap = sizes.agg((F.min("_c") + slack).alias("_cap"))
    kept = ranked.crossJoin(F.broadcast(cap)).where(F.col("_rank") < F.col("_cap"))
    shuffled = kept.repartition(F.col("_h"))
    return shuffled.drop("_h", "_rank", "_n", "_cap")


def inject_label_noise(df: DataFrame, rate: float = 0.08, seed: int = 42,
                       label: str = LABEL, key: str = "developer_id",
                       out: str = "noisy_tier", classes: int = 3) -> DataFrame:
    """With probability ``rate`` move a label to one of the other classes, uniformly."""
    chosen = key_hash(seed, key) < rate
    shift = F.when(key_hash(seed + 1, key) < 0.5, 1).otherwise(2)
    moved = F.pmod(F.col(label) + shift, F.lit(classes))
    return df.withColumn(out, F.when(chosen, moved).otherwise(F.col(label)).cast("int"))


def sample_rows(df: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """``min(n, complete rows)`` complete rows without replacement, fixed by seed and content.

    Equivalent to giving every row copy an independent uniform key and keeping
    the n smallest, but skew-safe: copies are first counted by a fingerprint of
    the row (combined in each task, so a group holding a third of the table is
    one row), and each distinct row with c copies gets only its min(c, n)
    smallest keys. Those are the first order statistics of c uniforms, built
    from seeded exponentials (Renyi's representation:
    S_k = sum_{i<=k} E_i / (c - i + 1) increases with k). Whole rows are read
    only for the fingerprints drawn, which are at most n.
    """
    marks = dict(zip(("_h1", "_h2"), row_fingerprint(df)))
    marked = df.dropna().withColumns(marks)
    counted = marked.groupBy(*marks).agg(F.count(F.lit(1)).alias("_c"))

    def spacing(i: Column) -> Column:
        u = key_hash(seed, *marks, i.cast("string"))
        return -F.log1p(-u) / (F.col("_c") - i + 1).cast("double")

    keys = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("_c"), F.lit(n)).cast("int")),
        F.array().cast("array<double>"),
        lambda acc, i: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
                                             + spacing(i))))
    drawn = (counted.select(*marks, F.explode(keys).alias("_key")).orderBy("_key").limit(n)
             .groupBy(*marks).agg(F.count(F.lit(1)).cast("int").alias("_times")))
    row = F.any_value(F.struct(*df.columns)).alias("_row")
    return (marked.join(F.broadcast(drawn), list(marks)).groupBy(*marks, "_times").agg(row)
            .select("_row.*", F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """n / (classes * n_c) per class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(tot)).select(
        F.col(label).cast("int"), F.col("rows").cast("long"),
        (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


def fit_standard_scaler(train: DataFrame, features: list[str]) -> DataFrame:
    """``feature, mean, std``: mean and population std over train; std 0 becomes 1."""
    stats = train.agg(*[F.struct(F.avg(F.col(c).cast("double")).alias("mean"),
                                 F.stddev_pop(F.col(c).cast("double")).alias("std")).alias(c)
                        for c in features])
    long = stats.unpivot([], features, "feature", "s")
    return long.select("feature", F.col("s.mean").alias("mean"),
                       F.when(F.col("s.std") == 0, F.lit(1.0)).otherwise(F.col("s.std"))
                       .alias("std"))


def apply_standard_scaler(df: DataFrame, stats: DataFrame | dict[str, tuple[float, float]],
                          features: list[str]) -> DataFrame:
    """(x - mean) / std per feature with fitted statistics; other columns kept."""
    if isinstance(stats, DataFrame):
        stats = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(stats[c][0]))
                           / F.lit(stats[c][1]) for c in features})


# -- SQL statements of the same quantities, used to test the operators -------

CLASS_WEIGHTS_SQL = """
WITH first AS (
  SELECT * FROM developer_profiles
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
), c AS (SELECT developer_tier, count(*) AS rows FROM first GROUP BY 1)
SELECT developer_tier::INTEGER AS developer_tier, rows::BIGINT AS rows,
  (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight
FROM c
"""


def _standard_scale_sql() -> str:
    from tierwise.operators.features import ENGINEER_FEATURES_33_SQL
    from tierwise.schema import FEATURES_33
    casts = ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURES_33)
    return f"""
WITH f AS ({ENGINEER_FEATURES_33_SQL}),
long AS (
  SELECT * FROM (SELECT {casts} FROM f) UNPIVOT (value FOR feature IN ({", ".join(FEATURES_33)}))
)
SELECT feature, avg(value) AS mean,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS std
FROM long GROUP BY feature
"""


STANDARD_SCALE_SQL = _standard_scale_sql()
