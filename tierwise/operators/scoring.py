"""Scoring: absolute dimensions, composite score and tier, batch percentiles,
probability decoding and the blended 0-100 score."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.columns import clip, ln1p, round_half_even
from tierwise.operators.dedup import dedup_profiles
from tierwise.operators.ranking import (
    average_tie_pct,
    exact_quantiles,
    percentile_rank_long,
    value_counts_with_offsets,
)
from tierwise.schema import (
    DEFAULT_TIER_CUTS,
    DIMENSION_WEIGHTS,
    LABEL,
    PERCENTILE_DIMENSION_FEATURES,
    PROB_COLUMNS,
    TIER_MIDPOINTS,
    TIER_NAMES,
)

# Weights of the batch-percentile dimensions, in the same order as DIMENSION_WEIGHTS.
PERCENTILE_WEIGHTS = dict(zip(PERCENTILE_DIMENSION_FEATURES, DIMENSION_WEIGHTS.values()))

# Decimal places on which batch-percentile ties are detected.
TIE_PLACES = 13

# Soft-vote weights of the ensemble members.
DEFAULT_VOTE_WEIGHTS = {"gbm": 3.0, "mlp": 2.0, "svm_rbf": 2.0}


# -- absolute dimensions and composite score ---------------------------------

def dimension_columns() -> dict[str, Column]:
    """Five 0-1 behavioural dimensions from raw counters; any null input gives null."""
    tc = F.col("total_commits")
    flags = F.col("has_bio") + F.col("has_company") + F.col("has_location") + F.col("has_blog")
    return {
        "proof_of_work": clip(
            0.30 * ln1p(tc) / 10 + 0.20 * ln1p("stars_received") / 8
            + 0.20 * ln1p("pull_requests_merged") / 7 + 0.15 * ln1p("issues_closed") / 7
            + 0.15 * F.col("commits_last_90d") / (tc + 1), 0, 1),
        "skill_genome": clip(0.5 * F.col("language_entropy") / 3
                             + 0.3 * F.col("language_count") / 15
                             + 0.2 * F.col("framework_count") / 10, 0, 1),
        "execution_pattern": (0.4 * F.col("has_tests_pct") + 0.3 * F.col("has_readme_pct")
                              + 0.3 * F.col("has_ci_pct")).cast("double"),
        "thinking_blueprint": clip(0.4 * F.col("languages_per_repo_avg") / 4 + 0.15 * flags,
                                   0, 1),
        "growth_signature": clip(0.5 + F.col("commit_trend_slope") / 10
                                 - F.col("activity_decay_lambda") / 2, 0, 1),
    }


def absolute_dimensions(profiles: DataFrame,
                        ids: tuple[str, ...] = ("developer_id", "captured_at")) -> DataFrame:
    """One row per input row: ids and the five dimension scores (unrounded)."""
    dims = dimension_columns()
    return profiles.select(*ids, *[c.alias(n) for n, c in dims.items()])


def composite_score(weights: dict[str, float] | None = None) -> Column:
    """clip(sum of weight * dimension, 0, 1) rounded half-even to 4 places."""
    weights = weights or DIMENSION_WEIGHTS
    total = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return round_half_even(clip(total, 0, 1), 4)


def tier_of(score: Column, cuts: tuple[float, float] = DEFAULT_TIER_CUTS) -> Column:
    """Below low 0, below high 1, otherwise 2; a null score gives null."""
    low, high = cuts
    return (F.when(score.isNull(), F.lit(None))
            .when(score < low, 0).when(score < high, 1).otherwise(2)).cast("int")


def tier_name(tier: Column) -> Column:
    names = F.array(*[F.lit(n) for n in TIER_NAMES])
    return F.when(tier.isNotNull(), F.element_at(names, tier + 1))


def composite_score_tier(profiles: DataFrame, cuts: tuple[float, float] = DEFAULT_TIER_CUTS,
                         weights: dict[str, float] | None = None,
                         ids: tuple[str, ...] = ("developer_id", "captured_at")) -> DataFrame:
    """Composite dna_score, tier and tier name per input row."""
    dims = absolute_dimensions(profiles, ids)
    scored = dims.select(*ids, composite_score(weights).alias("dna_score"))
    return scored.select(*ids, "dna_score", tier_of(F.col("dna_score"), cuts).alias("tier"),
                         tier_name(tier_of(F.col("dna_score"), cuts)).alias("tier_name"))


def tier_summary(profiles: DataFrame,
                 cuts: tuple[float, float] = DEFAULT_TIER_CUTS) -> DataFrame:
    """Score each developer's first snapshot and summarise every tier (null tier included)."""
    first = dedup_profiles(profiles)
    scored = composite_score_tier(first, cuts, ids=("developer_id", LABEL))
    stats = scored.groupBy("tier").agg(
        F.count(F.lit(1)).cast("long").alias("developers"),
        F.avg("dna_score").alias("mean_score"), F.stddev_samp("dna_score").alias("std_score"),
        F.min("dna_score").alias("min_score"), F.max("dna_score").alias("max_score"),
        F.avg((F.col(LABEL) == F.col("tier")).cast("double")).alias("labelled_share"))
    med = exact_quantiles(scored.select("tier", F.col("dna_score").alias("value")),
                          ["tier"], {"median_score": 0.5}).withColumnRenamed("tier", "_mt")
    return stats.join(med, stats["tier"].eqNullSafe(F.col("_mt")), "left").select(
        "tier", "developers", "mean_score", "std_score", "median_score", "min_score",
        "max_score", F.when(stats["tier"].isNotNull(), F.col("labelled_share"))
        .alias("labelled_share"))


# -- batch percentile ranks ---------------------------------------------------

def percentile_rank_rows(profiles: DataFrame, column: str = "total_commits",
                         ids: tuple[str, ...] = ("developer_id", "captured_at")) -> DataFrame:
    """Average-tie percentile rank of ``column`` for every row of the table."""
    ranks = percentile_rank_long(profiles.select(F.col(column).alias("value")), [], "value")
    return (profiles.select(*ids, column)
            .join(ranks, F.col(column) == F.col("value"), "left")
            .select(*ids, column, "pct"))


def _weighted_dimensions() -> Column:
    """Raw score: the dimensions' means times their weights."""
    return sum((F.lit(float(w)) * F.col(dim) for dim, w in PERCENTILE_WEIGHTS.items()), F.lit(0.0))


def _dimension_means(long_pct: DataFrame, key: str) -> DataFrame:
    aggs = []
    for dim, feats in PERCENTILE_DIMENSION_FEATURES.items():
        aggs.append(F.avg(F.when(F.col("feature").isin(feats), F.col("pct"))).alias(dim))
    grouped = long_pct.groupBy(key).agg(*aggs)
    return grouped.select(key, *PERCENTILE_DIMENSION_FEATURES, _weighted_dimensions().alias("raw_score"))


def _percentile_features() -> list[str]:
    seen: list[str] = []
    for feats in PERCENTILE_DIMENSION_FEATURES.values():
        seen += [f for f in feats if f not in seen]
    return seen


def percentile_dimensions(features: DataFrame, key: str = "developer_id") -> DataFrame:
    """Mean exact batch percentile of each dimension's features and the weighted raw score.

    Features are ranked in long format (feature, value) through the bucketed
    rank helper, joined back on (feature, value) and averaged per developer.
    """
    names = _percentile_features()
    # Ties are taken on values rounded to 13 decimals, so that mathematically
    # equal features computed along different floating-point paths tie.
    long = (features.select(key, *[F.round(F.col(c).cast("double"), TIE_PLACES).alias(c)
                                   for c in names])
            .unpivot([key], names, "feature", "value"))
    ranks = percentile_rank_long(long, ["feature"], "value")
    with_pct = long.join(ranks, ["feature", "value"], "left")
    return _dimension_means(with_pct, key)


def _sketch_points(m: int) -> list[float]:
    return [(j + 0.5) / m for j in range(m)]


def approx_percentile_dimensions(features: DataFrame, key: str = "developer_id",
                                 points: int = 1000, accuracy: int = 100000) -> DataFrame:
    """As :func:`percentile_dimensions` with sketch-based percentiles.

    Each feature gets ``points`` quantiles from a mergeable sketch (rank error
    <= n/accuracy). A value's percentile is
    (#points below + #points at or below) / (2 * points) + 1 / (2n),
    found by binary search in a vectorised pandas UDF; the error is at most
    about 1/points, equal values get equal percentiles and the map is monotone.
    Only the fixed-size sketch reaches the driver.
    """
    names = _percentile_features()
    probs = _sketch_points(points)
    sk = features.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                        for c in names]).collect()[0]
    n = float(sk["_n"])
    cols = [F.col(key)]
    for c in names:
        sketch = np.asarray(sk[c] or [], dtype=float)
        cols.append(_approx_pct_udf(sketch, n)(F.col(c).cast("double")).alias(c))
    # All percentiles of a developer are in one row, so their means need no shuffle.
    means = [F.try_divide(sum((F.coalesce(f, F.lit(0.0)) for f in of), F.lit(0.0)),
                          sum((F.col(f).isNotNull().cast("int") for f in of), F.lit(0))).alias(dim)
             for dim, of in PERCENTILE_DIMENSION_FEATURES.items()]
    return (features.select(*cols).select(key, *means)
            .select(key, *PERCENTILE_DIMENSION_FEATURES, _weighted_dimensions().alias("raw_score")))


def _approx_pct_udf(sketch: np.ndarray, n: float):
    m = float(len(sketch))

    @F.pandas_udf(T.DoubleType())
    def pct(v: pd.Series) -> pd.Series:
        x = v.to_numpy(dtype=float, na_value=np.nan)
        if m == 0:
            return pd.Series(np.full(len(x), np.nan))
        lo = np.searchsorted(sketch, x, side="left")
        hi = np.searchsorted(sketch, x, side="right")
        out = np.clip((lo + hi) / (2.0 * m) + 1.0 / (2.0 * n), 0.0, 1.0)
        out[np.isnan(x)] = np.nan
        return pd.Series(out)
    return pct


# -- probabilities ------------------------------------------------------------

def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three values, the lowest index on ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)).cast("int")


def decode_probabilities(predictions: DataFrame,
                         ids: tuple[str, ...] = ("developer_id", "model")) -> DataFrame:
    """Tier, tier name, confidence and probabilities rounded to 3 places."""
    p = [F.col(c) for c in PROB_COLUMNS]
    tier = argmax3(*p)
    return predictions.select(
        *ids, tier.alias("tier"), tier_name(tier).alias("tier_name"),
        round_half_even(F.greatest(*p), 3).alias("confidence"),
        *[round_half_even(c, 3).alias(c) for c in PROB_COLUMNS])


def soft_vote(predictions: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of member probabilities for developers that every member scored.

    One grouped aggregation per developer (no self-joins): weighted sums per
    class, the number of members seen and the actual tier.
    """
    weights = weights or DEFAULT_VOTE_WEIGHTS
    total = float(sum(weights.values()))
    members = predictions.where(F.col("model").isin(list(weights)))
    w = F.col("model")
    wexpr = None
    for name, value in weights.items():
        wexpr = (F.when(w == name, F.lit(float(value))) if wexpr is None
                 else wexpr.when(w == name, F.lit(float(value))))
    members = members.withColumn("_w", wexpr)
    agg = members.groupBy("developer_id").agg(
        F.count_distinct("model").alias("_members"), F.max("actual").alias("actual"),
        *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in PROB_COLUMNS])
    voted = agg.where(F.col("_members") == len(weights)).select(
        "developer_id", F.col("actual").cast("int"),
        *[(F.col(c) / total).alias(c) for c in PROB_COLUMNS])
    return voted.withColumn("predicted", argmax3(*[F.col(c) for c in PROB_COLUMNS]))


def continuous_scores(probabilities: DataFrame, features: DataFrame,
                      key: str = "developer_id", exact: bool = True) -> DataFrame:
    """Blend ensemble probabilities with batch dimension percentiles into a 0-100 score.

    ``probabilities`` holds one row per scored developer (the batch) with the
    three class probabilities; ``features`` the 33 features of any developers.
    Percentiles are relative to the batch; developers without features rank with all
    features 0. dna_score = clip(65 * raw + 0.35 * tier midpoint, 0, 100), 1 place.
    """
    batch = probabilities.select(key).distinct()
    feats = batch.join(features, key, "left").fillna(0.0, subset=_percentile_features())
    dims = (percentile_dimensions(feats, key) if exact
            else approx_percentile_dimensions(feats, key))
    p = [F.col(c) for c in PROB_COLUMNS]
    tier = argmax3(*p)
    mids = F.array(*[F.lit(float(m)) for m in TIER_MIDPOINTS])
    scored = probabilities.join(dims.select(key, "raw_score"), key, "inner") \
        .withColumn("tier", tier)
    score = clip(F.lit(0.65 * 100) * F.col("raw_score")
                 + F.lit(0.35) * F.element_at(mids, F.col("tier") + 1), 0, 100)
    return scored.select(
        key, round_half_even(score, 1).alias("dna_score"), "tier",
        tier_name(F.col("tier")).alias("tier_name"),
        round_half_even(F.greatest(*p), 3).alias("confidence"),
        *[round_half_even(c, 3).alias(c) for c in PROB_COLUMNS])


def explain_scores(probabilities: DataFrame, features: DataFrame, key: str = "developer_id",
                   batch: DataFrame | None = None) -> DataFrame:
    """Points that each feature and the tier add to a developer's score against the batch average.

    Arguments are those of :func:`continuous_scores`. The mean percentile of n ranked
    values is (n + 1) / 2n whatever their ties, so it needs no second pass.
    """
    names = _percentile_features()
    points = {f: sum(65 * w / len(of) for of, w in
                     zip(PERCENTILE_DIMENSION_FEATURES.values(), PERCENTILE_WEIGHTS.values()) if f in of)
              for f in names}
    batch = probabilities.select(key).distinct()
    long = (batch.join(features.select(key, *[F.col(c).cast("double").alias(c) for c in names]), key, "left")
            .fillna(0.0, subset=names).unpivot([key], names, "component", "value")
            .withColumn("tie", F.round("value", TIE_PLACES)))
    ranks = value_counts_with_offsets(long, ["component"], "tie").select(
        "component", "tie", average_tie_pct().alias("percentile"), "n")
    worth = F.element_at(F.create_map(*[F.lit(x) for pair in points.items() for x in pair]), F.col("component"))
    of_features = (long.join(ranks, ["component", "tie"]).join(probabilities.select(key), key, "left_semi")
                   .select(key, "component", "value", "percentile",
                           (worth * (F.col("percentile") - (F.col("n") + 1) / (2 * F.col("n")))).alias("contribution")))
    tiers = probabilities.select(key, argmax3(*[F.col(c) for c in PROB_COLUMNS]).alias("tier"))
    middle = F.element_at(F.array(*[F.lit(float(m)) for m in TIER_MIDPOINTS]), F.col("tier") + 1)
    of_tiers = (tiers.crossJoin(F.broadcast(tiers.agg(F.avg(middle).alias("mean"))))
                .select(key, F.lit("tier").alias("component"), F.col("tier").cast("double").alias("value"),
                        F.lit(None).cast("double").alias("percentile"),
                        (0.35 * (middle - F.col("mean"))).alias("contribution")))
    return of_features.unionByName(of_tiers)


def score_summary(scores: DataFrame, confident: float = 0.80) -> DataFrame:
    """Per tier and overall (null tier): score range and mean, confidence share."""
    return scores.rollup("tier").agg(
        F.count(F.lit(1)).cast("long").alias("developers"),
        F.min("dna_score").alias("min_score"), F.max("dna_score").alias("max_score"),
        F.avg("dna_score").alias("mean_score"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("confidence") > confident).cast("double")).alias("share_confident")) \
        .select(F.col("tier").cast("int"), "developers", "min_score", "max_score",
                "mean_score", "mean_confidence", "share_confident")



# -- SQL statements of the same scores, used to test the operators -----------

def _clip_sql(e: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({e}) IS NULL THEN NULL ELSE least(greatest(({e}), {lo}), {hi}) END"


def _r_sql(e: str, places: int) -> str:
    return f"round_even(({e}) * {10.0 ** places}, 0) / {10.0 ** places}"


DIMENSIONS_SQL_SELECT = ",\n  ".join([
    _clip_sql("0.30 * ln(1.0 + total_commits) / 10 + 0.20 * ln(1.0 + stars_received) / 8"
              " + 0.20 * ln(1.0 + pull_requests_merged) / 7 + 0.15 * ln(1.0 + issues_closed) / 7"
              " + 0.15 * commits_last_90d / (total_commits + 1)", 0, 1) + " AS proof_of_work",
    _clip_sql("0.5 * language_entropy / 3 + 0.3 * language_count / 15"
              " + 0.2 * framework_count / 10", 0, 1) + " AS skill_genome",
    "(0.4 * has_tests_pct + 0.3 * has_readme_pct + 0.3 * has_ci_pct)::DOUBLE AS execution_pattern",
    _clip_sql("0.4 * languages_per_repo_avg / 4"
              " + 0.15 * (has_bio + has_company + has_location + has_blog)", 0, 1)
    + " AS thinking_blueprint",
    _clip_sql("0.5 + commit_trend_slope / 10 - activity_decay_lambda / 2", 0, 1)
    + " AS growth_signature",
])

ABSOLUTE_DIMENSIONS_SQL = f"""
SELECT developer_id, captured_at,
  {DIMENSIONS_SQL_SELECT}
FROM developer_profiles
"""

_SCORE_SQL = _r_sql(_clip_sql("0.30 * proof_of_work + 0.25 * skill_genome + 0.20 * execution_pattern"
                              " + 0.15 * thinking_blueprint + 0.10 * growth_signature", 0, 1), 4)


def _tier_sql(score: str) -> str:
    return (f"(CASE WHEN {score} IS NULL THEN NULL WHEN {score} < 0.33 THEN 0 "
            f"WHEN {score} < 0.6 THEN 1 ELSE 2 END)::INTEGER")


def _tier_name_sql(tier: str) -> str:
    return (f"CASE {tier} WHEN 0 THEN 'Beginner' WHEN 1 THEN 'Intermediate' "
            f"WHEN 2 THEN 'Expert' END")


COMPOSITE_SCORE_TIER_SQL = f"""
WITH d AS (SELECT developer_id, captured_at, {DIMENSIONS_SQL_SELECT} FROM developer_profiles),
s AS (SELECT developer_id, captured_at, {_SCORE_SQL} AS dna_score FROM d)
SELECT developer_id, captured_at, dna_score, {_tier_sql("dna_score")} AS tier,
  {_tier_name_sql(_tier_sql("dna_score"))} AS tier_name
FROM s
"""

TIER_SUMMARY_SQL = f"""
WITH first AS (
  SELECT * FROM developer_profiles
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
), d AS (SELECT developer_tier, {DIMENSIONS_SQL_SELECT} FROM first),
s AS (SELECT developer_tier, {_SCORE_SQL} AS dna_score FROM d),
t AS (SELECT developer_tier, dna_score, {_tier_sql("dna_score")} AS tier FROM s)
SELECT tier, count(*)::BIGINT AS developers, avg(dna_score) AS mean_score,
  stddev_samp(dna_score) AS std_score, quantile_cont(dna_score, 0.5) AS median_score,
  min(dna_score) AS min_score, max(dna_score) AS max_score,
  CASE WHEN tier IS NULL THEN NULL
       ELSE avg(CASE WHEN developer_tier = tier THEN 1.0 ELSE 0.0 END) END AS labelled_share
FROM t GROUP BY tier
"""

PERCENTILE_RANK_SQL = """
WITH v AS (
  SELECT total_commits AS v, count(*) AS c FROM developer_profiles
  WHERE total_commits IS NOT NULL GROUP BY 1
), r AS (
  SELECT v, (coalesce(sum(c) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             + (c + 1) / 2.0) / sum(c) OVER () AS pct
  FROM v
)
SELECT developer_id, captured_at, total_commits, r.pct
FROM developer_profiles LEFT JOIN r ON developer_profiles.total_commits = r.v
"""


def _percentile_dims_sql(batch_cte: str) -> str:
    names = _percentile_features()
    casts = ", ".join(f"round({c}::DOUBLE, {TIE_PLACES}) AS {c}" for c in names)
    dims = []
    for dim, feats in PERCENTILE_DIMENSION_FEATURES.items():
        fl = ", ".join(f"'{f}'" for f in feats)
        dims.append(f"avg(pct) FILTER (WHERE feature IN ({fl})) AS {dim}")
    raw = " + ".join(f"{w} * {d}" for d, w in PERCENTILE_WEIGHTS.items())
    return f"""{batch_cte},
long AS (
  SELECT * FROM (SELECT developer_id, {casts} FROM batch)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(names)}))
), vc AS (
  SELECT feature, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL
), ranks AS (
  SELECT feature, value,
    (coalesce(sum(c) OVER (PARTITION BY feature ORDER BY value
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
     + (c + 1) / 2.0) / sum(c) OVER (PARTITION BY feature) AS pct
  FROM vc
), dims AS (
  SELECT developer_id, {", ".join(dims)}
  FROM long LEFT JOIN ranks USING (feature, value) GROUP BY developer_id
), pdims AS (
  SELECT developer_id, {", ".join(PERCENTILE_DIMENSION_FEATURES)}, {raw} AS raw_score FROM dims
)"""


def _percentile_dimensions_sql() -> str:
    from tierwise.operators.features import ENGINEER_FEATURES_33_SQL
    return _percentile_dims_sql(f"WITH batch AS ({ENGINEER_FEATURES_33_SQL})") + \
        "\nSELECT * FROM pdims"


PERCENTILE_DIMENSIONS_SQL = _percentile_dimensions_sql()

DECODE_PROBABILITIES_SQL = f"""
WITH t AS (
  SELECT *, (CASE WHEN prob_beginner >= prob_intermediate AND prob_beginner >= prob_expert THEN 0
                  WHEN prob_intermediate >= prob_expert THEN 1 ELSE 2 END)::INTEGER AS tier
  FROM model_predictions
)
SELECT developer_id, model, tier, {_tier_name_sql("tier")} AS tier_name,
  {_r_sql("greatest(prob_beginner, prob_intermediate, prob_expert)", 3)} AS confidence,
  {_r_sql("prob_beginner", 3)} AS prob_beginner,
  {_r_sql("prob_intermediate", 3)} AS prob_intermediate,
  {_r_sql("prob_expert", 3)} AS prob_expert
FROM t
"""

SOFT_VOTE_CTE = """
votes AS (
  SELECT developer_id, max(actual)::INTEGER AS actual,
    sum(w * prob_beginner) / 7.0 AS prob_beginner,
    sum(w * prob_intermediate) / 7.0 AS prob_intermediate,
    sum(w * prob_expert) / 7.0 AS prob_expert
  FROM (SELECT *, CASE model WHEN 'gbm' THEN 3.0 WHEN 'mlp' THEN 2.0 ELSE 2.0 END AS w
        FROM model_predictions WHERE model IN ('gbm', 'mlp', 'svm_rbf'))
  GROUP BY developer_id HAVING count(DISTINCT model) = 3
), voted AS (
  SELECT *, (CASE WHEN prob_beginner >= prob_intermediate AND prob_beginner >= prob_expert THEN 0
                  WHEN prob_intermediate >= prob_expert THEN 1 ELSE 2 END)::INTEGER AS predicted
  FROM votes
)"""

SOFT_VOTE_SQL = f"WITH {SOFT_VOTE_CTE}\nSELECT * FROM voted"


def _scored_batch_sql() -> str:
    from tierwise.operators.features import ENGINEER_FEATURES_33_SQL
    fills = ", ".join(f"coalesce(f.{c}, 0.0) AS {c}" for c in _percentile_features())
    return (f"WITH {SOFT_VOTE_CTE}, feats AS ({ENGINEER_FEATURES_33_SQL}), "
            f"ids AS (SELECT developer_id FROM voted), "
            f"batch AS (SELECT ids.developer_id, {fills} FROM ids "
            f"LEFT JOIN feats f USING (developer_id))")


def _continuous_scoring_sql() -> str:
    batch = _scored_batch_sql()
    tier = "voted.predicted"
    score = _clip_sql(f"65.0 * raw_score + 0.35 * (CASE {tier} WHEN 0 THEN 16.5 "
                      f"WHEN 1 THEN 46.5 ELSE 83.0 END)", 0, 100)
    return _percentile_dims_sql(batch) + f"""
SELECT voted.developer_id, {_r_sql(score, 1)} AS dna_score, {tier} AS tier,
  {_tier_name_sql(tier)} AS tier_name,
  {_r_sql("greatest(prob_beginner, prob_intermediate, prob_expert)", 3)} AS confidence,
  {_r_sql("prob_beginner", 3)} AS prob_beginner,
  {_r_sql("prob_intermediate", 3)} AS prob_intermediate,
  {_r_sql("prob_expert", 3)} AS prob_expert
FROM voted JOIN pdims USING (developer_id)
"""


CONTINUOUS_SCORING_SQL = _continuous_scoring_sql()

SCORE_SUMMARY_SQL = f"""
WITH scores AS ({CONTINUOUS_SCORING_SQL})
SELECT tier, count(*)::BIGINT AS developers, min(dna_score) AS min_score,
  max(dna_score) AS max_score, avg(dna_score) AS mean_score, avg(confidence) AS mean_confidence,
  avg(CASE WHEN confidence > 0.8 THEN 1.0 ELSE 0.0 END) AS share_confident
FROM scores GROUP BY ROLLUP (tier)
"""


def _explain_scores_sql() -> str:
    worth = " + ".join(
        f"CASE WHEN feature IN ({', '.join(repr(f) for f in of)}) THEN 65.0 * {w} / {len(of)} ELSE 0 END"
        for of, w in zip(PERCENTILE_DIMENSION_FEATURES.values(), PERCENTILE_WEIGHTS.values()))
    return _percentile_dims_sql(_scored_batch_sql()) + f""", parts AS (
  SELECT developer_id, feature AS component, value, pct AS percentile, ({worth}) * pct AS part
  FROM long JOIN ranks USING (feature, value)
  UNION ALL
  SELECT developer_id, 'tier', predicted, NULL,
    0.35 * (CASE predicted WHEN 0 THEN 16.5 WHEN 1 THEN 46.5 ELSE 83.0 END)
  FROM voted
)
SELECT developer_id, component, value::DOUBLE AS value, percentile::DOUBLE AS percentile,
  (part - avg(part) OVER (PARTITION BY component))::DOUBLE AS contribution
FROM parts
"""


EXPLAIN_SCORES_SQL = _explain_scores_sql()
