"""How far new rows lie from the rows that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.cleaning import CLEAN_PROFILES_SQL
from tierwise.operators.features import FEATURE_SET_EXPORT_SQL, sql_features
from tierwise.schema import FEATURES_28
from tierwise.sources.external import MAP_EXTERNAL_SCHEMA_SQL


def feature_drift(reference: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Mean and deviation of each feature in both tables, the shift between them, and the
    share of new rows beyond the reference's range.

    Each table is read once; only the reference's figures, one row a feature, pass the driver.
    """
    def moments(c: str) -> list:
        x = F.col(c).cast("double")
        return [F.avg(x).alias("mean"), F.stddev_pop(x).alias("std")]

    trained = reference.agg(*[
        F.struct(*moments(c), F.min(F.col(c).cast("double")).alias("low"),
                 F.max(F.col(c).cast("double")).alias("high")).alias(c) for c in features]).first()
    known = new.sparkSession.createDataFrame(
        [(c, trained[c]["mean"], trained[c]["std"]) for c in features],
        "feature string, train_mean double, train_std double")

    def outside(c: str):
        low, high = F.lit(trained[c]["low"]), F.lit(trained[c]["high"])
        return F.try_divide(F.count_if((F.col(c) < low) | (F.col(c) > high)), F.count(F.lit(1))).alias("outside")

    seen = (new.agg(*[F.struct(*moments(c), outside(c)).alias(c) for c in features])
            .unpivot([], features, "feature", "new"))
    unit = F.when(F.col("train_std") == 0, 1.0).otherwise(F.col("train_std"))
    return seen.join(F.broadcast(known), "feature").select(
        "feature", "train_mean", "train_std", F.col("new.mean").alias("new_mean"), F.col("new.std").alias("new_std"),
        ((F.col("new.mean") - F.col("train_mean")) / unit).alias("shift"), F.col("new.outside").alias("outside_share"))


def _scoring_drift_sql() -> str:
    exprs = sql_features(rounded=True, composites=False, skip_null_flags=True)
    new = ", ".join(f"coalesce(({exprs.get(f, f)})::DOUBLE, 0) AS {f}" for f in FEATURES_28)
    old = ", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES_28)
    names = ", ".join(FEATURES_28)
    return f"""
WITH codes AS (
  SELECT DISTINCT coalesce(primary_language, 'nan') AS label, primary_language_encoded AS code
  FROM ({CLEAN_PROFILES_SQL})
), mapped AS ({MAP_EXTERNAL_SCHEMA_SQL}), users AS (
  SELECT mapped.*, coalesce(code, (SELECT count(*) FROM codes)) AS primary_language_encoded,
    len(list_distinct(string_split(languages_used, ','))) AS language_count
  FROM mapped LEFT JOIN codes ON mapped.primary_language = label
), new AS (
  SELECT feature, avg(x) AS new_mean, stddev_pop(x) AS new_std, list(x) AS xs
  FROM (SELECT {new} FROM users) UNPIVOT (x FOR feature IN ({names})) GROUP BY feature
), old AS (
  SELECT feature, avg(x) AS train_mean, stddev_pop(x) AS train_std, min(x) AS low, max(x) AS high
  FROM (SELECT {old} FROM ({FEATURE_SET_EXPORT_SQL})) UNPIVOT (x FOR feature IN ({names})) GROUP BY feature
)
SELECT feature, train_mean, train_std, new_mean, new_std,
  (new_mean - train_mean) / CASE WHEN train_std = 0 THEN 1 ELSE train_std END AS shift,
  len(list_filter(xs, lambda x: x < low OR x > high)) / len(xs) AS outside_share
FROM new JOIN old USING (feature)
"""


SCORING_DRIFT_SQL = _scoring_drift_sql()
