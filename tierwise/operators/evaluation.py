"""Model evaluation over prediction tables.

Every metric starts from one small aggregation, the confusion counts per
(model, actual, predicted); all later joins and windows run on that table,
which has at most models x classes^2 rows whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import round_half_even
from tierwise.operators.dedup import dedup_profiles

CLASSES = [0, 1, 2]

# Features shown when explaining a misclassified developer.
EXPLAIN_FEATURES = ["log_total_commits", "language_entropy", "execution_quality",
                    "commit_velocity", "activity_decay_lambda", "has_tests_pct",
                    "impact_weight", "consistency_index"]


def confusion_counts(predictions: DataFrame, model: str = "model", actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """``model, actual, predicted, cnt`` for the cells that occur."""
    return predictions.groupBy(F.col(model).alias("model"), F.col(actual).alias("actual"),
                               F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("cnt"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """``model, label, tp, support, predicted_total, precision, recall, f1`` (unrounded).

    The label set of a model is the union of its actual and predicted values;
    an undefined ratio counts as 0.
    """
    by_actual = counts.groupBy("model", F.col("actual").alias("label")).agg(
        F.sum("cnt").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("cnt"))
              .otherwise(0)).alias("tp"))
    by_pred = counts.groupBy("model", F.col("predicted").alias("label")).agg(
        F.sum("cnt").alias("predicted_total"))
    m = by_actual.join(by_pred, ["model", "label"], "full_outer").fillna(
        0, subset=["support", "tp", "predicted_total"])
    precision = _ratio(F.col("tp"), F.col("predicted_total"))
    recall = _ratio(F.col("tp"), F.col("support"))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return m.withColumn("f1", f1)


def evaluate_predictions(predictions: DataFrame, places: int | None = 4) -> DataFrame:
    """Per model: macro F1, macro precision, macro recall and accuracy."""
    pc = per_class_metrics(confusion_counts(predictions))
    agg = pc.groupBy("model").agg(
        F.avg("f1").alias("f1_macro"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"))

    def r(c: str) -> Column:
        return (round_half_even(c, places) if places is not None else F.col(c)).alias(c)
    return agg.select("model", r("f1_macro"), r("precision"), r("recall"), r("accuracy"))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per model and class: precision, recall, F1, support; plus macro and weighted means."""
    pc = per_class_metrics(confusion_counts(predictions))
    per_class = pc.select("model", F.col("label").cast("string").alias("label"),
                          "precision", "recall", "f1", F.col("support").cast("long"))
    macro = pc.groupBy("model").agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.sum("support").cast("long").alias("support"))
    total = F.sum("support")
    weighted = pc.groupBy("model").agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("long").alias("support"))
    out = per_class.unionByName(macro).unionByName(weighted)
    return out.select("model", "label", *[round_half_even(c, 4).alias(c)
                                          for c in ["precision", "recall", "f1"]], "support")


def confusion_matrix(predictions: DataFrame, classes: list[int] | None = None) -> DataFrame:
    """All classes x classes cells per model, empty ones 0, with row shares."""
    classes = classes or CLASSES
    counts = confusion_counts(predictions)
    spark = predictions.sparkSession
    grid_classes = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                         "actual int, predicted int")
    models = counts.select("model").distinct()
    grid = models.crossJoin(F.broadcast(grid_classes))
    cells = grid.join(counts, ["model", "actual", "predicted"], "left") \
        .withColumn("count", F.coalesce("cnt", F.lit(0)).cast("long"))
    row_total = F.sum("count").over(Window.partitionBy("model", "actual"))
    return cells.select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                        "count", F.when(row_total > 0, F.col("count") / row_total)
                        .alias("row_share"))


# -- run history -------------------------------------------------------------

def compare_models(results: DataFrame) -> DataFrame:
    """Leaderboard of recorded runs by macro F1 (exact repeated rows collapse).

    The run history is a small table, so the ranking window runs unpartitioned.
    """
    runs = results.dropDuplicates()
    rank = Window.orderBy(F.col("f1_macro").desc(), F.col("run_id"))
    return runs.select("run_id", "phase", "model", "f1_macro", "accuracy",
                       F.row_number().over(rank).cast("int").alias("rank"))


HISTORY_COLUMNS = ["run_id", "phase", "model", "f1_macro", "precision", "recall", "accuracy",
                   "cv_f1", "n_rows", "n_features", "params", "recorded_at"]


def append_results(history: DataFrame, evaluated: DataFrame, phase: int = 4) -> DataFrame:
    """History rows unchanged plus one row per newly evaluated model (by column name)."""
    new = evaluated.select("model", "f1_macro", "precision", "recall", "accuracy") \
        .withColumn("phase", F.lit(phase).cast("int"))
    out = history.unionByName(new, allowMissingColumns=True)
    types = dict(history.dtypes)
    return out.select(*[F.col(c).cast(types[c]) if c in types else F.col(c)
                        for c in HISTORY_COLUMNS])


def model_deltas(predictions: DataFrame, baseline: str = "svm_rbf",
                 classes: list[int] | None = None) -> DataFrame:
    """Per model and class: F1 and recall change against the baseline model."""
    classes = classes or CLASSES
    pc = per_class_metrics(confusion_counts(predictions)).select("model", "label", "f1",
                                                                 "recall")
    spark = predictions.sparkSession
    grid = pc.select("model").distinct().crossJoin(
        F.broadcast(spark.createDataFrame([(c,) for c in classes], "label int")))
    full = grid.join(pc, ["model", "label"], "left").fillna(0.0, subset=["f1", "recall"])
    base = full.where(F.col("model") == baseline).select(
        "label", F.col("f1").alias("baseline_f1"), F.col("recall").alias("baseline_recall"))
    others = full.where(F.col("model") != baseline)
    j = others.join(base, "label", "left").fillna(0.0, subset=["baseline_f1",
                                                               "baseline_recall"])
    return j.select(
        "model", F.col("label").cast("int"),
        round_half_even("f1", 4).alias("f1"), round_half_even("recall", 4).alias("recall"),
        round_half_even("baseline_f1", 4).alias("baseline_f1"),
        round_half_even("baseline_recall", 4).alias("baseline_recall"),
        round_half_even(F.col("f1") - F.col("baseline_f1"), 4).alias("delta_f1"),
        round_half_even(F.col("recall") - F.col("baseline_recall"), 4).alias("delta_recall"))


def phase_progress(results: DataFrame, exclude: tuple[str, ...] = ("majority_baseline",)
                   ) -> DataFrame:
    """Best macro F1 per phase, its model (lowest run_id on ties) and the change."""
    runs = results.dropDuplicates().where(~F.col("model").isin(list(exclude)))
    best = runs.groupBy("phase").agg(
        F.min(F.struct((-F.col("f1_macro")).alias("neg"), F.col("run_id"),
                       F.col("model"))).alias("b"))
    best = best.select("phase", (-F.col("b.neg")).alias("best_f1"),
                       F.col("b.model").alias("best_model"))
    prev = F.lag("best_f1").over(Window.orderBy("phase"))
    return best.select(F.col("phase").cast("int"), "best_f1", "best_model",
                       round_half_even(F.col("best_f1") - prev, 4).alias("delta"))


def importance_by_origin(importances: DataFrame, original_columns: list[str]) -> DataFrame:
    """Per model: count, sum and share of importance on original vs engineered features."""
    origin = F.when(F.col("feature").isin(original_columns), "original").otherwise("engineered")
    g = importances.groupBy("model", origin.alias("origin")).agg(
        F.count(F.lit(1)).cast("int").alias("features"),
        F.sum("importance_mean").alias("importance_sum"))
    total = F.sum("importance_sum").over(Window.partitionBy("model"))
    return g.select("model", "origin", "features", "importance_sum",
                    F.when(total != 0, F.col("importance_sum") / total).alias("share"))


# -- failures ----------------------------------------------------------------

def failure_analysis(predictions: DataFrame) -> DataFrame:
    """Errors per (model, actual, predicted) and their share of the model's errors."""
    fails = confusion_counts(predictions).where(F.col("actual") != F.col("predicted"))
    total = F.sum("cnt").over(Window.partitionBy("model"))
    return fails.select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                        F.col("cnt").cast("long").alias("errors"),
                        round_half_even(F.col("cnt") / total, 4).alias("share_of_errors"))


def misclassified_rows(predictions: DataFrame, features: DataFrame,
                       key: str = "developer_id") -> DataFrame:
    """Failed predictions joined to their features."""
    return predictions.where(F.col("actual") != F.col("predicted")).join(features, key, "left")


def failure_summary(predictions: DataFrame) -> DataFrame:
    """Per model: rows, failures, error rate and the most confused (actual, predicted)."""
    counts = confusion_counts(predictions)
    fail = F.col("actual") != F.col("predicted")
    # Most rows first, then lower actual, then lower predicted: minimum of this struct.
    key = F.struct((-F.col("cnt")).alias("neg"), F.col("actual"), F.col("predicted"))
    g = counts.groupBy("model").agg(
        F.sum("cnt").cast("long").alias("rows"),
        F.sum(F.when(fail, F.col("cnt")).otherwise(0)).cast("long").alias("failures"),
        F.min(F.when(fail, key)).alias("mc"))
    return g.select("model", "rows", "failures",
                    round_half_even(F.col("failures") / F.col("rows"), 4).alias("error_rate"),
                    F.col("mc.actual").cast("int").alias("most_confused_actual"),
                    F.col("mc.predicted").cast("int").alias("most_confused_predicted"))


def explain_failures(predictions: DataFrame, features: DataFrame, model: str = "gbm",
                     n: int = 5, feature_names: list[str] | None = None,
                     key: str = "developer_id") -> DataFrame:
    """z-scores of key features for the n failures with the smallest ids.

    Means and sample deviations are taken over the model's whole test set
    (one aggregation); the n cases come from a top-n (no global sort).
    """
    names = feature_names or EXPLAIN_FEATURES
    test = (predictions.where(F.col("model") == model)
            .join(features.select(key, *names), key, "left")
            .fillna(0.0, subset=names))
    stats = test.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).alias(c)
                       for c in names])
    stats_long = stats.unpivot([], names, "feature", "st")
    cases = (test.where(F.col("actual") != F.col("predicted"))
             .orderBy(key).limit(n))
    numbered = cases.withColumn("case_no",
                                F.row_number().over(Window.orderBy(key)).cast("int"))
    long = numbered.select("case_no", key, "actual", "predicted",
                           *[F.col(c).cast("double").alias(c) for c in names]) \
        .unpivot(["case_no", key, "actual", "predicted"], names, "feature", "value")
    z = (F.col("value") - F.col("st.m")) / (F.col("st.s") + 1e-9)
    j = long.join(F.broadcast(stats_long), "feature")
    return j.select(
        "case_no", key, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.when(F.col("actual") > F.col("predicted"), "UNDER").otherwise("OVER")
        .alias("error_type"), "feature", "value", z.alias("z"),
        F.when(z > 1, "well above").when(z > 0.3, "above").when(z < -1, "well below")
        .when(z < -0.3, "below").otherwise("near average").alias("signal"))


def majority_baseline(predictions: DataFrame) -> DataFrame:
    """Per model: the commonest actual class, the macro F1 of always predicting it,
    the model's macro F1 and the lift (from the rounded values)."""
    counts = predictions.groupBy("model", "actual").agg(F.count(F.lit(1)).alias("c"))
    per_model = counts.groupBy("model").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("actual"))).alias("top"),
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"))
    share = (-F.col("top.neg")) / F.col("n")
    # F1 of the constant class is 2p/(p+1); every other class of the label set scores 0.
    base_f1 = (2 * share / (share + 1)) / F.col("k")
    base = per_model.select("model", F.col("top.actual").cast("int").alias("baseline_class"),
                            round_half_even(base_f1, 4).alias("baseline_f1"))
    model_f1 = evaluate_predictions(predictions).select("model",
                                                        F.col("f1_macro").alias("model_f1"))
    j = base.join(model_f1, "model")
    return j.select("model", "baseline_class", "baseline_f1", "model_f1",
                    round_half_even(F.col("model_f1") - F.col("baseline_f1"), 4).alias("lift"))



# -- SQL statements of the same metrics, used to test the operators ---------

def _r(e: str, places: int = 4) -> str:
    return f"round_even(({e}) * {10.0 ** places}, 0) / {10.0 ** places}"


PER_CLASS_CTE = """
counts AS (
  SELECT model, actual, predicted, count(*) AS cnt FROM model_predictions GROUP BY ALL
), ba AS (
  SELECT model, actual AS label, sum(cnt) AS support,
    sum(CASE WHEN actual = predicted THEN cnt ELSE 0 END) AS tp
  FROM counts GROUP BY ALL
), bp AS (
  SELECT model, predicted AS label, sum(cnt) AS predicted_total FROM counts GROUP BY ALL
), m0 AS (
  SELECT coalesce(ba.model, bp.model) AS model, coalesce(ba.label, bp.label) AS label,
    coalesce(support, 0) AS support, coalesce(tp, 0) AS tp,
    coalesce(predicted_total, 0) AS predicted_total
  FROM ba FULL OUTER JOIN bp ON ba.model = bp.model AND ba.label = bp.label
), m1 AS (
  SELECT *, CASE WHEN predicted_total > 0 THEN tp / predicted_total ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM m0
), pc AS (
  SELECT *, CASE WHEN precision + recall > 0
                 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m1
)"""

EVALUATE_MODEL_SQL = f"""
WITH {PER_CLASS_CTE}
SELECT model, {_r("avg(f1)")} AS f1_macro, {_r("avg(precision)")} AS precision,
  {_r("avg(recall)")} AS recall, {_r("sum(tp) / sum(support)")} AS accuracy
FROM pc GROUP BY model
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {PER_CLASS_CTE}, rep AS (
  SELECT model, label::VARCHAR AS label, precision, recall, f1, support FROM pc
  UNION ALL
  SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM pc GROUP BY model
  UNION ALL
  SELECT model, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
  FROM pc GROUP BY model
)
SELECT model, label, {_r("precision")} AS precision, {_r("recall")} AS recall, {_r("f1")} AS f1,
  support::BIGINT AS support
FROM rep
"""

CONFUSION_MATRIX_SQL = """
WITH counts AS (
  SELECT model, actual, predicted, count(*) AS cnt FROM model_predictions GROUP BY ALL
), grid AS (
  SELECT model, a.c AS actual, p.c AS predicted
  FROM (SELECT DISTINCT model FROM model_predictions),
       (VALUES (0), (1), (2)) a(c), (VALUES (0), (1), (2)) p(c)
), cells AS (
  SELECT grid.model, grid.actual, grid.predicted, coalesce(cnt, 0) AS count
  FROM grid LEFT JOIN counts USING (model, actual, predicted)
)
SELECT model, actual::INTEGER AS actual, predicted::INTEGER AS predicted, count::BIGINT AS count,
  CASE WHEN sum(count) OVER (PARTITION BY model, actual) > 0
       THEN count / sum(count) OVER (PARTITION BY model, actual) END AS row_share
FROM cells
"""

COMPARE_MODELS_SQL = """
SELECT run_id, phase, model, f1_macro, accuracy,
  row_number() OVER (ORDER BY f1_macro DESC, run_id)::INTEGER AS rank
FROM (SELECT DISTINCT * FROM model_results)
"""

APPEND_RESULTS_SQL = f"""
WITH ev AS ({EVALUATE_MODEL_SQL})
SELECT run_id, phase, model, f1_macro, precision, recall, accuracy, cv_f1, n_rows, n_features,
  params, recorded_at FROM model_results
UNION ALL
SELECT NULL::BIGINT, 4, model, f1_macro, precision, recall, accuracy, NULL::DOUBLE, NULL::BIGINT,
  NULL::INTEGER, NULL::VARCHAR, NULL::TIMESTAMPTZ FROM ev
"""

MODEL_DELTAS_SQL = f"""
WITH {PER_CLASS_CTE}, grid AS (
  SELECT model, c.label FROM (SELECT DISTINCT model FROM pc), (VALUES (0), (1), (2)) c(label)
), full_ AS (
  SELECT grid.model, grid.label, coalesce(f1, 0.0) AS f1, coalesce(recall, 0.0) AS recall
  FROM grid LEFT JOIN pc USING (model, label)
), base AS (
  SELECT label, f1 AS baseline_f1, recall AS baseline_recall FROM full_ WHERE model = 'svm_rbf'
)
SELECT model, label::INTEGER AS label, {_r("f1")} AS f1, {_r("recall")} AS recall,
  {_r("coalesce(baseline_f1, 0.0)")} AS baseline_f1,
  {_r("coalesce(baseline_recall, 0.0)")} AS baseline_recall,
  {_r("f1 - coalesce(baseline_f1, 0.0)")} AS delta_f1,
  {_r("recall - coalesce(baseline_recall, 0.0)")} AS delta_recall
FROM full_ LEFT JOIN base USING (label) WHERE model <> 'svm_rbf'
"""

PHASE_PROGRESS_SQL = f"""
WITH runs AS (SELECT DISTINCT * FROM model_results WHERE model <> 'majority_baseline'),
best AS (
  SELECT phase, f1_macro AS best_f1, model AS best_model FROM runs
  QUALIFY row_number() OVER (PARTITION BY phase ORDER BY f1_macro DESC, run_id) = 1
)
SELECT phase::INTEGER AS phase, best_f1, best_model,
  {_r("best_f1 - lag(best_f1) OVER (ORDER BY phase)")} AS delta
FROM best
"""

IMPORTANCE_BY_ORIGIN_SQL = """
WITH cols AS (
  SELECT column_name FROM (DESCRIBE SELECT * FROM developer_profiles)
), g AS (
  SELECT model, CASE WHEN feature IN (SELECT column_name FROM cols) THEN 'original'
                     ELSE 'engineered' END AS origin,
    count(*)::INTEGER AS features, sum(importance_mean) AS importance_sum
  FROM feature_importances GROUP BY ALL
)
SELECT model, origin, features, importance_sum,
  CASE WHEN sum(importance_sum) OVER (PARTITION BY model) <> 0
       THEN importance_sum / sum(importance_sum) OVER (PARTITION BY model) END AS share
FROM g
"""

FAILURE_ANALYSIS_SQL = f"""
WITH f AS (
  SELECT model, actual, predicted, count(*) AS errors FROM model_predictions
  WHERE actual <> predicted GROUP BY ALL
)
SELECT model, actual::INTEGER AS actual, predicted::INTEGER AS predicted, errors::BIGINT AS errors,
  {_r("errors / sum(errors) OVER (PARTITION BY model)")} AS share_of_errors
FROM f
"""

FAILURE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT model, count(*) AS rows, count(*) FILTER (WHERE actual <> predicted) AS failures
  FROM model_predictions GROUP BY model
), mc AS (
  SELECT model, actual, predicted FROM (
    SELECT model, actual, predicted, count(*) AS c FROM model_predictions
    WHERE actual <> predicted GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY c DESC, actual, predicted) = 1
)
SELECT t.model, rows::BIGINT AS rows, failures::BIGINT AS failures,
  {_r("failures / rows")} AS error_rate, mc.actual::INTEGER AS most_confused_actual,
  mc.predicted::INTEGER AS most_confused_predicted
FROM t LEFT JOIN mc USING (model)
"""

MAJORITY_BASELINE_SQL = f"""
WITH c AS (SELECT model, actual, count(*) AS c FROM model_predictions GROUP BY ALL),
top AS (
  SELECT model, actual AS baseline_class, c FROM c
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY c DESC, actual) = 1
), tot AS (SELECT model, sum(c) AS n, count(*) AS k FROM c GROUP BY model),
b AS (
  SELECT model, baseline_class,
    {_r("(2.0 * (c / n) / ((c / n) + 1)) / k")} AS baseline_f1
  FROM top JOIN tot USING (model)
), ev AS ({EVALUATE_MODEL_SQL})
SELECT model, baseline_class::INTEGER AS baseline_class, baseline_f1, f1_macro AS model_f1,
  {_r("f1_macro - baseline_f1")} AS lift
FROM b JOIN ev USING (model)
"""


def _explain_failures_sql() -> str:
    from tierwise.operators.features import ENGINEER_FEATURES_33_SQL
    names = EXPLAIN_FEATURES
    fills = ", ".join(f"coalesce(f.{c}, 0.0)::DOUBLE AS {c}" for c in names)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in names)
    m_case = " ".join(f"WHEN '{c}' THEN m_{c}" for c in names)
    s_case = " ".join(f"WHEN '{c}' THEN s_{c}" for c in names)
    z = f"(value - (CASE feature {m_case} END)) / ((CASE feature {s_case} END) + 1e-9)"
    return f"""
WITH feats AS ({ENGINEER_FEATURES_33_SQL}),
test AS (
  SELECT p.developer_id, p.actual, p.predicted, {fills}
  FROM model_predictions p LEFT JOIN feats f USING (developer_id) WHERE p.model = 'gbm'
), stats AS (SELECT {stats} FROM test),
cases AS (
  SELECT row_number() OVER (ORDER BY developer_id)::INTEGER AS case_no, *
  FROM test WHERE actual <> predicted ORDER BY developer_id LIMIT 5
), long AS (
  SELECT * FROM cases UNPIVOT (value FOR feature IN ({", ".join(names)}))
), zs AS (SELECT long.*, {z} AS z FROM long, stats)
SELECT case_no, developer_id, actual::INTEGER AS actual, predicted::INTEGER AS predicted,
  CASE WHEN actual > predicted THEN 'UNDER' ELSE 'OVER' END AS error_type, feature, value, z,
  CASE WHEN z > 1 THEN 'well above' WHEN z > 0.3 THEN 'above' WHEN z < -1 THEN 'well below'
       WHEN z < -0.3 THEN 'below' ELSE 'near average' END AS signal
FROM zs
"""


EXPLAIN_FAILURES_SQL = _explain_failures_sql()


# -- where models fail ---------------------------------------------------------

def error_overlap(predictions: DataFrame) -> DataFrame:
    """How far each pair of models fails on the same developers, to choose ensemble members.

    Developers are first counted by which models scored them and which of those
    failed. There are few such patterns, whatever the number of developers, so
    pairs of models are formed on a tiny table.
    """
    failed = F.struct("model", (F.col("actual") != F.col("predicted")).alias("failed"))
    patterns = (predictions.groupBy("developer_id").agg(F.array_sort(F.collect_set(failed)).alias("models"))
                .groupBy("models").agg(F.count(F.lit(1)).alias("n")))
    pairs = (patterns.select("n", "models", F.explode("models").alias("a"))
             .select("n", "a", F.explode("models").alias("b")).where("a.model < b.model"))
    a, b = F.col("a.failed"), F.col("b.failed")

    def developers(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).cast("long")

    counts = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").cast("long").alias("developers"), developers(a & b).alias("both_wrong"),
        developers(a & ~b).alias("only_a_wrong"), developers(~a & b).alias("only_b_wrong"))
    n, both = F.col("developers").cast("double"), F.col("both_wrong")
    wrong_a, wrong_b = both + F.col("only_a_wrong"), both + F.col("only_b_wrong")
    spread = F.sqrt(wrong_a * (n - wrong_a)) * F.sqrt(wrong_b * (n - wrong_b))
    return counts.withColumn("error_correlation", F.try_divide(n * both - wrong_a.cast("double") * wrong_b, spread))


def errors_by_profile_type(predictions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Error, underrating and overrating shares of each model per kind of profile.

    The kind is that of the developer's first snapshot; developers without a
    profile form a kind of their own (null).
    """
    kinds = dedup_profiles(profiles.select("developer_id", "captured_at", "profile_type"))
    actual, predicted = F.col("actual"), F.col("predicted")

    def share(which: Column) -> Column:
        return F.count_if(which) / F.count(F.lit(1))

    return (predictions.join(kinds.drop("captured_at"), "developer_id", "left")
            .groupBy("model", "profile_type").agg(
                F.count(F.lit(1)).alias("predictions"), F.count_if(predicted != actual).alias("errors"),
                share(predicted != actual).alias("error_rate"), share(predicted < actual).alias("under_rate"),
                share(predicted > actual).alias("over_rate")))


ERROR_OVERLAP_SQL = """
WITH f AS (SELECT developer_id, model, (actual <> predicted)::INTEGER AS failed FROM model_predictions)
SELECT a.model AS model_a, b.model AS model_b, count(*)::BIGINT AS developers,
  sum(a.failed * b.failed)::BIGINT AS both_wrong, sum(a.failed * (1 - b.failed))::BIGINT AS only_a_wrong,
  sum((1 - a.failed) * b.failed)::BIGINT AS only_b_wrong,
  CASE WHEN min(a.failed) < max(a.failed) AND min(b.failed) < max(b.failed)
       THEN corr(a.failed, b.failed) END AS error_correlation
FROM f a JOIN f b ON a.developer_id = b.developer_id AND a.model < b.model
GROUP BY ALL
"""

ERRORS_BY_PROFILE_TYPE_SQL = """
WITH kinds AS (
  SELECT developer_id, profile_type FROM developer_profiles
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
)
SELECT model, profile_type, count(*)::BIGINT AS predictions,
  count(*) FILTER (WHERE predicted <> actual)::BIGINT AS errors,
  avg((predicted <> actual)::INTEGER) AS error_rate, avg((predicted < actual)::INTEGER) AS under_rate,
  avg((predicted > actual)::INTEGER) AS over_rate
FROM model_predictions LEFT JOIN kinds USING (developer_id)
GROUP BY ALL
"""
