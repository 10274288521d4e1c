"""Training jobs: fit tier classifiers on the 33-feature table and report on them.

Each job takes ``(spark, data_dir)`` and an optional ``out_dir`` for fitted
models and written tables (default: a fresh folder under the shared
checkpoint directory). Splits are 70/15/15 by tier and scaling is fitted on
train only, for every model alike.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from tierwise.operators import evaluation as ev
from tierwise.operators import scoring as sc
from tierwise.operators.features import engineer_features_33
from tierwise.operators.sampling import SPLITS_70_15_15, key_hash, rank_within_class
from tierwise.plans import classifiers as clf
from tierwise.plans.deep_forest import fit_deep_forest
from tierwise.schema import FEATURES_33, KEY, LABEL, PROB_COLUMNS
from tierwise.session import shared_dir
from tierwise.sources.tables import read_table, written

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, name)


def tier_data(spark: SparkSession, data_dir: str, out_dir: str,
              fractions: dict[str, float] | None = None, seed: int = 42) -> clf.PreparedData:
    """The 33 features of each developer's first snapshot, split and scaled."""
    feats = engineer_features_33(read_table(spark, data_dir, "developer_profiles"))
    return clf.prepare(feats, FEATURES_33, fractions or SPLITS_70_15_15, seed,
                       work_dir=out_dir)


def _labelled(preds: DataFrame, model: str) -> DataFrame:
    return preds.withColumn("model", F.lit(model))


# -- single models -----------------------------------------------------------

def logistic_regression(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    base = _out(spark, out_dir, "logistic_regression")
    data = tier_data(spark, data_dir, base)
    model = clf.logistic_regression(data)
    model.write().overwrite().save(os.path.join(base, "model"))
    return clf.to_predictions(model.transform(data.test))


def svm_rbf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _out(spark, out_dir, "svm_rbf")
    data = tier_data(spark, data_dir, base)
    model = clf.rbf_svm(data, c=10.0, gamma="scale")
    model.save(os.path.join(base, "model"))
    return model.predictions(data.test)


def random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  weak: bool = False) -> DataFrame:
    base = _out(spark, out_dir, "random_forest")
    data = tier_data(spark, data_dir, base)
    if weak:
        model = clf.random_forest(data, **clf.WEAK_FOREST_PRESET)
        model.write().overwrite().save(os.path.join(base, "model"))
        importances, predictions = model.featureImportances.toArray(), clf.to_predictions(model.transform(data.test))
    else:
        model = fit_deep_forest(data.train, data.features)
        model.save(os.path.join(base, "model"))
        importances, predictions = model.importances, model.predictions(data.test)
    log.info("random_forest importances: %s", dict(zip(FEATURES_33, importances.round(4))))
    return predictions


def boosting_multiclass(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        stages: int = 400) -> DataFrame:
    base = _out(spark, out_dir, "boosting_multiclass")
    data = tier_data(spark, data_dir, base)
    model = clf.boosting(data, stages=stages)
    model.save(os.path.join(base, "model"))
    log.info("boosting importances: %s",
             dict(zip(FEATURES_33, model.feature_importances().round(4))))
    return model.predictions(data.test)


def mlp_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _out(spark, out_dir, "mlp_classifier")
    data = tier_data(spark, data_dir, base)
    model = clf.mlp(data)
    model.save(os.path.join(base, "model"))
    return model.predictions(data.test)


def calibrated_svm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _out(spark, out_dir, "calibrated_svm")
    data = tier_data(spark, data_dir, base)
    model = clf.calibrated_svm(data, c=10.0, gamma="scale")
    model.save(os.path.join(base, "model"))
    return model.predictions(data.test)


def ensemble_vote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _out(spark, out_dir, "ensemble_vote")
    data = tier_data(spark, data_dir, base)
    model = clf.ensemble(data, gbm_stages=300)
    model.save(os.path.join(base, "model"))
    return model.predictions(data.test)


# -- the whole run -----------------------------------------------------------

def fit_all(data: clf.PreparedData, gbm_stages: int = 400) -> dict[str, DataFrame]:
    """Fit the six tier models concurrently; return their test predictions.

    The ensemble votes with the first 300 stages of the boosted model.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        f_lr = pool.submit(clf.logistic_regression, data)
        f_svm = pool.submit(clf.rbf_svm, data, 10.0, "scale")
        f_rf = pool.submit(fit_deep_forest, data.train, data.features)
        f_mlp = pool.submit(clf.mlp, data)
        f_gbm = pool.submit(clf.boosting, data, gbm_stages)
        f_cal = pool.submit(clf.calibrated_svm, data, c=10.0, gamma="scale")
        net = f_mlp.result()
        ens = clf.SoftVoteEnsemble(f_gbm.result().first_stages(300), net, f_cal.result())
        test = data.test
        return {
            "logistic_regression": clf.to_predictions(f_lr.result().transform(test)),
            "svm_rbf": f_svm.result().predictions(test),
            "random_forest": f_rf.result().predictions(test),
            "mlp": net.predictions(test),
            "gbm": f_gbm.result().predictions(test),
            "ensemble": ens.predictions(test),
        }


def full_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      gbm_stages: int = 400) -> DataFrame:
    """Engineer, split, scale on train, fit six models, evaluate, write metrics and scores.

    Outputs under ``out_dir`` are overwritten on a rerun: ``engineered`` (the
    33 features with the label), ``metrics`` and ``scores`` (continuous
    scores of the test rows from the ensemble).
    """
    base = _out(spark, out_dir, "full_training_run")
    profiles = read_table(spark, data_dir, "developer_profiles")
    feats = engineer_features_33(profiles)
    feats.write.mode("overwrite").parquet(os.path.join(base, "engineered"))
    feats = spark.read.parquet(os.path.join(base, "engineered"))
    data = clf.prepare(feats, FEATURES_33, SPLITS_70_15_15, 42, work_dir=base)
    preds = fit_all(data, gbm_stages)
    stacked = None
    for name, p in preds.items():
        p = _labelled(p, name)
        stacked = p if stacked is None else stacked.unionByName(p)
    stacked.write.mode("overwrite").parquet(os.path.join(base, "test_predictions"))
    stacked = spark.read.parquet(os.path.join(base, "test_predictions"))
    metrics = ev.evaluate_predictions(stacked)
    metrics.write.mode("overwrite").parquet(os.path.join(base, "metrics"))
    ens = stacked.where(F.col("model") == "ensemble").select(KEY, *PROB_COLUMNS)
    scores = sc.continuous_scores(ens, feats)
    scores.write.mode("overwrite").parquet(os.path.join(base, "scores"))
    return spark.read.parquet(os.path.join(base, "metrics"))


# -- importances -------------------------------------------------------------

def _ranked_importance(spark: SparkSession, model: str, values, top_n: int) -> DataFrame:
    vals = np.asarray(values, dtype=float)
    total = vals.sum()
    vals = vals / total if total > 0 else vals
    order = sorted(range(len(FEATURES_33)), key=lambda i: (-vals[i], FEATURES_33[i]))[:top_n]
    rows = [(model, FEATURES_33[i], float(vals[i]), r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, "
                                       "rank int")


def tree_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    top_n: int = 15, gbm_stages: int = 400) -> DataFrame:
    """Impurity importances (shares over all 33 features) of the forest and the boosting."""
    base = _out(spark, out_dir, "tree_importance")
    data = tier_data(spark, data_dir, base)
    with ThreadPoolExecutor(max_workers=2) as pool:
        f_rf = pool.submit(fit_deep_forest, data.train, data.features)
        f_gbm = pool.submit(clf.boosting, data, gbm_stages)
        rf, gbm = f_rf.result(), f_gbm.result()
    return _ranked_importance(spark, "random_forest", rf.importances, top_n) \
        .unionByName(_ranked_importance(spark, "gbm", gbm.feature_importances(), top_n))


def permutation_drops(test: DataFrame, features: list[str],
                      predict: Callable[[DataFrame], DataFrame], repeats: int = 5,
                      seed: int = 42) -> DataFrame:
    """``feature, importance_mean, importance_std, rank`` for any predictor.

    ``test`` has ``developer_id``, ``developer_tier`` and the scaled feature
    columns; ``predict`` maps rows with a ``features`` vector to predictions.
    All feature x repeat permutations are scored in one job. Each one ranks the
    values of its feature by a hash of its own; the row at place i takes the
    value of rank i. Only these single values are shuffled, and a row's copies
    are made where it is scored.
    """
    spark = test.sparkSession
    test = test.select(KEY, LABEL, *features).cache()
    assembled = test.withColumn("features", array_to_vector(F.array(*features)))
    baseline = ev.evaluate_predictions(_labelled(predict(assembled), "base"),
                                       places=None).collect()[0]["f1_macro"]
    groups = spark.createDataFrame([(g, f, r) for g, (f, r) in enumerate(
        (f, r) for f in range(len(features)) for r in range(repeats))], "g int, f int, r int")
    placed = rank_within_class(test.withColumn("_all", F.lit(0)).withColumn("_h", key_hash(seed, KEY)),
                               "_all", "_h")
    values = (test.select(KEY, F.posexplode(F.array(*features)).alias("f", "new"))
              .join(F.broadcast(groups), "f")
              .withColumn("_h", key_hash(seed + 1, F.col("g").cast("string"), F.col(KEY))))
    swaps = (rank_within_class(values, "g", "_h").groupBy("_rank")
             .agg(F.collect_list(F.struct("g", "f", "new")).alias("swaps")))
    permuted = placed.join(swaps, "_rank").select(KEY, LABEL, *features, F.inline("swaps"))
    arr = F.transform(F.array(*features),
                      lambda x, i: F.when(i == F.col("f"), F.col("new")).otherwise(x))
    rows = permuted.select(F.concat_ws(":", F.col("g"), F.col(KEY)).alias(KEY), LABEL,
                           array_to_vector(arr).alias("features"))
    preds = predict(rows).withColumn("model", F.split(F.col(KEY), ":")[0])
    f1 = ev.evaluate_predictions(preds, places=None).select(
        F.col("model").cast("int").alias("g"), "f1_macro")
    drops = f1.join(F.broadcast(groups), "g").select(
        "f", (F.lit(baseline) - F.col("f1_macro")).alias("drop"))
    stats = drops.groupBy("f").agg(F.avg("drop").alias("importance_mean"),
                                   F.stddev_pop("drop").alias("importance_std"))
    names = spark.createDataFrame(list(enumerate(features)), "f int, feature string")
    out = stats.join(F.broadcast(names), "f")
    rank = Window.orderBy(F.col("importance_mean").desc(), F.col("feature"))
    return out.select("feature", "importance_mean", "importance_std",
                      F.row_number().over(rank).cast("int").alias("rank"))


def permutation_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           repeats: int = 5, seed: int = 42) -> DataFrame:
    """Macro-F1 drop of the RBF SVM when each of the 33 features is shuffled."""
    base = _out(spark, out_dir, "permutation_importance")
    data = tier_data(spark, data_dir, base)
    model = clf.rbf_svm(data, c=10.0, gamma="scale")
    return permutation_drops(data.test, FEATURES_33, model.predictions, repeats, seed)


# -- the regularised network -------------------------------------------------

def _export_rows(spark: SparkSession, data_dir: str):
    """Rounded 28-feature rows of the cleaned profiles and the fitted language encoder."""
    from tierwise.operators.cleaning import (
        apply_caps,
        apply_language_encoder,
        collected_caps,
        drop_inactive,
        fill_nulls,
        fit_language_encoder,
        upper_caps,
    )
    from tierwise.operators.dedup import dedup_profiles
    from tierwise.operators.features import engineer_features_28, select_features
    from tierwise.schema import FEATURES_28, HEAVY_COUNTERS
    profiles = read_table(spark, data_dir, "developer_profiles")
    first = written(dedup_profiles(drop_inactive(profiles)), "first-snapshots")
    filled = fill_nulls(apply_caps(first, collected_caps(upper_caps(first, HEAVY_COUNTERS)), HEAVY_COUNTERS))
    encoder = fit_language_encoder(filled)
    cleaned = apply_language_encoder(filled, encoder)
    return select_features(engineer_features_28(cleaned), FEATURES_28), encoder


VARIANTS = {
    "full": {},
    "no_dropout": {"use_dropout": False},
    "no_batchnorm": {"batchnorm": False},
}


def deep_network_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_epochs: int = 50) -> DataFrame:
    """Train the full network and its two ablations on the 28 features (80/10/10).

    Writes the per-epoch history and the run history extended with the full
    network's test metrics; logs the lift over the majority baseline.
    """
    from tierwise.operators.sampling import SPLITS_80_10_10, class_weights
    from tierwise.plans.network import NetConfig, train_network
    from tierwise.schema import FEATURES_28
    base = _out(spark, out_dir, "deep_network_training")
    rows, _enc = _export_rows(spark, data_dir)
    data = clf.prepare(rows, FEATURES_28, SPLITS_80_10_10, 42, work_dir=base)
    weights = {r[LABEL]: r["weight"] for r in class_weights(data.train).collect()}
    results, histories, preds = [], [], {}
    for name, opts in VARIANTS.items():
        net = train_network(data.train, data.validation, len(FEATURES_28), weights,
                            NetConfig(max_epochs=max_epochs, **opts))
        net.save(os.path.join(base, "models", name))
        p = _labelled(net.predictions(data.test), name)
        preds[name] = p
        m = ev.evaluate_predictions(p).collect()[0]
        results.append((name, m["f1_macro"], m["accuracy"], net.epochs_run,
                        float(net.best_val_loss)))
        histories += [(name, h["epoch"], h["loss"], h["val_loss"], h["accuracy"],
                       h["val_accuracy"]) for h in net.history]
    spark.createDataFrame(histories, "variant string, epoch int, loss double, "
                                     "val_loss double, accuracy double, val_accuracy double") \
        .write.mode("overwrite").parquet(os.path.join(base, "history"))
    full = ev.evaluate_predictions(preds["full"]).withColumn("model", F.lit("mlp_regularised"))
    ev.append_results(read_table(spark, data_dir, "model_results"), full, phase=2) \
        .write.mode("overwrite").parquet(os.path.join(base, "run_history"))
    lift = ev.majority_baseline(preds["full"]).collect()
    log.info("deep_network_training: lift over majority baseline %s",
             [(r["model"], r["lift"]) for r in lift])
    out = spark.createDataFrame(results, "variant string, f1_macro double, accuracy double, "
                                         "epochs_run int, best_val_loss double")
    out.write.mode("overwrite").parquet(os.path.join(base, "variants"))
    return spark.read.parquet(os.path.join(base, "variants"))


def history_by_epoch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_epochs: int = 100) -> DataFrame:
    """Loss and accuracy of the full network on train and validation rows after each epoch."""
    from tierwise.operators.sampling import SPLITS_80_10_10, class_weights
    from tierwise.plans.network import NetConfig, train_network
    from tierwise.schema import FEATURES_28
    rows, _ = _export_rows(spark, data_dir)
    data = clf.prepare(rows, FEATURES_28, SPLITS_80_10_10, 42, work_dir=_out(spark, out_dir, "history_by_epoch"))
    weights = {r[LABEL]: r["weight"] for r in class_weights(data.train).collect()}
    net = train_network(data.train, data.validation, len(FEATURES_28), weights, NetConfig(max_epochs=max_epochs))
    names = ["epoch", "loss", "val_loss", "accuracy", "val_accuracy"]
    return spark.createDataFrame([tuple(h[n] for n in names) for h in net.history],
                                 "epoch int, loss double, val_loss double, accuracy double, val_accuracy double")


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features of an external export with those that the tier network is trained on."""
    from tierwise.operators.drift import feature_drift
    from tierwise.operators.features import align_to_manifest, external_features, feature_names
    from tierwise.schema import FEATURES_28
    rows, encoder = _export_rows(spark, data_dir)
    manifest = feature_names(read_table(spark, data_dir, "feature_manifest"), "set_28") or FEATURES_28
    users = external_features(read_table(spark, data_dir, "external_users"), encoder)
    return feature_drift(rows, align_to_manifest(users, manifest)[0], manifest)


def score_new_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_epochs: int = 50) -> DataFrame:
    """Train the network on cleaned profiles, then score an external export row by row.

    The export is mapped onto the profile schema, given the 28 features with
    the training language codes (unseen languages get the next code), aligned
    to the 28-feature manifest, scaled with the training statistics and
    predicted in one pass that carries the export's own columns, so repeated
    rows stay and need no join. Scaling, encoding and network are persisted;
    the scored rows are written and returned.
    """
    from pyspark.ml.feature import VectorAssembler

    from tierwise.operators.features import align_to_manifest, external_features, feature_names
    from tierwise.operators.sampling import SPLITS_80_20, apply_standard_scaler, class_weights
    from tierwise.operators.scoring import argmax3, tier_name
    from tierwise.plans.classifiers import write_json
    from tierwise.plans.network import NetConfig, train_network
    from tierwise.schema import FEATURES_28
    base = _out(spark, out_dir, "score_new_users")
    rows, encoder = _export_rows(spark, data_dir)
    data = clf.prepare(rows, FEATURES_28, SPLITS_80_20, 42, work_dir=base)
    weights = {r[LABEL]: r["weight"] for r in class_weights(data.train).collect()}
    net = train_network(data.train, data.test, len(FEATURES_28), weights,
                        NetConfig(max_epochs=max_epochs))
    net.save(os.path.join(base, "network"))
    encoder.write.mode("overwrite").parquet(os.path.join(base, "language_encoder"))
    write_json({k: list(v) for k, v in data.scaler.items()}, os.path.join(base, "scaler"))

    users = read_table(spark, data_dir, "external_users")
    manifest = feature_names(read_table(spark, data_dir, "feature_manifest"), "set_28") \
        or FEATURES_28
    original = users.columns
    mapped = external_features(users, encoder, carry=F.struct(*original).alias("_export"))
    aligned, absent, dropped = align_to_manifest(mapped, manifest, key="_export")
    log.info("score_new_users: absent features %s", absent)
    flat = aligned.select("_export.*", *manifest)
    scaled = apply_standard_scaler(flat, data.scaler, manifest)
    assembled = VectorAssembler(inputCols=manifest, outputCol="features").transform(scaled)
    probs = net.score_rows(assembled, original)
    tier = argmax3(*[F.col(c) for c in PROB_COLUMNS])
    out = probs.select(*original, tier.alias("predicted_tier_index"),
                       tier_name(tier).alias("predicted_tier_name"))
    path = os.path.join(base, "scored")
    out.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    log.info("score_new_users: tiers %s",
             {r["predicted_tier_index"]: r["count"]
              for r in scored.groupBy("predicted_tier_index").count().collect()})
    return scored
