"""Invariants of the learners: probabilities, baselines, persistence, gradients, PCA."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tierwise.operators import evaluation as ev
from tierwise.operators.features import engineer_features_33
from tierwise.plans import classifiers as clf
from tierwise.schema import FEATURES_33, PROB_COLUMNS
from tierwise.sources.tables import read_table


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    feats = engineer_features_33(read_table(spark, sf001, "developer_profiles"))
    import tempfile
    return clf.prepare(feats, FEATURES_33, work_dir=tempfile.mkdtemp(prefix="prep-"))


def _check_predictions(preds, min_lift=0.0):
    rows = preds.collect()
    assert rows
    for r in rows:
        p = [r[c] for c in PROB_COLUMNS]
        assert all(0.0 <= v <= 1.0 for v in p) and abs(sum(p) - 1.0) < 1e-6
        assert r["predicted"] == int(np.argmax(p))
    base = ev.majority_baseline(preds.withColumn("model", F.lit("m"))).collect()[0]
    assert base["model_f1"] > base["baseline_f1"] + min_lift


def test_scaler_uses_train_only(prepared):
    train = prepared.train.select(*FEATURES_33).toPandas()
    for f in ["log_total_commits", "language_entropy"]:
        assert abs(train[f].mean()) < 1e-9
        assert abs(train[f].std(ddof=0) - 1.0) < 1e-9


def test_logistic_regression_quality_and_persistence(spark, prepared, scratch):
    model = clf.logistic_regression(prepared)
    preds = clf.to_predictions(model.transform(prepared.test))
    _check_predictions(preds, 0.2)
    from pyspark.ml.classification import LogisticRegressionModel
    path = os.path.join(scratch, "lr")
    model.write().overwrite().save(path)
    again = clf.to_predictions(LogisticRegressionModel.load(path).transform(prepared.test))
    assert sorted(preds.collect()) == sorted(again.collect())


def test_weak_forest_and_boosting(prepared):
    _check_predictions(clf.to_predictions(clf.random_forest(prepared, 30, 4).transform(
        prepared.test)), 0.2)
    _check_predictions(clf.boosting(prepared, stages=10).predictions(prepared.test), 0.2)


def test_rbf_svm_round_trip(spark, prepared, scratch):
    svm = clf.rbf_svm(prepared, c=10.0, gamma="scale", components=200)
    preds = svm.predictions(prepared.test)
    _check_predictions(preds, 0.2)
    path = os.path.join(scratch, "svm")
    svm.save(path)
    again = clf.RbfSvm.load(spark, path).predictions(prepared.test)
    a = {r["developer_id"]: r for r in preds.collect()}
    for r in again.collect():
        assert r["predicted"] == a[r["developer_id"]]["predicted"]


def test_epoch_history_is_whole_and_stops_in_time(spark, sf001):
    from tierwise.plans.training import history_by_epoch
    rows = history_by_epoch(spark, sf001, max_epochs=20).collect()
    assert [r["epoch"] for r in rows] == list(range(1, len(rows) + 1))
    best = min(rows, key=lambda r: (r["val_loss"], r["epoch"]))
    assert len(rows) == min(best["epoch"] + 15, 20) and best["val_loss"] < np.log(3)
    assert all(r["loss"] > 0 and 0 <= r["accuracy"] <= 1 and 0 <= r["val_accuracy"] <= 1 for r in rows)


def test_permutation_drops_ignore_unused_features(spark, prepared):
    from tierwise.plans.training import permutation_drops
    model = clf.logistic_regression(prepared)
    used = FEATURES_33[:3]

    def predict(df):
        # Score with the first three features only: the rest must get zero drops.
        from pyspark.ml.functions import array_to_vector, vector_to_array
        arr = vector_to_array("features")
        keep = F.array(*[arr[i] if i < 3 else F.lit(0.0) for i in range(len(FEATURES_33))])
        return clf.to_predictions(model.transform(df.withColumn("features",
                                                               array_to_vector(keep))))

    out = {r["feature"]: r for r in permutation_drops(prepared.test, FEATURES_33, predict,
                                                       repeats=2).collect()}
    assert len(out) == len(FEATURES_33)
    for f in FEATURES_33[3:]:
        assert out[f]["importance_mean"] == 0.0 and out[f]["importance_std"] == 0.0
    assert max(out[f]["importance_mean"] for f in used) > 0.0


def test_tree_importances_are_ranked_shares(spark, sf0001):
    from tierwise.plans.training import tree_importance
    rows = tree_importance(spark, sf0001, top_n=33, gbm_stages=3).collect()
    for model in ("random_forest", "gbm"):
        own = sorted((r for r in rows if r["model"] == model), key=lambda r: r["rank"])
        shares = [r["importance"] for r in own]
        assert [r["rank"] for r in own] == list(range(1, 34))
        assert shares == sorted(shares, reverse=True) and sum(shares) == pytest.approx(1)


def test_network_variants_and_new_users(spark, sf0001, scratch):
    from tierwise.plans import training
    variants = training.deep_network_training(spark, sf0001, os.path.join(scratch, "deep"), max_epochs=3).collect()
    assert {r["variant"] for r in variants} == {"full", "no_dropout", "no_batchnorm"}
    assert all(r["epochs_run"] == 3 and 0 <= r["f1_macro"] <= 1 for r in variants)
    users = read_table(spark, sf0001, "external_users")
    scored = training.score_new_users(spark, sf0001, os.path.join(scratch, "users"), max_epochs=3)
    assert scored.count() == users.count() and scored.select(*users.columns).exceptAll(users).isEmpty()
    names = {(r[0], r[1]) for r in scored.select("predicted_tier_index", "predicted_tier_name").distinct().collect()}
    assert names <= {(0, "Beginner"), (1, "Intermediate"), (2, "Expert")}


def test_first_stages_equal_a_shorter_fit(prepared):
    short = clf.boosting(prepared, stages=3).predictions(prepared.test).collect()
    cut = clf.boosting(prepared, stages=5).first_stages(3).predictions(prepared.test).collect()
    assert sorted(short) == sorted(cut)


def test_many_machines_spread_over_the_cores(spark, prepared):
    few, parts = clf.solver_rows(prepared.train)
    assert parts == few.rdd.getNumPartitions() == 1
    many, parts = clf.solver_rows(prepared.train, 100_000)
    assert parts == many.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
    # A grid of 16 settings in 5 folds keeps several cores busy with some hundred rows.
    grid, parts = clf.solver_rows(prepared.train, 80)
    assert parts == grid.rdd.getNumPartitions() > 3
