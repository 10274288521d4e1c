"""Tier classifiers on Spark ML.

Data preparation splits by tier with key hashes, fits the scaler on the
train split only, assembles the feature vector and writes the prepared table
to the shared checkpoint folder, so iterative learners re-read a short,
lineage-free input and a lost executor recomputes nothing upstream.

Learners:

* multinomial logistic regression (L-BFGS, L2 of strength 1, i.e. C = 1),
* random forest (tuned preset or weak baseline),
* multiclass boosting (see ``tierwise.plans.boosting``),
* feed-forward network (see ``tierwise.plans.network``),
* RBF-kernel SVM approximated at scale by random Fourier features (see
  ``tierwise.plans.kernel_svm``); per-class sigmoids map margins to
  probabilities (optionally fitted on held-out folds),
* the soft-vote ensemble of boosting, network and calibrated SVM.

All of them return predictions with ``developer_id, actual, predicted`` and
the three class probabilities.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.operators.sampling import (
    SPLITS_70_15_15,
    apply_standard_scaler,
    fit_standard_scaler,
    stratified_folds,
    stratified_split,
)
from tierwise.operators.scoring import argmax3
from tierwise.plans.boosting import BoostedTrees, fit_boosting
from tierwise.plans.kernel_svm import Machine, fit_machines, fit_sigmoids, margin_function
from tierwise.schema import KEY, LABEL, PROB_COLUMNS
from tierwise.session import shared_dir
from tierwise.sources.tables import written

CLASSES = 3

# Target rows per partition of cached training inputs of iterative solvers.
ROWS_PER_PARTITION = 100_000
# Rows times machines that are worth a task of their own while cores are free.
MACHINE_ROWS = 10_000


@dataclass
class PreparedData:
    """Scaled, assembled splits of a feature table plus the fitted scaling."""
    table: DataFrame
    features: list[str]
    scaler: dict[str, tuple[float, float]]
    path: str = ""
    n_train: int = 0

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)

    @property
    def train(self) -> DataFrame:
        return self.split("train")

    @property
    def validation(self) -> DataFrame:
        return self.split("validation")

    @property
    def test(self) -> DataFrame:
        return self.split("test")


def prepare(features_df: DataFrame, features: list[str],
            fractions: dict[str, float] | None = None, seed: int = 42,
            work_dir: str | None = None, key: str = KEY, label: str = LABEL) -> PreparedData:
    """Split by tier, scale with train statistics, assemble and write the table.

    ``features_df`` holds one row per developer with ``key``, the feature
    columns and ``label``. The written table has ``key, label, split,
    features`` (a dense vector of scaled values) and the scaled columns.
    """
    spark = features_df.sparkSession
    # Several passes read the features and the split, so both are computed once.
    split = written(stratified_split(written(features_df, "features"), fractions or SPLITS_70_15_15, seed, label, key),
                    "split")
    stats_df = fit_standard_scaler(split.where(F.col("split") == "train"), features)
    stats = {r["feature"]: (float(r["mean"] or 0.0), float(r["std"] or 1.0))
             for r in stats_df.collect()}
    scaled = apply_standard_scaler(split, stats, features)
    assembled = VectorAssembler(inputCols=features, outputCol="features",
                                handleInvalid="keep").transform(scaled)
    path = os.path.join(work_dir or shared_dir(spark, "prepared"), "prepared")
    (assembled.select(key, F.col(label).cast("int").alias(label), "split", "features",
                      *features)
     .write.mode("overwrite").parquet(path))
    table = spark.read.parquet(path).cache()
    n_train = table.where(F.col("split") == "train").count()
    return PreparedData(table, features, stats, path, n_train)


# -- prediction helpers ------------------------------------------------------

def probability_columns(prob: Column) -> list[Column]:
    arr = vector_to_array(prob)
    return [arr[i].alias(PROB_COLUMNS[i]) for i in range(CLASSES)]


def to_predictions(scored: DataFrame, prob_col: str = "probability", key: str = KEY,
                   label: str = LABEL) -> DataFrame:
    """``key, actual, predicted, prob_*``; predicted is the most probable class."""
    out = scored.select(key, F.col(label).cast("int").alias("actual"),
                        *probability_columns(F.col(prob_col)))
    return out.select(key, "actual", argmax3(*[F.col(c) for c in PROB_COLUMNS])
                      .alias("predicted"), *PROB_COLUMNS)


def normalised(df: DataFrame, cols: list[str]) -> DataFrame:
    """Scale the listed probability columns to sum 1 (uniform if all are 0)."""
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return df.withColumns({c: F.when(total > 0, F.col(c) / total)
                           .otherwise(F.lit(1.0 / len(cols))) for c in cols})


# -- logistic regression -----------------------------------------------------

def logistic_regression(data: PreparedData, c: float = 1.0, max_iter: int = 1000):
    """Multinomial logistic regression with an L2 penalty of strength 1/C.

    The per-sample objective of Spark is the mean log-loss plus
    regParam/2 * ||w||^2, so C corresponds to regParam = 1 / (C * n).
    """
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, family="multinomial",
                            maxIter=max_iter, regParam=1.0 / (c * max(data.n_train, 1)),
                            elasticNetParam=0.0, standardization=False, tol=1e-6)
    return lr.fit(data.train)


# -- random forest -----------------------------------------------------------

FOREST_PRESET = {"trees": 300, "depth": 30, "leaf": 1, "features": "sqrt"}
WEAK_FOREST_PRESET = {"trees": 30, "depth": 4, "leaf": 1, "features": "sqrt"}


def random_forest(data: PreparedData, trees: int = 300, depth: int = 30, leaf: int = 1,
                  features: str = "sqrt", seed: int = 42):
    """Random forest; depth 30 (the Spark maximum) stands in for unlimited depth."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=trees,
                                maxDepth=depth, minInstancesPerNode=leaf,
                                featureSubsetStrategy=features, seed=seed)
    return rf.fit(data.train)


# -- multiclass boosting -----------------------------------------------------

def boosting(data: PreparedData, stages: int = 400, rate: float = 0.08, depth: int = 5,
             leaf: int = 4, subsample: float = 0.85, seed: int = 42,
             train: DataFrame | None = None) -> BoostedTrees:
    """Boosted trees with one score for each class, all grown in the same passes."""
    return fit_boosting(train if train is not None else data.train, data.features, stages, rate, depth, leaf,
                        subsample, seed)


# -- feed-forward network ----------------------------------------------------

def mlp(data: PreparedData, hidden: tuple[int, int] = (128, 64), max_epochs: int = 200,
        seed: int = 42, holdout: float = 0.10, train: DataFrame | None = None):
    """Two ReLU hidden layers trained with Adam, early-stopped on a holdout of train.

    The holdout is a key-hashed 10% of the train rows; training stops after 10
    epochs without holdout-loss gain and keeps the best weights.
    """
    from tierwise.operators.sampling import key_hash
    from tierwise.plans.network import NetConfig, train_network
    train = train if train is not None else data.train
    h = key_hash(seed + 7, KEY)
    fit_rows, held = train.where(h >= holdout), train.where(h < holdout)
    cfg = NetConfig(hidden=hidden, batchnorm=False, use_dropout=False, max_epochs=max_epochs,
                    plateau=10 ** 6, stop_after=10, seed=seed)
    return train_network(fit_rows, held, len(data.features), {0: 1.0, 1: 1.0, 2: 1.0}, cfg)



# -- RBF SVM through random Fourier features ---------------------------------

@dataclass
class RbfSvm:
    """Linear machines on random Fourier features, and a sigmoid for each class's margin."""
    gamma: float
    seed: int
    weights: np.ndarray
    sigmoids: list = field(default_factory=list)

    def margins(self, df: DataFrame) -> DataFrame:
        """Adds ``m0..m2``: each class's signed distance from its hyperplane."""
        of_rows = margin_function((self.gamma, (), ()), self.weights, self.seed)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def margins(x: pd.Series) -> pd.Series:
            return pd.Series(list(of_rows(np.vstack(x.to_numpy()))) if len(x) else [], dtype=object)

        scored = df.withColumn("_margins", margins(vector_to_array("features")))
        return scored.withColumns({f"m{k}": F.col("_margins")[k] for k in range(CLASSES)}).drop("_margins")

    def probabilities(self, df: DataFrame) -> DataFrame:
        out = self.margins(df)
        for k, sig in enumerate(self.sigmoids):
            coef, icpt = sig
            out = out.withColumn(PROB_COLUMNS[k],
                                 F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(coef) * F.col(f"m{k}")
                                                                    + F.lit(icpt)))))
        return normalised(out, PROB_COLUMNS).drop(*[f"m{k}" for k in range(CLASSES)])

    def predictions(self, df: DataFrame, key: str = KEY) -> DataFrame:
        p = self.probabilities(df)
        return p.select(key, F.col(LABEL).cast("int").alias("actual"),
                        argmax3(*[F.col(c) for c in PROB_COLUMNS]).alias("predicted"),
                        *PROB_COLUMNS)

    def save(self, path: str) -> None:
        write_json({"gamma": self.gamma, "seed": self.seed, "weights": self.weights.tolist(),
                    "sigmoids": self.sigmoids}, os.path.join(path, "svm"))

    @classmethod
    def load(cls, spark, path: str) -> "RbfSvm":
        saved = json.loads("".join(r["value"] for r in spark.read.text(os.path.join(path, "svm")).collect()))
        return cls(saved["gamma"], saved["seed"], np.array(saved["weights"]), [tuple(s) for s in saved["sigmoids"]])


def write_json(meta: dict, path: str) -> None:
    """Write a small JSON document as one text file through Spark (any file system)."""
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def scale_gamma(train: DataFrame, features: list[str]) -> float:
    """gamma = 1 / (d * variance of all train values), computed in one aggregation."""
    stats = train.agg(*[F.avg(F.col(c)).alias(f"m_{c}") for c in features],
                      *[F.avg(F.col(c) * F.col(c)).alias(f"q_{c}") for c in features]).collect()[0]
    mean_all = float(np.mean([stats[f"m_{c}"] for c in features]))
    sq_all = float(np.mean([stats[f"q_{c}"] for c in features]))
    var = sq_all - mean_all ** 2
    return 1.0 / (len(features) * var) if var > 0 else 1.0 / len(features)


def _add_sigmoids(members: list[RbfSvm], rows: list[DataFrame]) -> None:
    """Fit the sigmoids of each SVM on its own rows, those of all SVMs in the same passes."""
    scored = [svm.margins(own).select(F.array(*[f"m{k}" for k in range(CLASSES)]).alias("x"),
                                      F.col(LABEL).cast("int").alias("label"), F.lit(i).alias("fold"))
              for i, (svm, own) in enumerate(zip(members, rows))]
    margins = written(reduce(DataFrame.unionByName, scored), "margins")
    parts = max(1, -(-margins.count() // ROWS_PER_PARTITION))
    margins = margins.repartition(parts).cache()
    for svm, sigmoids in zip(members, fit_sigmoids(margins, parts, len(members))):
        svm.sigmoids = [(float(slope), float(start)) for slope, start in sigmoids]
    margins.unpersist()


def kernel_width(gamma: float | str, train: DataFrame, features: list[str]) -> float:
    """The number that ``scale``, ``auto`` or a number stands for."""
    if gamma == "scale":
        return scale_gamma(train, features)
    return 1.0 / len(features) if gamma == "auto" else float(gamma)


def solver_rows(rows: DataFrame, machines: int = 1) -> tuple[DataFrame, int]:
    """``x, label, fold`` for the shared solver, cached, and the number of partitions.

    Partitions have at most about ``ROWS_PER_PARTITION`` rows. Fewer rows are spread over the
    cores too if there is work enough, as many machines make more of it for each row.
    """
    n = rows.count()
    spread = min(-(-n * machines // MACHINE_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, -(-n // ROWS_PER_PARTITION), spread)
    fold = F.col("fold") if "fold" in rows.columns else F.lit(-2)
    return rows.select(vector_to_array("features").alias("x"), F.col(LABEL).cast("int").alias("label"),
                       fold.cast("int").alias("fold")).repartition(parts).cache(), parts


def rbf_svm(data: PreparedData, c: float = 10.0, gamma: float | str = "scale",
            components: int = 400, seed: int = 42, max_iter: int = 1000,
            tolerance: float = 1e-4, train: DataFrame | None = None) -> RbfSvm:
    """Approximate RBF SVM with sigmoids fitted on train.

    The solver stops when a step improves its objective by less than the share
    ``tolerance``; ``max_iter`` only guards against endless runs.
    """
    train = train if train is not None else data.train
    width = kernel_width(gamma, train, data.features)
    rows, parts = solver_rows(train)
    weights = fit_machines(rows, parts, [Machine(c, width)], components, seed, tolerance, max_iter)
    rows.unpersist()
    svm = RbfSvm(width, seed, weights[0])
    _add_sigmoids([svm], [train])
    return svm


@dataclass
class CalibratedSvm:
    """An SVM per fold of train, each with sigmoids fitted on its held-out fold."""
    members: list = field(default_factory=list)

    def probabilities(self, df: DataFrame) -> DataFrame:
        """``df`` with the members' mean probabilities; all score the row in one pass."""
        out = df
        for i, m in enumerate(self.members):
            out = m.probabilities(out).withColumnsRenamed({c: f"{c}_{i}" for c in PROB_COLUMNS})
        k = len(self.members)
        out = out.withColumns({c: sum((F.col(f"{c}_{i}") for i in range(1, k)), F.col(f"{c}_0")) / k
                               for c in PROB_COLUMNS})
        return out.drop(*[f"{c}_{i}" for c in PROB_COLUMNS for i in range(k)])

    def predictions(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return self.probabilities(df).select(
            key, F.col(LABEL).cast("int").alias("actual"),
            argmax3(*[F.col(c) for c in PROB_COLUMNS]).alias("predicted"), *PROB_COLUMNS)

    def save(self, path: str) -> None:
        for i, m in enumerate(self.members):
            m.save(os.path.join(path, f"fold_{i}"))


def calibrated_svm(data: PreparedData, folds: int = 3, seed: int = 42, c: float = 10.0,
                   gamma: float | str = "scale", components: int = 400, max_iter: int = 1000,
                   tolerance: float = 1e-4) -> CalibratedSvm:
    """Fit the SVM without each fold of train, all in the same passes, and its sigmoids on that fold."""
    assigned = stratified_folds(data.train, k=folds, seed=seed).cache()
    width = kernel_width(gamma, assigned, data.features)
    rows, parts = solver_rows(assigned, folds)
    fitted = fit_machines(rows, parts, [Machine(c, width, held=i) for i in range(folds)],
                          components, seed, tolerance, max_iter)
    rows.unpersist()
    members = [RbfSvm(width, seed, weights) for weights in fitted]
    _add_sigmoids(members, [assigned.where(F.col("fold") == i) for i in range(folds)])
    assigned.unpersist()
    return CalibratedSvm(members)


# -- ensemble ----------------------------------------------------------------

ENSEMBLE_WEIGHTS = {"gbm": 3.0, "mlp": 2.0, "svm": 2.0}


@dataclass
class SoftVoteEnsemble:
    gbm: BoostedTrees
    net: object
    svm: CalibratedSvm
    weights: dict = field(default_factory=lambda: dict(ENSEMBLE_WEIGHTS))

    def predictions(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Weighted mean of the members' probabilities, with no join between members."""
        by = {name: [f"{name}_{c}" for c in PROB_COLUMNS] for name in ("gbm", "svm")}
        rows = df.select(key, F.col(LABEL).cast("int").alias(LABEL), "features")
        scored = self.gbm.transform(rows).withColumnsRenamed(dict(zip(PROB_COLUMNS, by["gbm"])))
        scored = self.svm.probabilities(scored).withColumnsRenamed(dict(zip(PROB_COLUMNS, by["svm"])))
        scored = self.net.score_rows(scored, [key, LABEL, *by["gbm"], *by["svm"]])
        w = self.weights
        voted = scored.select(key, F.col(LABEL).alias("actual"), *[
            ((w["gbm"] * F.col(g) + w["mlp"] * F.col(c) + w["svm"] * F.col(s)) / sum(w.values())).alias(c)
            for c, g, s in zip(PROB_COLUMNS, by["gbm"], by["svm"])])
        return voted.select(key, "actual", argmax3(*[F.col(c) for c in PROB_COLUMNS]).alias("predicted"),
                            *PROB_COLUMNS)

    def save(self, path: str) -> None:
        self.gbm.save(os.path.join(path, "gbm"))
        self.net.save(os.path.join(path, "mlp"))
        self.svm.save(os.path.join(path, "svm"))


def ensemble(data: PreparedData, gbm_stages: int = 300, seed: int = 42) -> SoftVoteEnsemble:
    """Boosting (300 stages), network and calibrated SVM fitted on the same train rows."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        fg = pool.submit(boosting, data, gbm_stages, seed=seed)
        fm = pool.submit(mlp, data, seed=seed)
        fs = pool.submit(calibrated_svm, data, seed=seed)
        return SoftVoteEnsemble(fg.result(), fm.result(), fs.result())
