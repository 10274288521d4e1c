"""Writing and reading back an exported feature set.

An export is four parts under one folder: the engineered table, the feature
matrix keyed by developer, the labels keyed by developer, and the ordered
feature manifest as a JSON array. Matrix and labels are joined back on the
key, never by position, so partitioning and file order do not matter.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.schema import KEY, LABEL


def export_paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name)
            for name in ("engineered", "features", "labels", "manifest")}


def write_manifest(spark: SparkSession, names: list[str], path: str) -> None:
    """Write the ordered feature names as one JSON array in a single text file."""
    (spark.createDataFrame([(json.dumps(names),)], "value string")
     .coalesce(1).write.mode("overwrite").text(path))


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    text = "".join(r["value"] for r in spark.read.text(path).collect())
    return list(json.loads(text))


def export_feature_set(engineered: DataFrame, features: list[str], out_dir: str,
                       key: str = KEY, label: str = LABEL) -> dict[str, str]:
    """Write the engineered table, matrix, labels and manifest; overwrite on rerun."""
    paths = export_paths(out_dir)
    engineered.write.mode("overwrite").parquet(paths["engineered"])
    written = engineered.sparkSession.read.parquet(paths["engineered"])
    written.select(key, *features).write.mode("overwrite").parquet(paths["features"])
    written.select(key, label).write.mode("overwrite").parquet(paths["labels"])
    write_manifest(engineered.sparkSession, features, paths["manifest"])
    return paths


def load_features_and_labels(spark: SparkSession, features_path: str, labels_path: str,
                             manifest_path: str, key: str = KEY,
                             label: str = LABEL) -> DataFrame:
    """Join matrix and labels on the key (inner) and order columns as the manifest says."""
    names = read_manifest(spark, manifest_path)
    x = spark.read.parquet(features_path)
    y = spark.read.parquet(labels_path)
    return x.join(y, key, "inner").select(key, *names, F.col(label).cast("int").alias(label))
