"""Reading the project's Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tierwise.session import shared_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Column pruning and filters applied later are pushed into the Parquet scan
    by Catalyst, so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For results that several later steps read: none of them computes it again.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
