"""Spark session defaults and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
PARTITION_KEYS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
#: Rows of a table for which a shuffle gets a partition of its own.
ROWS_PER_PARTITION = 500_000
#: Up to this size small partitions are merged; in memory, rows take many times as much as in a shuffle.
MERGE_KEY, MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def build_session(master: str | None = None, app_name: str = "tierwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the operators in this package.

    AQE is on so that shuffle partitions are coalesced and skewed join
    partitions split at run time; timestamps are read and written as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's one.

    In local mode (one machine) an unset directory is replaced by a fresh
    temporary folder; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-ckpt-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    return base


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the cluster's shared checkpoint directory.

    The checkpoint directory is set by whoever runs the session
    (``spark.checkpoint.dir``); it is the one place every executor and the
    driver can reach, so jobs write intermediate tables and stream state there.
    """
    return os.path.join(checkpoint_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, shuffles have partitions enough for ``rows`` rows, never fewer than the session sets.

    A fixed number of partitions makes the memory of a task grow with the table. Only what runs
    within the block is affected, so results must be written there.
    """
    before = {key: spark.conf.get(key, None) for key in (*PARTITION_KEYS, MERGE_KEY)}
    for key in PARTITION_KEYS:
        if before[key] is not None:
            spark.conf.set(key, str(max(int(before[key]), -(-rows // ROWS_PER_PARTITION))))
    spark.conf.set(MERGE_KEY, MERGED_SIZE)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
