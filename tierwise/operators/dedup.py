"""Keeping one row per key.

``earliest_per_key`` is a grouped ``min_by`` rather than a ``row_number``
window: the aggregate combines map-side, so a key that holds a third of the
table is reduced in every task before the shuffle instead of landing whole in
one sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, keys: list[str] | str, order_col: str) -> DataFrame:
    """One row per key: a row with the smallest ``order_col``, columns unchanged.

    Rows tied on (key, order_col) must be interchangeable; which one wins is
    then irrelevant.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_row"))
            .select("_row.*"))


def dedup_profiles(profiles: DataFrame, key: str = "developer_id",
                   snapshot_col: str = "captured_at") -> DataFrame:
    """Keep each developer's first snapshot (earliest ``captured_at``)."""
    return earliest_per_key(profiles, key, snapshot_col)


def dedup_events(events: DataFrame, key: str = "event_id",
                 arrival_col: str = "ingested_at") -> DataFrame:
    """Collapse redelivered events: keep each event's first delivery."""
    return earliest_per_key(events, key, arrival_col)


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row, nulls marked by position.

    Spark's multi-column hashes skip nulls, so (a, null) and (null, a) would
    hash alike; a bit mask of null positions is hashed with the values. Two
    distinct rows share both hashes with probability about 2^-128.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                      for c in df.columns])
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(mask, *cols).alias("_h1"),
            F.xxhash64(F.lit("row"), mask, *cols).alias("_h2")]
