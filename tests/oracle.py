"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["developer_profiles", "commit_events", "external_users", "model_predictions",
          "model_results", "feature_manifest", "feature_importances"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return v.tolist()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, list) else str(v))
                 if not isinstance(v, float) else (v is None, "f", round(v, 6))
                 for v in row)


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> None:
    """Same columns, same row multiset, floats equal within ``tol`` (relative)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows = sorted(_rows(left), key=_sort_key)
    rrows = sorted(_rows(right), key=_sort_key)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        for j, (x, y) in enumerate(zip(a, b)):
            name = left.columns[j]
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, name, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), \
                        (i, name, a, b)
            elif hasattr(x, "__iter__") and not isinstance(x, str):
                assert len(x) == len(y), (i, name, a, b)
                for xx, yy in zip(x, y):
                    assert math.isclose(float(xx), float(yy), rel_tol=tol, abs_tol=tol), \
                        (i, name, a, b)
            else:
                if hasattr(x, "item"):
                    x = x.item()
                if hasattr(y, "item"):
                    y = y.item()
                assert x == y, (i, name, a, b)
