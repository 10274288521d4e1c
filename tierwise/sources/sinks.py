"""Writing result tables: metrics, cleaned rows, predictions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("csv", "parquet", "json")


def save_results(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> str:
    """Write a result table; CSV gets a header row and keeps microsecond timestamps.

    ``mode`` follows Spark's save modes, so a rerun with the default replaces
    the previous output instead of appending to it.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode(mode)
    if fmt == "csv":
        (writer.option("header", True).option("quote", '"').option("escape", '"')
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.json(path)
    return path


def read_results(spark, path: str, fmt: str = "csv", schema=None) -> DataFrame:
    """Read a table written by :func:`save_results` (CSV with the given schema or as text)."""
    if fmt == "csv":
        reader = spark.read.option("header", True).option("quote", '"').option("escape", '"') \
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False)
        return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.schema(schema).json(path) if schema is not None else spark.read.json(path)
