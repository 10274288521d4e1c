"""Loading profile tables from Parquet or delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.schema import LABEL, PROFILE_SCHEMA, REQUIRED_PROFILE_COLUMNS


class MissingColumnsError(ValueError):
    """The input lacks columns every profile table must have."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def check_required(columns: list[str], required: list[str] | None = None) -> None:
    """Raise naming every required column that is absent."""
    required = required or REQUIRED_PROFILE_COLUMNS
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnsError(missing)


def conform_profile_types(df: DataFrame) -> DataFrame:
    """Cast known profile columns to their declared types; keep other columns as they are."""
    declared = {f.name: f.dataType for f in PROFILE_SCHEMA.fields}
    cols = []
    for name in df.columns:
        if name in declared:
            c = F.col(name)
            if df.schema[name].dataType.simpleString() == "string" and \
                    declared[name].simpleString() != "string":
                c = F.when(F.trim(c) == "", F.lit(None)).otherwise(c)
            cols.append(c.cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def load_profiles(spark: SparkSession, path: str, fmt: str | None = None,
                  delimiter: str = ",") -> DataFrame:
    """Read a profile table and conform it to the declared types.

    ``fmt`` is ``'parquet'`` or ``'csv'`` (a header row is required; empty
    fields read as null); by default it follows the path's extension. Fails
    with :class:`MissingColumnsError` before reading any rows when a required
    column is absent.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith((".csv", ".txt", ".tsv")) else "parquet")
    if fmt == "csv":
        df = (spark.read.option("header", True).option("sep", delimiter)
              .option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("emptyValue", None).option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False).csv(path))
    else:
        df = spark.read.parquet(path)
    check_required(df.columns)
    return conform_profile_types(df)


def write_profiles_csv(df: DataFrame, path: str) -> None:
    """Write a profile table as comma-separated text with a header row."""
    (df.write.mode("overwrite").option("header", True)
     .option("quote", '"').option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def load_report(df: DataFrame) -> dict:
    """Rows, columns and rows per tier of a loaded table (one aggregation job)."""
    per_tier = df.groupBy(LABEL).count().collect() if LABEL in df.columns else []
    return {"rows": sum(r["count"] for r in per_tier) if per_tier else df.count(),
            "columns": len(df.columns),
            "rows_per_tier": {r[LABEL]: r["count"] for r in per_tier}}


LOAD_PROFILES_SQL = "SELECT * FROM developer_profiles"
