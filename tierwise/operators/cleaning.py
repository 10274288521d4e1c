"""Profile cleaning: inactive accounts, first snapshots, upper-tail caps, nulls, encoding.

``clean_profiles`` chains the steps in the order the model expects; each step
is also usable alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.operators.dedup import dedup_profiles
from tierwise.operators.ranking import exact_quantiles, unpivot_columns
from tierwise.schema import HEAVY_COUNTERS
from tierwise.sources.tables import written

NULL_LABEL = "nan"


# -- drop_inactive -----------------------------------------------------------

def inactive_predicate() -> F.Column:
    """No commits, no stars and at most one repository, all three known."""
    return ((F.col("total_commits") == 0) & (F.col("stars_received") == 0)
            & (F.col("total_repos") <= 1))


def drop_inactive(profiles: DataFrame) -> DataFrame:
    """Remove zero-activity accounts; a null in any of the three signals keeps the row."""
    return profiles.where(~F.coalesce(inactive_predicate(), F.lit(False)))


DROP_INACTIVE_SQL = """
SELECT * FROM developer_profiles
WHERE NOT coalesce(total_commits = 0 AND stars_received = 0 AND total_repos <= 1, false)
"""

DEDUP_PROFILES_SQL = """
SELECT * FROM developer_profiles
QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
"""


# -- winsorize_upper ---------------------------------------------------------

def upper_caps(df: DataFrame, columns: list[str] | None = None, q: float = 0.99) -> DataFrame:
    """``column, cap``: the interpolated q-quantile of each column's non-null values."""
    columns = columns or HEAVY_COUNTERS
    long = unpivot_columns(df, columns)
    return exact_quantiles(long, ["column"], {"cap": q})


def collected_caps(caps: DataFrame) -> dict[str, float]:
    """The caps as numbers: one for each column."""
    return {r["column"]: r["cap"] for r in caps.collect()}


def apply_caps(df: DataFrame, caps: dict[str, float], columns: list[str] | None = None) -> DataFrame:
    """Replace values above their column's cap by the cap; capped columns become double.

    Nulls stay null, and so do all values of a column without a cap.
    """
    out = {}
    for name in columns or HEAVY_COUNTERS:
        x, cap = F.col(name).cast("double"), caps.get(name)
        out[name] = x if cap is None else F.when(x > cap, F.lit(float(cap))).otherwise(x)
    return df.withColumns(out)


def winsorize_upper(df: DataFrame, columns: list[str] | None = None,
                    q: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """Cap the upper tail of heavy-tailed counters.

    Returns ``(report, capped)``: the report holds ``column, cap, rows_capped``
    (values strictly above the cap, repeats counted each time), and ``capped``
    is the input with those values replaced by the cap.
    """
    columns = columns or HEAVY_COUNTERS
    known = collected_caps(upper_caps(df, columns, q))
    caps = df.sparkSession.createDataFrame(list(known.items()), "column string, cap double")
    long = unpivot_columns(df, columns)
    over = (long.join(F.broadcast(caps), "column")
            .groupBy("column")
            .agg(F.count_if(F.col("value") > F.col("cap")).alias("rows_capped")))
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    report = (listed.join(caps, "column", "left").join(over, "column", "left")
              .select("column", "cap",
                      F.coalesce("rows_capped", F.lit(0)).cast("long").alias("rows_capped")))
    return report, apply_caps(df, known, columns)


def _winsorize_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS \"column\", cap, "
            f"(SELECT count(*) FROM developer_profiles WHERE {c} > cap)::BIGINT AS rows_capped "
            f"FROM (SELECT quantile_cont({c}, 0.99)::DOUBLE AS cap FROM developer_profiles)")
    return "\nUNION ALL\n".join(parts)


WINSORIZE_UPPER_SQL = _winsorize_sql(HEAVY_COUNTERS)


# -- fill_nulls --------------------------------------------------------------

def null_counts(df: DataFrame) -> DataFrame:
    """``column, null_count`` for every column with at least one null (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column", "null_count")
    return long.where(F.col("null_count") > 0) \
        .select("column", F.col("null_count").cast("long"))


def fill_nulls(df: DataFrame) -> DataFrame:
    """Numeric nulls -> 0, string nulls -> '0'; other types unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(F.col(f.name), F.lit("0")).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def _fill_nulls_sql(columns: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in columns)
    cols = ", ".join(f'"{c}"' for c in columns)
    return (f"SELECT \"column\", null_count::BIGINT AS null_count FROM "
            f"(UNPIVOT (SELECT {counts} FROM developer_profiles) ON {cols} "
            f"INTO NAME \"column\" VALUE null_count) WHERE null_count > 0")


def _profile_fill_nulls_sql() -> str:
    from tierwise.schema import PROFILE_COLUMNS
    return _fill_nulls_sql(PROFILE_COLUMNS)


FILL_NULLS_SQL = _profile_fill_nulls_sql()


# -- encode_primary_language -------------------------------------------------

def fit_language_encoder(df: DataFrame, column: str = "primary_language") -> DataFrame:
    """``label, code, rows`` for each label: codes from 0 in order of code points.

    Nulls have the label 'nan'. Labels are sorted by range over all tasks and numbered
    from where their part starts, so the driver never holds them. The result is stored;
    write it as Parquet to use the same codes later.
    """
    counted = df.groupBy(label_column(column).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    placed = written(counted.orderBy("label").withColumn("at", F.monotonically_increasing_id()), "sorted-labels")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    # One row for each part of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    code = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    return written(placed.join(parts, "part").select("label", code.cast("int").alias("code"), "rows"), "label-codes")


def label_column(column: str = "primary_language") -> F.Column:
    return F.coalesce(F.col(column), F.lit(NULL_LABEL))


def apply_language_encoder(df: DataFrame, encoder: DataFrame,
                           column: str = "primary_language",
                           output: str = "primary_language_encoded") -> DataFrame:
    """Append the code of each row's label as an int column.

    Labels that the encoder doesn't hold get the number of those it does.
    """
    codes = encoder.select(F.col("label").alias("_label"), F.col("code").alias("_code"))
    return (df.join(codes, label_column(column) == F.col("_label"), "left")
            .withColumn(output, F.coalesce("_code", F.lit(encoder.count()).cast("int")))
            .drop("_label", "_code"))


ENCODE_PRIMARY_LANGUAGE_SQL = """
WITH labels AS (
  SELECT coalesce(primary_language, 'nan') AS label, count(*)::BIGINT AS rows
  FROM developer_profiles GROUP BY 1
)
SELECT label, (row_number() OVER (ORDER BY label COLLATE "C") - 1)::INTEGER AS code, rows
FROM labels
"""


# -- clean_profiles ----------------------------------------------------------

def clean_profiles(profiles: DataFrame, q: float = 0.99,
                   encoder: DataFrame | None = None) -> DataFrame:
    """Drop inactive, keep first snapshots, cap tails, fill nulls, encode language.

    Capped counters become double; ``primary_language_encoded`` is appended.
    The caps are learned from the rows left after deduplication.
    """
    # The caps, the encoder and the output all read the first snapshots.
    first = written(dedup_profiles(drop_inactive(profiles)), "first-snapshots")
    capped = apply_caps(first, collected_caps(upper_caps(first, HEAVY_COUNTERS, q)), HEAVY_COUNTERS)
    filled = fill_nulls(capped)
    return apply_language_encoder(filled, encoder or fit_language_encoder(filled))


def _clean_profiles_sql() -> str:
    from tierwise.schema import PROFILE_COLUMNS, PROFILE_SCHEMA
    caps = ", ".join(f"quantile_cont({c}, 0.99)::DOUBLE AS cap_{c}" for c in HEAVY_COUNTERS)
    cols = []
    for f in PROFILE_SCHEMA.fields:
        c = f.name
        if c in HEAVY_COUNTERS:
            cols.append(f"coalesce(CASE WHEN {c} > cap_{c} THEN cap_{c} ELSE {c}::DOUBLE END, "
                        f"0)::DOUBLE AS {c}")
        elif isinstance(f.dataType, T.StringType):
            cols.append(f"coalesce({c}, '0') AS {c}")
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(c)
        else:
            cols.append(f"coalesce({c}, 0) AS {c}")
    select = ",\n  ".join(cols)
    names = ", ".join(PROFILE_COLUMNS)
    return f"""
WITH active AS (
  SELECT * FROM developer_profiles
  WHERE NOT coalesce(total_commits = 0 AND stars_received = 0 AND total_repos <= 1, false)
), first AS (
  SELECT * FROM active
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
), caps AS (SELECT {caps} FROM first),
filled AS (
  SELECT
  {select}
  FROM first, caps
), codes AS (
  SELECT primary_language,
         (row_number() OVER (ORDER BY primary_language COLLATE "C") - 1)::INTEGER AS code
  FROM (SELECT DISTINCT primary_language FROM filled)
)
SELECT {names}, codes.code AS primary_language_encoded
FROM filled JOIN codes USING (primary_language)
"""


CLEAN_PROFILES_SQL = _clean_profiles_sql()
