"""Model features derived from profile counters.

All formulas are one projection each, so Catalyst fuses them into a single
code-generated stage. ``rounded=True`` gives the 28-feature set stored at four
decimals; ``rounded=False`` the unrounded 33-feature set with the composite
signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.columns import clip, ln1p, round_half_even, safe_div
from tierwise.operators.cleaning import apply_language_encoder, fit_language_encoder
from tierwise.operators.dedup import dedup_profiles
from tierwise.schema import (
    FEATURE_TYPES,
    FEATURES_28,
    FEATURES_33,
    LABEL,
    LOG_COUNTERS,
    PROFILE_FLAGS,
)


def _r4(c: Column, rounded: bool) -> Column:
    return round_half_even(c, 4) if rounded else c


def execution_quality_expr() -> Column:
    """0.4 * tests + 0.3 * readme + 0.3 * CI share (unrounded)."""
    return (F.lit(0.4) * F.col("has_tests_pct") + F.lit(0.3) * F.col("has_readme_pct")
            + F.lit(0.3) * F.col("has_ci_pct"))


def profile_completeness_expr(skip_nulls: bool = False) -> Column:
    """Sum of the four public-profile flags; nulls propagate unless skipped."""
    flags = [F.coalesce(F.col(c), F.lit(0)) if skip_nulls else F.col(c) for c in PROFILE_FLAGS]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def base_feature_columns(rounded: bool = True,
                         skip_null_flags: bool = False) -> dict[str, Column]:
    """The derived members of the 28-feature set (pass-through features excluded)."""
    tc, years = F.col("total_commits"), F.col("years_active")
    prs, issues = F.col("pull_requests_merged"), F.col("issues_closed")
    feats = {f"log_{c}": ln1p(c) for c in LOG_COUNTERS}
    feats.update({
        "commit_velocity": _r4(safe_div(tc, years * 52 + 1), rounded),
        "recency_score": _r4(safe_div(F.col("commits_last_90d"), tc + 1), rounded),
        "repos_per_year": _r4(safe_div(F.col("total_repos"), years + 1), rounded),
        "pr_merge_rate": _r4(safe_div(prs, prs + issues + 1), rounded),
        "execution_quality": _r4(execution_quality_expr(), rounded),
        "impact_weight": _r4(ln1p("stars_received") * ln1p("total_repos"), rounded),
        "profile_completeness": profile_completeness_expr(skip_null_flags),
        "growth_momentum": _r4(safe_div(F.col("commit_trend_slope"), years + 1), rounded),
        "consistency_index": _r4(safe_div(F.lit(1.0),
                                          F.abs(F.col("activity_decay_lambda")) + 1),
                                 rounded),
    })
    return feats


def composite_signal_columns() -> dict[str, Column]:
    """The four composite signals of the 33-feature set (unrounded, clipped)."""
    tc, years = F.col("total_commits"), F.col("years_active")
    fw = F.col("framework_count")
    quality = execution_quality_expr()
    return {
        "tech_diversity": clip(safe_div(F.col("language_entropy") * fw, fw + 3), 0, 3),
        "quality_volume_ratio": clip(safe_div(quality, ln1p(tc) / 10 + 0.01), 0, 5),
        "collab_index": clip(safe_div(ln1p(F.col("pull_requests_merged")
                                           + F.col("issues_closed")),
                                      ln1p(F.col("total_repos") + 1)), 0, 5),
        "recent_activity_ratio": clip(
            safe_div(F.col("commits_last_90d"),
                     safe_div(tc, F.when(years.isNotNull(), F.greatest(F.lit(4.0) * years, F.lit(1.0)))) + 1), 0, 10),
    }


def _typed(name: str, c: Column) -> Column:
    return c.cast(FEATURE_TYPES.get(name, T.DoubleType())).alias(name)


def add_features(df: DataFrame, rounded: bool = True, composites: bool = False,
                 skip_null_flags: bool = False) -> DataFrame:
    """Append (or replace) the derived feature columns, keeping every input column."""
    feats = base_feature_columns(rounded, skip_null_flags)
    if composites:
        feats.update(composite_signal_columns())
    return df.withColumns({k: _typed(k, v) for k, v in feats.items()})


def select_features(df: DataFrame, features: list[str], key: str = "developer_id",
                    label: str | None = LABEL, fill_zero: bool = True) -> DataFrame:
    """``key``, the listed features in order with declared types, then the label."""
    cols = [F.col(key)]
    for name in features:
        c = F.col(name)
        if fill_zero:
            c = F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
        cols.append(_typed(name, c))
    if label:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols)


# -- the 28-feature set from cleaned rows ------------------------------------

def engineer_features_28(cleaned: DataFrame) -> DataFrame:
    """Cleaned columns plus the rounded 28 features (the engineered table)."""
    return add_features(cleaned, rounded=True)



# -- the 33-feature set from raw rows ----------------------------------------

def engineer_features_33(profiles: DataFrame,
                         encoder: DataFrame | None = None) -> DataFrame:
    """Unrounded 33 features of each developer's first snapshot, nulls as 0.

    ``encoder`` maps primary language to its code; by default it is fitted on
    the same rows.
    """
    first = dedup_profiles(profiles)
    encoder = encoder or fit_language_encoder(first)
    encoded = apply_language_encoder(first, encoder)
    feats = add_features(encoded, rounded=False, composites=True)
    return select_features(feats, FEATURES_33)


# -- matrix building ---------------------------------------------------------

def build_feature_matrix(engineered: DataFrame, requested: list[str],
                         key: str = "developer_id", label: str = LABEL,
                         excluded: tuple[str, ...] = ("developer_id", "developer_tier",
                                                      "developer_dna_score", "languages_used",
                                                      "primary_language", "profile_type",
                                                      "captured_at")
                         ) -> tuple[DataFrame, list[str], list[str]]:
    """Keep the requested features present in the input, in list order.

    Missing features are skipped (not added); identifier, text and leakage
    columns never enter. Returns ``(matrix, kept, skipped)``.
    """
    present = set(engineered.columns)
    kept = [f for f in requested if f in present and f not in excluded]
    skipped = [f for f in requested if f not in present]
    return select_features(engineered, kept, key, label), kept, skipped


def align_to_manifest(df: DataFrame, manifest: list[str], key: str = "user_id"
                      ) -> tuple[DataFrame, list[str], list[str]]:
    """Exactly the manifest's features, in order: absent ones become 0, extras dropped.

    Returns ``(aligned, absent_features, dropped_columns)``; null and NaN become 0.
    """
    present = set(df.columns)
    absent = [f for f in manifest if f not in present]
    dropped = [c for c in df.columns if c not in manifest and c != key]
    cols = [F.col(key)]
    for name in manifest:
        c = F.col(name) if name in present else F.lit(0.0)
        c = F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
        cols.append(_typed(name, c))
    return df.select(*cols), absent, dropped


def feature_names(manifest: DataFrame, feature_set: str) -> list[str]:
    """The ordered feature list of one manifest set (a fixed, tiny table)."""
    rows = (manifest.where(F.col("feature_set") == feature_set)
            .select("position", "feature_name").collect())
    return [r["feature_name"] for r in sorted(rows, key=lambda r: r["position"])]


# -- SQL statements of the same features, used to test the operators ---------

def sql_features(rounded: bool, composites: bool, skip_null_flags: bool = False
                  ) -> dict[str, str]:
    def r4(e: str) -> str:
        return f"round_even(({e}) * 10000.0, 0) / 10000.0" if rounded else f"({e})"

    def clip_sql(e: str, lo: float, hi: float) -> str:
        return f"CASE WHEN ({e}) IS NULL THEN NULL ELSE least(greatest(({e}), {lo}), {hi}) END"

    flags = [f"coalesce({c}, 0)" if skip_null_flags else c for c in PROFILE_FLAGS]
    feats = {f"log_{c}": f"ln(1.0 + {c})" for c in LOG_COUNTERS}
    feats.update({
        "commit_velocity": r4("total_commits::DOUBLE / (years_active * 52 + 1)"),
        "recency_score": r4("commits_last_90d::DOUBLE / (total_commits + 1)"),
        "repos_per_year": r4("total_repos::DOUBLE / (years_active + 1)"),
        "pr_merge_rate": r4("pull_requests_merged::DOUBLE / "
                            "(pull_requests_merged + issues_closed + 1)"),
        "execution_quality": r4("0.4 * has_tests_pct + 0.3 * has_readme_pct + 0.3 * has_ci_pct"),
        "impact_weight": r4("ln(1.0 + stars_received) * ln(1.0 + total_repos)"),
        "profile_completeness": "(" + " + ".join(flags) + ")::INTEGER",
        "growth_momentum": r4("commit_trend_slope / (years_active + 1)"),
        "consistency_index": r4("1.0 / (1 + abs(activity_decay_lambda))"),
    })
    if composites:
        q = "(0.4 * has_tests_pct + 0.3 * has_readme_pct + 0.3 * has_ci_pct)"
        feats.update({
            "tech_diversity": clip_sql("language_entropy * framework_count / "
                                       "(framework_count + 3.0)", 0, 3),
            "quality_volume_ratio": clip_sql(f"{q} / (ln(1.0 + total_commits) / 10 + 0.01)", 0, 5),
            "collab_index": clip_sql("ln(1.0 + pull_requests_merged + issues_closed) / "
                                     "ln(2.0 + total_repos)", 0, 5),
            "recent_activity_ratio": clip_sql(
                "commits_last_90d / (total_commits / CASE WHEN years_active IS NOT NULL "
                "THEN greatest(4 * years_active, 1.0) END + 1)", 0, 10),
        })
    return feats


_SQL_TYPES = {"language_count": "BIGINT", "framework_count": "BIGINT",
              "primary_language_encoded": "INTEGER", "profile_completeness": "INTEGER"}


def _sql_select(features: list[str], exprs: dict[str, str], fill_zero: bool) -> str:
    out = ["developer_id"]
    for f in features:
        e = exprs.get(f, f)
        t = _SQL_TYPES.get(f, "DOUBLE")
        e = f"coalesce(isnan_safe({e}), 0)" if fill_zero else f"({e})"
        out.append(f"{e}::{t} AS {f}")
    out.append("developer_tier::INTEGER AS developer_tier")
    return ",\n  ".join(out).replace("isnan_safe", "")


def _feature_set_export_sql() -> str:
    from tierwise.operators.cleaning import CLEAN_PROFILES_SQL
    exprs = sql_features(rounded=True, composites=False)
    return (f"WITH cleaned AS ({CLEAN_PROFILES_SQL})\nSELECT\n  "
            f"{_sql_select(FEATURES_28, exprs, fill_zero=False)}\nFROM cleaned")


def _engineer_features_33_sql() -> str:
    exprs = sql_features(rounded=False, composites=True)
    return f"""
WITH first AS (
  SELECT * FROM developer_profiles
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
), codes AS (
  SELECT label, (row_number() OVER (ORDER BY label COLLATE "C") - 1)::INTEGER AS code
  FROM (SELECT DISTINCT coalesce(primary_language, 'nan') AS label FROM first)
), encoded AS (
  SELECT first.*, codes.code AS primary_language_encoded
  FROM first JOIN codes ON coalesce(first.primary_language, 'nan') = codes.label
)
SELECT
  {_sql_select(FEATURES_33, exprs, fill_zero=True)}
FROM encoded
"""


def _build_feature_matrix_sql() -> str:
    kept = FEATURES_28 + ["consistency_score"]
    exprs = sql_features(rounded=True, composites=False)
    from tierwise.operators.cleaning import CLEAN_PROFILES_SQL
    return (f"WITH cleaned AS ({CLEAN_PROFILES_SQL})\nSELECT\n  "
            f"{_sql_select(kept, exprs, fill_zero=True)}\nFROM cleaned")


FEATURE_SET_EXPORT_SQL = _feature_set_export_sql()
ENGINEER_FEATURES_33_SQL = _engineer_features_33_sql()
BUILD_FEATURE_MATRIX_SQL = _build_feature_matrix_sql()


# -- external users ----------------------------------------------------------

def external_features(users: DataFrame, encoder: DataFrame | None = None,
                      carry: Column | None = None) -> DataFrame:
    """Mapped export rows with the rounded 28-feature formulas applied (no cleaning).

    The language count comes from the list itself; profile completeness skips
    null flags. ``encoder`` defaults to codes fitted on this batch; ``carry``
    is an extra column passed through unchanged.
    """
    from tierwise.functions.language import distinct_language_count
    from tierwise.sources.external import map_external_schema

    mapped = map_external_schema(users, carry).withColumn(
        "language_count", distinct_language_count("languages_used").cast("long"))
    encoder = encoder or fit_language_encoder(mapped)
    encoded = apply_language_encoder(mapped, encoder)
    return add_features(encoded, rounded=True, skip_null_flags=True)


def align_external_features(users: DataFrame, manifest: list[str],
                            encoder: DataFrame | None = None
                            ) -> tuple[DataFrame, list[str], list[str]]:
    """``user_id`` plus exactly the manifest's features for every export row."""
    return align_to_manifest(external_features(users, encoder), manifest, key="user_id")


def _align_features_sql() -> str:
    from tierwise.sources.external import MAP_EXTERNAL_SCHEMA_SQL
    exprs = sql_features(rounded=True, composites=False, skip_null_flags=True)
    cols = ["user_id"]
    for f in FEATURES_33:
        t = _SQL_TYPES.get(f, "DOUBLE")
        e = exprs.get(f, f) if f in FEATURES_28 else "0.0"
        cols.append(f"coalesce(({e})::DOUBLE, 0)::{t} AS {f}")
    select = ",\n  ".join(cols)
    return f"""
WITH mapped AS ({MAP_EXTERNAL_SCHEMA_SQL}),
codes AS (
  SELECT primary_language,
         (row_number() OVER (ORDER BY primary_language COLLATE "C") - 1)::INTEGER AS code
  FROM (SELECT DISTINCT primary_language FROM mapped)
), enc AS (
  SELECT mapped.*, codes.code AS primary_language_encoded,
         len(list_distinct(string_split(languages_used, ',')))::BIGINT AS language_count
  FROM mapped JOIN codes USING (primary_language)
)
SELECT
  {select}
FROM enc
"""


ALIGN_FEATURES_SQL = _align_features_sql()
