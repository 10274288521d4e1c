"""Column names, types, feature lists and scoring constants of the profile model."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared types of the developer profile table, in table order.
PROFILE_SCHEMA = T.StructType([
    T.StructField("developer_id", T.StringType()),
    T.StructField("total_commits", T.LongType()),
    T.StructField("commits_last_90d", T.LongType()),
    T.StructField("stars_received", T.LongType()),
    T.StructField("pull_requests_merged", T.LongType()),
    T.StructField("issues_closed", T.LongType()),
    T.StructField("total_repos", T.LongType()),
    T.StructField("language_entropy", T.DoubleType()),
    T.StructField("language_count", T.LongType()),
    T.StructField("framework_count", T.LongType()),
    T.StructField("primary_language", T.StringType()),
    T.StructField("languages_used", T.StringType()),
    T.StructField("has_readme_pct", T.DoubleType()),
    T.StructField("has_tests_pct", T.DoubleType()),
    T.StructField("has_ci_pct", T.DoubleType()),
    T.StructField("commit_message_avg_len", T.DoubleType()),
    T.StructField("fork_to_original_ratio", T.DoubleType()),
    T.StructField("languages_per_repo_avg", T.DoubleType()),
    T.StructField("avg_repo_description_len", T.DoubleType()),
    T.StructField("has_bio", T.IntegerType()),
    T.StructField("has_company", T.IntegerType()),
    T.StructField("has_location", T.IntegerType()),
    T.StructField("has_blog", T.IntegerType()),
    T.StructField("commit_trend_slope", T.DoubleType()),
    T.StructField("activity_decay_lambda", T.DoubleType()),
    T.StructField("account_age_days", T.LongType()),
    T.StructField("years_active", T.DoubleType()),
    T.StructField("consistency_score", T.DoubleType()),
    T.StructField("developer_tier", T.IntegerType()),
    T.StructField("profile_type", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# Columns a profile table must carry to be loadable at all.
REQUIRED_PROFILE_COLUMNS = [
    "developer_id", "total_commits", "language_entropy", "has_readme_pct", "developer_tier",
]

LABEL = "developer_tier"
KEY = "developer_id"
SNAPSHOT_TIME = "captured_at"

# Proof-of-work counters: heavy tailed, capped at their 99th percentile when cleaning.
HEAVY_COUNTERS = ["total_commits", "stars_received", "pull_requests_merged", "issues_closed"]

# Counters that get an ln(1 + x) feature.
LOG_COUNTERS = ["total_commits", "stars_received", "pull_requests_merged", "issues_closed",
                "total_repos"]

# Public-profile flags summed into profile completeness.
PROFILE_FLAGS = ["has_bio", "has_company", "has_location", "has_blog"]

# The 28-feature model input, in training order.
FEATURES_28 = [
    "log_total_commits", "log_stars_received", "log_pull_requests_merged", "log_issues_closed",
    "log_total_repos", "commit_velocity", "recency_score", "repos_per_year", "pr_merge_rate",
    "language_entropy", "language_count", "framework_count", "primary_language_encoded",
    "has_readme_pct", "has_tests_pct", "has_ci_pct", "execution_quality",
    "commit_message_avg_len", "fork_to_original_ratio", "languages_per_repo_avg",
    "impact_weight", "profile_completeness", "avg_repo_description_len",
    "commit_trend_slope", "activity_decay_lambda", "years_active", "growth_momentum",
    "consistency_index",
]

# The 33-feature model input: the 28 plus the consistency score and four composite signals.
FEATURES_33 = FEATURES_28 + [
    "consistency_score", "tech_diversity", "quality_volume_ratio", "collab_index",
    "recent_activity_ratio",
]

# Feature types where they are not double.
FEATURE_TYPES = {
    "language_count": T.LongType(),
    "framework_count": T.LongType(),
    "primary_language_encoded": T.IntegerType(),
    "profile_completeness": T.IntegerType(),
}

# Weights of the five behavioural dimensions in the composite score (they sum to 1).
DIMENSION_WEIGHTS = {
    "proof_of_work": 0.30,
    "skill_genome": 0.25,
    "execution_pattern": 0.20,
    "thinking_blueprint": 0.15,
    "growth_signature": 0.10,
}

# Tier index -> name.
TIER_NAMES = ["Beginner", "Intermediate", "Expert"]

# Score cuts between tiers: below 0.33 Beginner, below 0.60 Intermediate, else Expert.
DEFAULT_TIER_CUTS = (0.33, 0.60)

# Midpoint of each tier's score band, blended into the 0-100 score.
TIER_MIDPOINTS = [16.5, 46.5, 83.0]

# Features whose batch percentiles are averaged into each dimension.
PERCENTILE_DIMENSION_FEATURES = {
    "pow_pct": ["log_total_commits", "commit_velocity", "log_pull_requests_merged",
                "recency_score"],
    "skill_pct": ["language_entropy", "language_count", "framework_count", "tech_diversity"],
    "execution_pct": ["execution_quality", "has_tests_pct", "consistency_score",
                      "quality_volume_ratio"],
    "thinking_pct": ["impact_weight", "profile_completeness", "collab_index"],
    "growth_pct": ["growth_momentum", "consistency_index", "recent_activity_ratio"],
}

# Probability column per class index.
PROB_COLUMNS = ["prob_beginner", "prob_intermediate", "prob_expert"]

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.ByteType,
                 T.FloatType)


def numeric_columns(schema: T.StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the integer and floating columns of a schema, in schema order."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]
