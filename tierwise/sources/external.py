"""Mapping another platform's user export onto the profile schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.columns import safe_div
from tierwise.functions.language import language_entropy, primary_language

# Export column -> profile column.
EXTERNAL_RENAMES = {
    "login": "developer_id",
    "total_commit_count_estimate": "total_commits",
    "active_days_last_90": "commits_last_90d",
    "public_repos": "total_repos",
    "pr_review_events": "pull_requests_merged",
    "issue_comment_events": "issues_closed",
    "total_stars_received": "stars_received",
    "has_readme_ratio": "has_readme_pct",
    "account_age_years": "years_active",
}

FLAGS = ["has_bio", "has_company", "has_location", "has_blog"]

# Profile signals the export does not carry; they are set to zero.
ABSENT_SIGNALS = {
    "framework_count": "long",
    "has_tests_pct": "double",
    "has_ci_pct": "double",
    "commit_message_avg_len": "double",
    "languages_per_repo_avg": "double",
    "commit_trend_slope": "double",
    "activity_decay_lambda": "double",
    "avg_repo_description_len": "double",
}


def map_external_schema(users: DataFrame, carry: F.Column | None = None) -> DataFrame:
    """One profile-shaped row per export row (repeats kept), in a single projection.

    ``carry`` is an extra column (for example a struct of the export's own
    columns) appended unchanged.
    """
    r = EXTERNAL_RENAMES
    langs = F.coalesce(F.col("languages_list"), F.lit(""))
    forked, original = F.col("forked_repos"), F.col("original_repos")
    cols = [
        F.col("user_id").cast("long"),
        F.col("login").alias(r["login"]),
        F.col("account_age_days").cast("long"),
        F.col("total_commit_count_estimate").cast("long").alias("total_commits"),
        F.col("active_days_last_90").cast("long").alias("commits_last_90d"),
        F.col("public_repos").cast("long").alias("total_repos"),
        F.col("pr_review_events").cast("long").alias("pull_requests_merged"),
        F.col("issue_comment_events").cast("long").alias("issues_closed"),
        F.col("total_stars_received").cast("long").alias("stars_received"),
        langs.alias("languages_used"),
        F.col("has_readme_ratio").cast("double").alias("has_readme_pct"),
        F.coalesce(safe_div(forked, forked + original), F.lit(0.0)).alias("fork_to_original_ratio"),
        F.col("account_age_years").cast("double").alias("years_active"),
    ]
    cols += [F.col(f).cast("int").alias(f) for f in FLAGS]
    cols += [
        F.col("bio_length").cast("long"),
        F.col("avg_repo_size_kb").cast("double"),
        primary_language(langs).alias("primary_language"),
        language_entropy(langs).alias("language_entropy"),
    ]
    cols += [F.lit(0).cast(t).alias(name) for name, t in ABSENT_SIGNALS.items()]
    if carry is not None:
        cols.append(carry)
    return users.select(*cols)


MAP_EXTERNAL_SCHEMA_COLUMNS = [
    "user_id", "developer_id", "account_age_days", "total_commits", "commits_last_90d",
    "total_repos", "pull_requests_merged", "issues_closed", "stars_received", "languages_used",
    "has_readme_pct", "fork_to_original_ratio", "years_active", "has_bio", "has_company",
    "has_location", "has_blog", "bio_length", "avg_repo_size_kb", "primary_language",
    "language_entropy", "framework_count", "has_tests_pct", "has_ci_pct",
    "commit_message_avg_len", "languages_per_repo_avg", "commit_trend_slope",
    "activity_decay_lambda", "avg_repo_description_len",
]

# Shannon entropy of a comma list in DuckDB: distinct tokens with their counts.
ENTROPY_SQL_TEMPLATE = """
(CASE WHEN {c} IS NULL OR {c} = '' THEN 0.0 ELSE
  round_even(list_sum(list_transform(list_distinct(string_split({c}, ',')),
    lambda t: -(len(list_filter(string_split({c}, ','), lambda x: x = t))
               / (len(string_split({c}, ',')) + 1e-9))
              * log2(len(list_filter(string_split({c}, ','), lambda x: x = t))
                     / (len(string_split({c}, ',')) + 1e-9) + 1e-9))) * 10000.0, 0)
  / 10000.0 + 0.0 END)
"""


def entropy_sql(c: str) -> str:
    return ENTROPY_SQL_TEMPLATE.format(c=c).strip()


MAP_EXTERNAL_SCHEMA_SQL = f"""
SELECT user_id, login AS developer_id, account_age_days,
  total_commit_count_estimate AS total_commits, active_days_last_90 AS commits_last_90d,
  public_repos AS total_repos, pr_review_events AS pull_requests_merged,
  issue_comment_events AS issues_closed, total_stars_received AS stars_received,
  coalesce(languages_list, '') AS languages_used, has_readme_ratio AS has_readme_pct,
  CASE WHEN forked_repos + original_repos = 0 THEN 0.0
       ELSE forked_repos / (forked_repos + original_repos)::DOUBLE END AS fork_to_original_ratio,
  account_age_years AS years_active,
  has_bio::INTEGER AS has_bio, has_company::INTEGER AS has_company,
  has_location::INTEGER AS has_location, has_blog::INTEGER AS has_blog,
  bio_length, avg_repo_size_kb,
  CASE WHEN coalesce(languages_list, '') = '' THEN 'Unknown'
       ELSE split_part(languages_list, ',', 1) END AS primary_language,
  {entropy_sql('languages_list')} AS language_entropy,
  0::BIGINT AS framework_count, 0.0::DOUBLE AS has_tests_pct, 0.0::DOUBLE AS has_ci_pct,
  0.0::DOUBLE AS commit_message_avg_len, 0.0::DOUBLE AS languages_per_repo_avg,
  0.0::DOUBLE AS commit_trend_slope, 0.0::DOUBLE AS activity_decay_lambda,
  0.0::DOUBLE AS avg_repo_description_len
FROM external_users
"""
