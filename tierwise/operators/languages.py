"""Row-level language-list queries: distinct count, entropy, primary language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.language import (
    distinct_language_count,
    language_entropy,
    primary_language,
)
from tierwise.sources.external import entropy_sql


def language_count(profiles: DataFrame) -> DataFrame:
    """Distinct comma-separated tokens of each profile's list (untrimmed, case-sensitive)."""
    return profiles.select("developer_id", "captured_at", "languages_used",
                           distinct_language_count("languages_used")
                           .alias("language_count_from_list"))


def list_entropy(users: DataFrame) -> DataFrame:
    """Shannon entropy in bits of each export row's language list."""
    return users.select(F.col("user_id").cast("long"), "languages_list",
                        language_entropy("languages_list").alias("entropy"))


def list_primary_language(users: DataFrame) -> DataFrame:
    """First entry of each export row's language list, or 'Unknown'."""
    return users.select(F.col("user_id").cast("long"), "languages_list",
                        primary_language("languages_list").alias("primary_language"))


LANGUAGE_COUNT_SQL = """
SELECT developer_id, captured_at, languages_used,
  len(list_distinct(string_split(coalesce(languages_used, ''), ',')))::INTEGER
    AS language_count_from_list
FROM developer_profiles
"""

LANGUAGE_ENTROPY_SQL = f"""
SELECT user_id, languages_list, {entropy_sql('languages_list')} AS entropy
FROM external_users
"""

PRIMARY_LANGUAGE_SQL = """
SELECT user_id, languages_list,
  CASE WHEN coalesce(languages_list, '') = '' THEN 'Unknown'
       ELSE split_part(languages_list, ',', 1) END AS primary_language
FROM external_users
"""
