"""Per-developer commit activity from the event feed.

The event feed is the largest table and one automation account can hold a
large share of it, so every step is a map-side-combined aggregation:

1. redeliveries are collapsed per ``event_id`` on the few columns the counts
   need (a narrow shuffle, never the message text),
2. commits are counted per developer into 12 monthly slots in one grouped
   aggregation; a hot developer is pre-aggregated in every task,
3. trend and decay are arithmetic over those 12 slots, so the zero-filled
   month grid never has to be joined.

Months are calendar months in UTC, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.columns import utc_date
from tierwise.functions.language import UNKNOWN_LANGUAGE, entropy_of_counts
from tierwise.operators.dedup import dedup_profiles, earliest_per_key

DEFAULT_AS_OF = dt.date(2025, 1, 1)
EVENT_COUNT_COLUMNS = ["event_id", "developer_id", "event_type", "committed_at", "ingested_at"]


def _month_start(d: dt.date, months_back: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) - months_back
    return dt.date(idx // 12, idx % 12 + 1, 1)


def _ts(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def dedup_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: its first delivery (earliest ``ingested_at``)."""
    cols = columns or events.columns
    return earliest_per_key(events.select(*cols), "event_id", "ingested_at")


def monthly_slots(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  months: int = 12, event_type: str = "commit") -> DataFrame:
    """``developer_id, m0..m{months-1}``: commits per month before ``as_of``.

    Only developers with at least one commit in the window appear.
    """
    start = _month_start(as_of, months)
    first = dedup_events(events, EVENT_COUNT_COLUMNS)
    commits = first.where((F.col("event_type") == event_type)
                          & (F.col("committed_at") >= _ts(start))
                          & (F.col("committed_at") < _ts(as_of)))
    day = utc_date("committed_at")
    idx = (F.year(day) - start.year) * 12 + F.month(day) - start.month
    with_idx = commits.select("developer_id", idx.alias("_m"))
    return with_idx.groupBy("developer_id").agg(
        *[F.count_if(F.col("_m") == i).cast("long").alias(f"m{i}") for i in range(months)])


def monthly_activity(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     months: int = 12) -> DataFrame:
    """Zero-filled ``developer_id, month, commits`` for each of the months."""
    slots = monthly_slots(events, as_of, months)
    start = _month_start(as_of, months)
    names = [f"m{i}" for i in range(months)]
    long = slots.unpivot(["developer_id"], names, "_slot", "commits")
    month = F.add_months(F.lit(start), F.substring("_slot", 2, 3).cast("int"))
    return long.select("developer_id", month.alias("month"), F.col("commits").cast("long"))


def trend_slope(months: int = 12) -> Column:
    """Least-squares slope of slots m0..m{months-1} against their index."""
    ys = [F.col(f"m{i}") for i in range(months)]
    xbar = (months - 1) / 2.0
    sxx = sum((i - xbar) ** 2 for i in range(months))
    # sum((x - xbar)(y - ybar)) equals sum((x - xbar) y) because sum(x - xbar) = 0.
    sxy = sum((F.lit(i - xbar) * y for i, y in enumerate(ys)), F.lit(0.0))
    return sxy / F.lit(sxx)


def period_counts(months: int = 12, split: int = 6) -> tuple[Column, Column]:
    """Commits in the older slots [0, split) and the recent slots [split, months)."""
    old = sum((F.col(f"m{i}") for i in range(1, split)), F.col("m0"))
    recent = sum((F.col(f"m{i}") for i in range(split + 1, months)), F.col(f"m{split}"))
    return old, recent


def decay_rate(old: Column, recent: Column, delta_t: float = 1.0) -> Column:
    """-ln(recent / old) / delta_t; null when either count is 0."""
    return F.when((old > 0) & (recent > 0),
                  -F.ln(recent.cast("double") / old.cast("double")) / F.lit(delta_t))


def activity_trend(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   months: int = 12) -> DataFrame:
    """Least-squares slope of the monthly counts against month index 0..months-1."""
    slots = monthly_slots(events, as_of, months)
    ys = [F.col(f"m{i}") for i in range(months)]
    total = sum(ys[1:], ys[0])
    active = sum(((y > 0).cast("int") for y in ys[1:]), (ys[0] > 0).cast("int"))
    return slots.select("developer_id", total.cast("long").alias("commits"),
                        active.cast("int").alias("active_months"),
                        trend_slope(months).alias("commit_trend_slope"))


def activity_decay(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 12,
                   split: int = 6, delta_t: float = 1.0) -> DataFrame:
    """lambda = -ln(recent / old) / delta_t from the older and the recent period."""
    slots = monthly_slots(events, as_of, months)
    old, recent = period_counts(months, split)
    return slots.select("developer_id", old.cast("long").alias("a_old"),
                        recent.cast("long").alias("a_recent"),
                        decay_rate(old, recent, delta_t).alias("activity_decay_lambda"))


# -- SQL statements of the same aggregates, used to test the operators -------

DEDUP_EVENTS_SQL = """
SELECT * FROM commit_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
"""

_COMMITS_CTE = """
first AS (
  SELECT * FROM commit_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), c AS (
  SELECT developer_id,
    (year(committed_at) - 2024) * 12 + month(committed_at) - 1 AS m
  FROM first
  WHERE event_type = 'commit' AND committed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND committed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), grid AS (
  SELECT d.developer_id, g.m, count(c.m) AS commits
  FROM (SELECT DISTINCT developer_id FROM c) d CROSS JOIN range(12) g(m)
  LEFT JOIN c ON c.developer_id = d.developer_id AND c.m = g.m
  GROUP BY ALL
)"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {_COMMITS_CTE}
SELECT developer_id, (DATE '2024-01-01' + to_months(m::INTEGER))::DATE AS month,
  commits::BIGINT AS commits
FROM grid
"""

ACTIVITY_TREND_SQL = f"""
WITH {_COMMITS_CTE}
SELECT developer_id, sum(commits)::BIGINT AS commits,
  count(*) FILTER (WHERE commits > 0)::INTEGER AS active_months,
  sum((m - 5.5) * commits) / 143.0 AS commit_trend_slope
FROM grid GROUP BY developer_id
"""

ACTIVITY_DECAY_SQL = f"""
WITH {_COMMITS_CTE}, p AS (
  SELECT developer_id, sum(commits) FILTER (WHERE m < 6) AS a_old,
    sum(commits) FILTER (WHERE m >= 6) AS a_recent
  FROM grid GROUP BY developer_id
)
SELECT developer_id, a_old::BIGINT AS a_old, a_recent::BIGINT AS a_recent,
  CASE WHEN a_old > 0 AND a_recent > 0 THEN -ln(a_recent / a_old) / 1.0 END
    AS activity_decay_lambda
FROM p
"""

ACTIVITY_STREAM_COUNTS_SQL = """
WITH first AS (
  SELECT * FROM commit_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT developer_id, date_trunc('month', committed_at)::DATE AS month,
  count(*)::BIGINT AS commits
FROM first
WHERE event_type = 'commit' AND committed_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND committed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL
"""


def activity_signals(profiles: DataFrame, events: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Reported trend and decay of each developer's first snapshot next to measured ones.

    The measured values come from the event feed (``activity_trend`` and
    ``activity_decay`` over the 12 months before ``as_of``); both sides are one
    row per developer before the join, so a developer with a huge share of the
    feed is a single row here. Developers without commits in the window keep
    null measurements.
    """
    first = dedup_profiles(profiles.select("developer_id", "captured_at", "commit_trend_slope",
                                           "activity_decay_lambda"))
    slots = monthly_slots(events, as_of)
    old, recent = period_counts()
    measured = slots.select("developer_id", trend_slope().alias("measured_trend_slope"),
                            decay_rate(old, recent).alias("measured_decay_lambda"))
    j = first.join(measured, "developer_id", "left")
    return j.select(
        "developer_id", F.col("commit_trend_slope").alias("reported_trend_slope"),
        "measured_trend_slope",
        F.col("activity_decay_lambda").alias("reported_decay_lambda"), "measured_decay_lambda",
        (F.col("measured_trend_slope") - F.col("commit_trend_slope")).alias("trend_gap"),
        (F.col("measured_decay_lambda") - F.col("activity_decay_lambda")).alias("decay_gap"))


ACTIVITY_SIGNALS_SQL = f"""
WITH {_COMMITS_CTE}, m AS (
  SELECT developer_id, sum((m - 5.5) * commits) / 143.0 AS measured_trend_slope,
    sum(commits) FILTER (WHERE m < 6) AS a_old, sum(commits) FILTER (WHERE m >= 6) AS a_recent
  FROM grid GROUP BY developer_id
), p AS (
  SELECT developer_id, commit_trend_slope, activity_decay_lambda FROM developer_profiles
  QUALIFY row_number() OVER (PARTITION BY developer_id ORDER BY captured_at) = 1
)
SELECT p.developer_id, commit_trend_slope AS reported_trend_slope, measured_trend_slope,
  activity_decay_lambda AS reported_decay_lambda,
  CASE WHEN a_old > 0 AND a_recent > 0 THEN -ln(a_recent / a_old) END AS measured_decay_lambda,
  measured_trend_slope - commit_trend_slope AS trend_gap,
  (CASE WHEN a_old > 0 AND a_recent > 0 THEN -ln(a_recent / a_old) END) - activity_decay_lambda
    AS decay_gap
FROM p LEFT JOIN m USING (developer_id)
"""


def profiles_from_events(events: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Activity profile of each developer, built from the raw event feed.

    Events are first counted by developer, repository and language, then along
    repositories and along languages in one grouping. A developer with a large share of
    the feed is thus summed up in every task, and only their languages are ever listed.
    """
    window = 12
    first = dedup_events(events.withColumn("letters", F.length("message")),
                         [*EVENT_COUNT_COLUMNS, "repo_id", "language", "letters"])
    first = first.where((F.col("committed_at") >= _ts(start)) & (F.col("committed_at") < _ts(as_of)))
    commit = F.col("event_type") == "commit"
    day, since = utc_date("committed_at"), _month_start(as_of, window)
    month = (F.year(day) - since.year) * 12 + F.month(day) - since.month
    sums = {
        "total_commits": F.count_if(commit),
        "commits_last_90d": F.count_if(commit & (F.col("committed_at") >= _ts(as_of - dt.timedelta(days=90)))),
        "pull_requests_merged": F.count_if(F.col("event_type") == "pull_request_merged"),
        "issues_closed": F.count_if(F.col("event_type") == "issue_closed"),
        "letters": F.sum(F.when(commit, F.col("letters"))),
        "messages": F.count(F.when(commit, F.col("letters"))),
        **{f"m{i}": F.count_if(commit & (month == i)) for i in range(window)},
    }
    counted = (first.groupBy("developer_id", "repo_id", F.when(commit, F.col("language")).alias("language"))
               .agg(*[c.alias(name) for name, c in sums.items()]))
    # ``by_repo`` is 1 on rows of a repository and 0 on rows of a language.
    either = (counted.withColumn("spoken", F.col("language"))
              .groupingSets([["developer_id", "repo_id"], ["developer_id", "language"]],
                            "developer_id", "repo_id", "language")
              .agg(F.grouping("language").alias("by_repo"), F.count("spoken").alias("languages"),
                   *[F.sum(name).alias(name) for name in sums]))
    by_repo = F.col("by_repo") == 1
    language = F.struct((-F.col("total_commits")).alias("less"), "language")
    whole = either.groupBy("developer_id").agg(
        F.count_if(by_repo).alias("total_repos"),
        F.avg(F.when(by_repo & (F.col("languages") > 0), F.col("languages"))).alias("languages_per_repo_avg"),
        F.array_sort(F.collect_list(F.when(~by_repo & F.col("language").isNotNull(), language))).alias("ranked"),
        *[F.sum(F.when(by_repo, F.col(name))).alias(name) for name in sums])
    return whole.select(
        "developer_id", "total_commits", "commits_last_90d", "pull_requests_merged", "issues_closed", "total_repos",
        F.size("ranked").cast("long").alias("language_count"),
        entropy_of_counts(F.transform("ranked", lambda x: -x["less"])).alias("language_entropy"),
        F.coalesce(F.get("ranked", F.lit(0))["language"], F.lit(UNKNOWN_LANGUAGE)).alias("primary_language"),
        "languages_per_repo_avg", F.try_divide("letters", "messages").alias("commit_message_avg_len"),
        trend_slope(window).alias("commit_trend_slope"),
        decay_rate(*period_counts(window)).alias("activity_decay_lambda"))


PROFILES_FROM_EVENTS_SQL = """
WITH first AS (
  SELECT * FROM commit_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), e AS (
  SELECT *, event_type = 'commit' AS is_commit, (year(committed_at) - 2024) * 12 + month(committed_at) - 1 AS m
  FROM first WHERE committed_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND committed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), spoken AS (
  SELECT *, sum(k) OVER (PARTITION BY developer_id) AS n
  FROM (SELECT developer_id, language, count(*) AS k FROM e
        WHERE is_commit AND language IS NOT NULL GROUP BY ALL)
), lang AS (
  SELECT developer_id, count(*) AS language_count,
    round_even(sum(-k / (n + 1e-9) * log2(k / (n + 1e-9) + 1e-9)) * 10000.0, 0) / 10000.0 + 0.0 AS language_entropy,
    first(language ORDER BY k DESC, language) AS primary_language
  FROM spoken GROUP BY developer_id
), per_repo AS (
  SELECT developer_id, avg(n) AS languages_per_repo_avg
  FROM (SELECT developer_id, repo_id, count(DISTINCT language) AS n FROM e
        WHERE is_commit AND language IS NOT NULL GROUP BY ALL)
  GROUP BY developer_id
), months AS (
  SELECT developer_id, sum(m - 5.5) / 143.0 AS slope, count(*) FILTER (WHERE m < 6) AS a_old,
    count(*) FILTER (WHERE m >= 6) AS a_recent
  FROM e WHERE is_commit AND m >= 0 GROUP BY developer_id
), total AS (
  SELECT developer_id, count(*) FILTER (WHERE is_commit) AS total_commits,
    count(*) FILTER (WHERE is_commit AND committed_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00') AS commits_last_90d,
    count(*) FILTER (WHERE event_type = 'pull_request_merged') AS pull_requests_merged,
    count(*) FILTER (WHERE event_type = 'issue_closed') AS issues_closed,
    count(DISTINCT repo_id) AS total_repos, avg(length(message)) FILTER (WHERE is_commit) AS commit_message_avg_len
  FROM e GROUP BY developer_id
)
SELECT developer_id, total_commits, commits_last_90d, pull_requests_merged, issues_closed, total_repos,
  coalesce(language_count, 0) AS language_count, coalesce(language_entropy, 0.0)::DOUBLE AS language_entropy,
  coalesce(primary_language, 'Unknown') AS primary_language, languages_per_repo_avg, commit_message_avg_len,
  coalesce(slope, 0)::DOUBLE AS commit_trend_slope,
  CASE WHEN a_old > 0 AND a_recent > 0 THEN -ln(a_recent / a_old) END AS activity_decay_lambda
FROM total LEFT JOIN lang USING (developer_id) LEFT JOIN per_repo USING (developer_id)
LEFT JOIN months USING (developer_id)
"""
