"""Incremental per-developer monthly commit counts from the event feed.

Structured Streaming job over a folder of event files read in arrival order:

* rows whose ``committed_at`` lies outside the accepted clock range are
  dropped *before* the watermark, so a skewed clock (1970 or six years ahead)
  never moves event time; their number is reported through ``observe``;
* the watermark trails the latest accepted ``committed_at`` by the lateness
  allowance (45 days), and ``dropDuplicatesWithinWatermark`` counts each
  ``event_id`` once however often it is redelivered;
* commits are counted per (developer, calendar month) in a stateful
  aggregation, and every micro-batch writes the counts that it changed to a
  folder of its own. A batch replayed after a failure overwrites only its own
  folder, so readers always find a whole table. Counts only grow, so the
  largest one of a developer and month is the latest.

Progress and state live in the checkpoint folder, so a stopped query resumes
where it left off without losing or double counting events.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from tierwise.functions.columns import utc_date

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("developer_id", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("message", T.StringType()),
])


@dataclass
class StreamSettings:
    """Clock range, lateness allowance and batch size of the counting stream.

    Every batch has a fixed cost in each partition of the state. ``bytes_per_batch``
    therefore takes as many files at once as make up that size; without it a batch is
    ``files_per_batch`` files.
    """
    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2025, 1, 1)
    lateness: str = "45 days"
    files_per_batch: int = 1
    bytes_per_batch: int | None = None
    event_type: str = "commit"


def _ts(d: dt.date):
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def commit_count_stream(events: DataFrame, settings: StreamSettings) -> DataFrame:
    """The streaming plan: range filter, watermark, redelivery dedup, monthly counts."""
    in_range = (F.col("committed_at") >= _ts(settings.start)) & \
        (F.col("committed_at") < _ts(settings.end))
    observed = events.observe("clock_check",
                              F.count(F.lit(1)).alias("rows_seen"),
                              F.count_if(~F.coalesce(in_range, F.lit(False)))
                              .alias("rows_out_of_range"))
    accepted = observed.where(in_range).select("event_id", "developer_id", "event_type",
                                               "committed_at")
    deduped = (accepted.withWatermark("committed_at", settings.lateness)
               .dropDuplicatesWithinWatermark(["event_id"]))
    commits = deduped.where(F.col("event_type") == settings.event_type)
    return (commits.groupBy("developer_id",
                            F.trunc(utc_date("committed_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("commits")))


class ClockReport(StreamingQueryListener):
    """Sums the clock check over all batches of one stream, however many there are."""

    def __init__(self, name: str):
        self._name, self._id = name, None
        self.ended = threading.Event()
        self.totals = {"rows_seen": 0, "rows_out_of_range": 0, "batches": 0}

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._id = event.runId

    def onQueryProgress(self, event) -> None:
        check = event.progress.observedMetrics.get("clock_check")
        if event.progress.runId == self._id and check is not None and event.progress.numInputRows:
            self.totals["batches"] += 1
            for name in ("rows_seen", "rows_out_of_range"):
                self.totals[name] += int(check[name] or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._id:
            self.ended.set()


def run_commit_count_stream(spark: SparkSession, source: str, result_path: str,
                            checkpoint: str, settings: StreamSettings | None = None) -> dict:
    """Process every file available under ``source`` now, then stop.

    ``source`` is a folder or glob of Parquet event files. A later call with
    the same ``checkpoint`` resumes with the files that arrived since. Returns
    the clock-check metrics summed over this run's batches.
    """
    settings = settings or StreamSettings()
    limit = (("maxBytesPerTrigger", settings.bytes_per_batch) if settings.bytes_per_batch
             else ("maxFilesPerTrigger", settings.files_per_batch))
    events = spark.readStream.schema(EVENT_SCHEMA).option(*limit).parquet(source)
    counts = commit_count_stream(events, settings)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(result_path, f"batch={batch_id}"))

    name = f"commit-counts-{uuid.uuid4().hex}"
    report = ClockReport(name)
    spark.streams.addListener(report)
    try:
        handle = (counts.writeStream.outputMode("update").queryName(name)
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(write_batch).trigger(availableNow=True).start())
        handle.awaitTermination()
        # Reports arrive in order, so all batches are in once the end is.
        report.ended.wait(timeout=60)
    finally:
        spark.streams.removeListener(report)
    return report.totals


def read_commit_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest count of each developer and month."""
    return (spark.read.parquet(result_path).groupBy("developer_id", "month")
            .agg(F.max("commits").alias("commits")))
