"""The commit-count stream survives a stop and restart and equals the batch count."""

import os
import shutil

import numpy as np

from tests.oracle import assert_same
from tierwise.operators.activity import ACTIVITY_STREAM_COUNTS_SQL
from tierwise.streaming.activity_stream import StreamSettings, read_commit_counts, run_commit_count_stream


def test_stream_resumes_without_loss_or_double_counting(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "commit_events.parquet")).toPandas()
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    clock = [1_000_000_000]

    def publish(part, idx):
        stage = os.path.join(scratch, f"stage{part}")
        spark.createDataFrame(events.iloc[idx]).coalesce(1).write.parquet(stage)
        for name in sorted(os.listdir(stage)):
            if name.endswith(".parquet"):
                dst = os.path.join(source, f"part{part:02d}.parquet")
                shutil.copy(os.path.join(stage, name), dst)
                clock[0] += 10
                os.utime(dst, (clock[0], clock[0]))

    chunks = np.array_split(np.arange(len(events)), 6)
    for i in range(3):
        publish(i, chunks[i])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = run_commit_count_stream(spark, source, out, ckpt)
    for i in range(3, 6):
        publish(i, chunks[i])
    second = run_commit_count_stream(spark, source, out, ckpt)
    assert first["rows_seen"] + second["rows_seen"] == len(events)
    assert first["rows_out_of_range"] + second["rows_out_of_range"] > 0
    assert_same(read_commit_counts(spark, out), ACTIVITY_STREAM_COUNTS_SQL, sf001)


def test_clock_report_covers_more_batches_than_spark_remembers(spark, scratch):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        source = os.path.join(scratch, "feed")
        for day in range(1, 7):
            year = 1970 if day == 1 else 2024
            spark.sql(f"""SELECT {day}L event_id, 'dev' developer_id, 'commit' event_type,
                          TIMESTAMP '{year}-05-0{day} 12:00:00' committed_at""") \
                .coalesce(1).write.mode("append").parquet(source)
        out = os.path.join(scratch, "out")
        report = run_commit_count_stream(spark, source, out, os.path.join(scratch, "ckpt"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert report == {"rows_seen": 6, "rows_out_of_range": 1, "batches": 6}
    assert [r["commits"] for r in read_commit_counts(spark, out).collect()] == [5]


def test_small_files_share_a_batch(spark, scratch):
    source = os.path.join(scratch, "feed")
    for day in range(1, 7):
        spark.sql(f"""SELECT {day % 4}L event_id, 'dev' developer_id, 'commit' event_type,
                      TIMESTAMP '2024-05-0{day} 12:00:00' committed_at""") \
            .coalesce(1).write.mode("append").parquet(source)
    out = os.path.join(scratch, "out")
    report = run_commit_count_stream(spark, source, out, os.path.join(scratch, "ckpt"),
                                     StreamSettings(bytes_per_batch=1 << 20))
    assert report == {"rows_seen": 6, "rows_out_of_range": 0, "batches": 1}
    assert [r["commits"] for r in read_commit_counts(spark, out).collect()] == [4]
