"""Rows at the edges of what the operators promise: nulls, constants, time zones, quoted text."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierwise.operators import activity, cleaning, features, profiling
from tierwise.plans import table_jobs
from tierwise.sources import profiles
from tierwise.sources.tables import read_table


def test_null_years_give_no_recent_activity(spark, sf0001):
    rows = read_table(spark, sf0001, "developer_profiles").withColumn("years_active", F.lit(None).cast("double"))
    got = features.engineer_features_33(rows).agg(F.max("recent_activity_ratio")).first()[0]
    assert got == 0


def test_perfect_correlation_has_p_value_zero(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i) for i in range(10)], "x double, y double")
    row = profiling.linear_association(df, "x", "y").first()
    assert row["r"] == pytest.approx(1) and row["p_value"] == pytest.approx(0, abs=1e-9)


def test_all_null_column_keeps_its_row(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    caps = {r["column"]: r for r in cleaning.winsorize_upper(df, ["a", "b"])[0].collect()}
    assert caps["b"]["cap"] is None and caps["b"]["rows_capped"] == 0
    fences = profiling.iqr_outliers(df, ["a", "b"]).collect()
    assert [r["column"] for r in fences] == ["a", "b"] and fences[1]["outliers"] == 0


def test_months_are_utc_in_any_session_zone(spark):
    late = dt.datetime(2024, 1, 31, 22, 0, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, "dev", "commit", late, late)], "event_id long, developer_id string, "
                                   "event_type string, committed_at timestamp, ingested_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = activity.monthly_activity(events).where("commits > 0").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["month"], r["commits"]) for r in got] == [(dt.date(2024, 1, 1), 1)]


def test_quoted_text_survives_the_text_copy(spark, sf0001, scratch):
    tricky = 'Go, "C"\nRust'
    rows = read_table(spark, sf0001, "developer_profiles").limit(3).withColumn("languages_used", F.lit(tricky))
    path = os.path.join(scratch, "copy.csv")
    profiles.write_profiles_csv(rows, path)
    back = profiles.load_profiles(spark, path)
    assert [r[0] for r in back.select("languages_used").collect()] == [tricky] * 3


def test_scaler_statistics_and_rows_are_written(spark, sf0001, scratch):
    out = os.path.join(scratch, "scale")
    stats = table_jobs.standard_scale(spark, sf0001, out_dir=out)
    assert stats.count() == spark.read.parquet(os.path.join(out, "scaler")).count() == 33
    means = spark.read.parquet(os.path.join(out, "scaled")).agg(F.avg("commit_velocity")).first()[0]
    assert means == pytest.approx(0, abs=1e-6)


def test_linear_association_matches_least_squares(spark, sf0001):
    import numpy as np
    rows = read_table(spark, sf0001, "developer_profiles").select("language_entropy", "years_active")
    got = profiling.linear_association(rows, "language_entropy", "years_active").first()
    x, y = rows.dropna().toPandas().to_numpy(float).T
    assert got["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert 0 <= got["p_value"] <= 1


def test_sampled_rows_are_rows_of_the_table(spark, sf0001):
    from tierwise.operators.sampling import sample_rows
    rows = read_table(spark, sf0001, "developer_profiles")
    drawn = sample_rows(rows, 40)
    assert drawn.count() == 40 and drawn.exceptAll(rows).isEmpty()
    assert sorted(map(str, drawn.collect())) == sorted(map(str, sample_rows(rows.repartition(5), 40).collect()))


def test_approximate_quartiles_are_near_values_of_the_column(spark, sf0001):
    import numpy as np
    rows = read_table(spark, sf0001, "developer_profiles")
    for r in profiling.approx_describe(rows).collect():
        x = np.sort(rows.select(F.col(r["column"]).cast("double")).dropna().toPandas().to_numpy()[:, 0])
        assert (r["count"], r["min"], r["max"]) == (len(x), x[0], x[-1])
        assert r["mean"] == pytest.approx(x.mean()) and r["std"] == pytest.approx(x.std(ddof=1))
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            low, high = np.searchsorted(x, r[name], "left"), np.searchsorted(x, r[name], "right")
            assert low < high and low - 0.01 * len(x) - 1 <= p * len(x) <= high + 0.01 * len(x) + 1
