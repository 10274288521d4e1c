"""Hand-built frames with known answers, nulls, ties and repeated rows."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwise.functions.language import (
    distinct_language_count,
    language_entropy,
    primary_language,
)
from tierwise.operators import cleaning as cln
from tierwise.operators import evaluation as ev
from tierwise.operators import profiling as prof
from tierwise.operators import sampling as smp
from tierwise.operators import scoring as sc
from tierwise.operators.dedup import earliest_per_key
from tierwise.operators.ranking import exact_quantiles, percentile_rank, unpivot_columns
from tierwise.sources.profiles import MissingColumnsError, load_profiles, write_profiles_csv


def test_language_list_functions(spark):
    df = spark.createDataFrame(
        [("Python,Python,Python",), ("Python,Go,Rust",), ("Go,Go,C",), ("",), (None,),
         ("Go, Go",), ("Go,C",)], "l string")
    rows = df.select("l", language_entropy("l").alias("e"),
                     distinct_language_count("l").alias("n"),
                     primary_language("l").alias("p")).collect()
    got = {r["l"]: (r["e"], r["n"], r["p"]) for r in rows}
    assert got["Python,Python,Python"][0] == 0.0
    assert got["Python,Go,Rust"][0] == 1.585
    assert got["Go,Go,C"][1] == 2
    assert got[""][1] == 1 and got[""][2] == "Unknown" and got[""][0] == 0.0
    assert got[None][1] == 1 and got[None][2] == "Unknown" and got[None][0] == 0.0
    assert got["Go, Go"][1] == 2
    assert got["Go,C"][2] == "Go"
    assert math.copysign(1.0, got["Python,Python,Python"][0]) == 1.0


def test_commit_velocity_example(spark):
    from tierwise.operators.features import add_features
    df = spark.createDataFrame([(500, 1.0)], "total_commits long, years_active double")
    for c in ["commits_last_90d", "stars_received", "pull_requests_merged", "issues_closed",
              "total_repos", "has_tests_pct", "has_readme_pct", "has_ci_pct", "has_bio",
              "has_company", "has_location", "has_blog", "commit_trend_slope",
              "activity_decay_lambda"]:
        df = df.withColumn(c, F.lit(0))
    assert add_features(df).collect()[0]["commit_velocity"] == 9.434


def test_quantiles_cap_and_skew(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (100,), (None,)], "x long")
    report, capped = cln.winsorize_upper(df, ["x"])
    r = report.collect()[0]
    assert abs(r["cap"] - 96.16) < 1e-9 and r["rows_capped"] == 1
    assert sorted(v["x"] for v in capped.collect() if v["x"] is not None)[-1] == pytest.approx(96.16)
    assert capped.where(F.col("x").isNull()).count() == 1
    sk = prof.skewness_report(df, ["x"]).collect()[0]
    assert sk["skewness"] == 2.232 and sk["kurtosis"] == 4.987 and sk["recommendation"] == "log1p"


def test_exact_quantiles_match_numpy_on_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 20, size=500).tolist() + [7] * 300 + rng.normal(size=400).tolist()
    groups = [i % 3 for i in range(len(vals))]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)],
                               "g int, value double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], {"q1": 0.25, "q9": 0.9}).collect()}
    for g in range(3):
        arr = np.array([v for gg, v in zip(groups, vals) if gg == g], dtype=float)
        assert q[g]["q1"] == pytest.approx(np.quantile(arr, 0.25))
        assert q[g]["q9"] == pytest.approx(np.quantile(arr, 0.9))


def test_percentile_rank_average_ties(spark):
    df = spark.createDataFrame([(10,), (20,), (20,), (30,), (None,)], "v long")
    got = sorted((r["v"], r["pct"]) for r in percentile_rank(df, "v").collect()
                 if r["v"] is not None)
    assert [p for _, p in got] == [0.25, 0.625, 0.625, 1.0]
    one = spark.createDataFrame([(5,)], "v long")
    assert percentile_rank(one, "v").collect()[0]["pct"] == 1.0


def test_percentile_rank_survives_repartition(spark):
    rng = np.random.default_rng(1)
    data = [(int(v),) for v in rng.integers(0, 50, 2000)] + [(int(v),) for v in
                                                             rng.integers(0, 10**6, 3000)]
    a = percentile_rank(spark.createDataFrame(data, "v long"), "v")
    b = percentile_rank(spark.createDataFrame(data, "v long").repartition(13), "v")
    assert sorted(a.collect()) == sorted(b.collect())
    vals = np.array([d[0] for d in data])
    for row in a.limit(50).collect():
        below, ties = (vals < row["v"]).sum(), (vals == row["v"]).sum()
        assert row["pct"] == pytest.approx((below + (ties + 1) / 2) / len(vals))


def test_gini_three_equal_classes(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)] * 5, "developer_tier int")
    r = prof.gini_impurity(df).collect()[0]
    assert r["gini"] == 0.6667 and r["balanced"] and r["classes"] == 3


def test_tier_cuts_and_names(spark):
    df = spark.createDataFrame([(0.3299,), (0.33,), (0.60,), (None,)], "s double")
    rows = df.select(sc.tier_of(F.col("s")).alias("t"),
                     sc.tier_name(sc.tier_of(F.col("s"))).alias("n")).collect()
    assert [r["t"] for r in rows] == [0, 1, 2, None]
    assert [r["n"] for r in rows] == ["Beginner", "Intermediate", "Expert", None]


def test_decode_ties_pick_lowest(spark):
    df = spark.createDataFrame([("d", "m", 0.4, 0.4, 0.2)],
                               "developer_id string, model string, prob_beginner double, "
                               "prob_intermediate double, prob_expert double")
    r = sc.decode_probabilities(df).collect()[0]
    assert r["tier"] == 0 and r["confidence"] == 0.4


def test_one_row_batch_scores_70_8(spark):
    probs = spark.createDataFrame([("d", 0.7, 0.2, 0.1)],
                                  "developer_id string, prob_beginner double, "
                                  "prob_intermediate double, prob_expert double")
    feats = spark.createDataFrame([("d",)], "developer_id string")
    for f in sc._percentile_features():
        feats = feats.withColumn(f, F.lit(1.0))
    r = sc.continuous_scores(probs, feats).collect()[0]
    assert r["dna_score"] == 70.8 and r["tier"] == 0


def test_macro_f1_example(spark):
    df = spark.createDataFrame([("m", 0, 1), ("m", 1, 1), ("m", 2, 1)],
                               "model string, actual int, predicted int")
    r = ev.evaluate_predictions(df).collect()[0]
    assert r["f1_macro"] == 0.1667 and r["accuracy"] == 0.3333


def test_dedup_keeps_earliest_with_hot_key(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("hot", t0 + dt.timedelta(seconds=i), i) for i in range(3000)]
    rows += [("a", t0 + dt.timedelta(days=1), 1), ("a", t0, 2), ("a", t0, 2)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long").repartition(7)
    out = {r["k"]: r["v"] for r in earliest_per_key(df, "k", "ts").collect()}
    assert out == {"hot": 0, "a": 2}


def test_drop_inactive_keeps_nulls(spark):
    df = spark.createDataFrame([(0, 0, 1), (0, 0, None), (0, 1, 0), (0, 0, 0)],
                               "total_commits long, stars_received long, total_repos long")
    assert cln.drop_inactive(df).count() == 2


def test_student_t_p_value_against_integration():
    t, dof = 2.137, 1022.0
    xs = np.linspace(-60, 60, 2_000_001)
    from math import lgamma
    c = math.exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    pdf = c * (1 + xs ** 2 / dof) ** (-(dof + 1) / 2)
    tail = np.trapezoid(pdf[xs >= t], xs[xs >= t])
    p = prof.student_t_two_sided_p(np.array([t]), np.array([dof]))[0]
    assert p == pytest.approx(2 * tail, rel=1e-4)
    p3 = prof.student_t_two_sided_p(np.array([1.0]), np.array([1.0]))[0]
    assert p3 == pytest.approx(0.5, rel=1e-9)


def test_stratified_split_fractions_and_determinism(spark):
    rows = [(f"dev_{i:05d}", i % 3 if i % 7 else 0) for i in range(3001)]
    df = spark.createDataFrame(rows, "developer_id string, developer_tier int")
    a = smp.stratified_split(df)
    b = smp.stratified_split(df.repartition(11).orderBy(F.rand(5)))
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["developer_tier"], r["split"]): r["count"]
              for r in a.groupBy("developer_tier", "split").count().collect()}
    for tier in range(3):
        n = sum(v for (t, _), v in counts.items() if t == tier)
        for name, frac in smp.SPLITS_70_15_15.items():
            assert abs(counts[(tier, name)] - frac * n) <= 1


def test_folds_balanced(spark):
    rows = [(f"dev_{i:05d}", i % 3) for i in range(1003)]
    df = spark.createDataFrame(rows, "developer_id string, developer_tier int")
    sizes = {}
    for r in smp.stratified_folds(df).groupBy("developer_tier", "fold").count().collect():
        sizes.setdefault(r["developer_tier"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())


def test_balance_and_noise(spark):
    rows = [(f"dev_{i:05d}", 0 if i < 500 else (1 if i < 1500 else 2)) for i in range(2200)]
    df = spark.createDataFrame(rows, "developer_id string, developer_tier int")
    sizes = {r["developer_tier"]: r["count"]
             for r in smp.balance_classes(df, slack=133).groupBy("developer_tier")
             .count().collect()}
    assert sizes == {0: 500, 1: 633, 2: 633}
    noisy = smp.inject_label_noise(df).collect()
    changed = sum(r["noisy_tier"] != r["developer_tier"] for r in noisy)
    n = len(noisy)
    assert abs(changed / n - 0.08) <= 4 * math.sqrt(0.08 * 0.92 / n)


def test_sample_rows_counts_repeats(spark):
    # Made-up rows: one row repeated 900 times next to 100 distinct rows.
    rows = [("same", 1)] * 900 + [(f"r{i}", i) for i in range(100)] + [(None, 5)]
    df = spark.createDataFrame(rows, "a string, b long")
    s = smp.sample_rows(df, n=200, seed=7).collect()
    assert len(s) == 200 and all(r["a"] is not None for r in s)
    same = sum(r["a"] == "same" for r in s)
    assert 140 < same < 220
    assert smp.sample_rows(df, n=5000).count() == 1000


def test_profile_loader_round_trip_and_missing_columns(spark, sf0001, scratch):
    path = os.path.join(sf0001, "developer_profiles.parquet")
    parquet = load_profiles(spark, path)
    csv_path = os.path.join(scratch, "profiles_csv")
    write_profiles_csv(parquet, csv_path)
    text = load_profiles(spark, csv_path, fmt="csv")
    assert sorted(parquet.collect()) == sorted(text.collect())
    broken = os.path.join(scratch, "broken")
    parquet.drop("developer_tier", "language_entropy").write.parquet(broken)
    with pytest.raises(MissingColumnsError) as err:
        load_profiles(spark, broken)
    assert "developer_tier" in str(err.value) and "language_entropy" in str(err.value)


def test_correlation_symmetric_and_constant_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in prof.correlation_matrix(df).collect()}
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None


def test_approx_percentiles_within_tolerance(spark, sf001):
    from tierwise.operators.features import engineer_features_33
    from tierwise.sources.tables import read_table
    feats = engineer_features_33(read_table(spark, sf001, "developer_profiles"))
    exact = {r["developer_id"]: r for r in sc.percentile_dimensions(feats).collect()}
    approx = {r["developer_id"]: r for r in sc.approx_percentile_dimensions(feats).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for c in ["pow_pct", "skill_pct", "execution_pct", "thinking_pct", "growth_pct",
                  "raw_score"]:
            assert abs(e[c] - approx[k][c]) <= 0.01


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a long, b long")
    assert unpivot_columns(df, ["a", "b"]).count() == 2


def test_job_reports(spark, sf0001):
    from tierwise.plans import table_jobs
    kept = table_jobs.drop_inactive(spark, sf0001).count()
    rep = table_jobs.report("drop_inactive")
    total = spark.read.parquet(os.path.join(sf0001, "developer_profiles.parquet")).count()
    assert rep["rows_in"] == total and rep["rows_out"] == kept
    table_jobs.dedup_events(spark, sf0001)
    rep = table_jobs.report("dedup_events")
    assert rep["removed"] > 0 and rep["rows_out"] > 0
    table_jobs.build_feature_matrix(spark, sf0001)
    rep = table_jobs.report("build_feature_matrix")
    assert rep["skipped"] == ["tech_diversity", "quality_volume_ratio", "collab_index",
                              "recent_activity_ratio"] and rep["shape"][1] == 29


def test_quality_summary_counts_rows_with_nulls_in_different_places(spark):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "c", 2)],
                               "x string, y string, k int")
    r = prof.quality_summary(df, "t", "k").collect()[0]
    assert r["rows"] == 4 and r["duplicate_rows"] == 1 and r["duplicate_keys"] == 2
    assert r["null_cells"] == 3


def test_results_sink_round_trip(spark, sf0001, scratch):
    from tierwise.operators.evaluation import evaluate_predictions
    from tierwise.sources.sinks import read_results, save_results
    metrics = evaluate_predictions(
        spark.read.parquet(os.path.join(sf0001, "model_predictions.parquet")))
    for fmt in ("csv", "parquet", "json"):
        path = os.path.join(scratch, f"metrics_{fmt}")
        save_results(metrics, path, fmt)
        save_results(metrics, path, fmt)
        back = read_results(spark, path, fmt, schema=metrics.schema)
        assert sorted(back.select(*metrics.columns).collect()) == sorted(metrics.collect())
    with pytest.raises(ValueError):
        save_results(metrics, os.path.join(scratch, "x"), "xlsx")


def test_developers_without_all_members_do_not_count_in_the_percentiles(spark):
    """Made-up predictions; the last developer lacks one member of the ensemble."""
    from tierwise.operators import scoring
    from tierwise.schema import FEATURES_33
    models = ["gbm", "mlp", "svm_rbf"]
    rows = [(f"d{i}", m, 1, 1, 0.2, 0.5, 0.3) for i in range(4) for m in models if i < 3 or m != "mlp"]
    preds = spark.createDataFrame(rows, "developer_id string, model string, actual int, predicted int, "
                                        "prob_beginner double, prob_intermediate double, prob_expert double")
    feats = spark.createDataFrame([(f"d{i}", *[float(i + 1)] * 33) for i in range(4)],
                                  "developer_id string, " + ", ".join(f"{f} double" for f in FEATURES_33))
    scores = {r["developer_id"]: r["dna_score"] for r in scoring.continuous_scores(scoring.soft_vote(preds), feats).collect()}
    whole = preds.where("developer_id != 'd3'")
    assert scores == {r["developer_id"]: r["dna_score"] for r in
                      scoring.continuous_scores(scoring.soft_vote(whole), feats.where("developer_id != 'd3'")).collect()}
    assert sorted(scores) == ["d0", "d1", "d2"] and scores["d0"] < scores["d2"]


def test_entropy_of_a_very_long_list(spark):
    tokens = [f"t{i % 50_000}" for i in range(100_000)]
    df = spark.createDataFrame([(",".join(tokens),), ("b,a,b,,a,b",), (",",)], "l string")
    got = [r[0] for r in df.select(language_entropy("l")).collect()]
    assert got[0] == pytest.approx(math.log2(50_000), abs=1e-3)
    expected = -sum(k / 6 * math.log2(k / 6) for k in (3, 2, 1))
    assert got[1:] == [pytest.approx(expected, abs=1e-4), 0.0]


def test_labels_are_numbered_across_parts(spark):
    labels = [f"l{i * 7919 % 5000}" for i in range(6000)] + [None, None, "", "É", "z", "Z"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "id long, primary_language string").repartition(7)
    encoder = cln.fit_language_encoder(df)
    known = sorted({"nan" if v is None else v for v in labels})
    assert {r["label"]: r["code"] for r in encoder.collect()} == {v: i for i, v in enumerate(known)}
    assert encoder.where("label = 'nan'").first()["rows"] == 2
    new = spark.createDataFrame([(1, "never seen"), (2, None), (3, "z"), (3, "z")], df.schema)
    codes = cln.apply_language_encoder(new, encoder)
    assert codes.columns == ["id", "primary_language", "primary_language_encoded"]
    assert sorted((r[0], r[2]) for r in codes.collect()) == [
        (1, len(known)), (2, known.index("nan")), (3, known.index("z")), (3, known.index("z"))]
    assert cln.fit_language_encoder(df.limit(0)).count() == 0


def test_shuffles_of_event_jobs_grow_with_the_feed(spark, sf0001, monkeypatch):
    from tierwise import session
    from tierwise.plans import table_jobs as jobs
    from tierwise.sources.tables import read_table
    rows = read_table(spark, sf0001, "commit_events").count()
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", rows // 40)
    key, seen = "spark.sql.shuffle.partitions", []
    before, build = spark.conf.get(key), jobs.act.profiles_from_events
    monkeypatch.setattr(jobs.act, "profiles_from_events", lambda events: seen.append(spark.conf.get(key)) or build(events))
    assert jobs.profiles_from_events(spark, sf0001).count() > 0
    assert int(before) < 40 <= int(seen[0]) <= 41 and spark.conf.get(key) == before
