"""Jobs over the project's tables: each reads what it needs from a data folder,
runs one operator chain and returns the result DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write outputs take an
``out_dir`` and default to a fresh folder under the session's shared
checkpoint directory. Reports (rows removed, caps, null counts, ...) go to the
module logger.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import activity as act
from tierwise.operators import cleaning as cln
from tierwise.operators import evaluation as ev
from tierwise.operators import features as fe
from tierwise.operators import languages as lang
from tierwise.operators import profiling as prof
from tierwise.operators import sampling as smp
from tierwise.operators import scoring as sc
from tierwise.operators.dedup import dedup_profiles as first_snapshots
from tierwise.schema import FEATURES_28, FEATURES_33, KEY, LABEL
from tierwise.session import partitions_for, shared_dir
from tierwise.sources import external as ext
from tierwise.sources import feature_store as store
from tierwise.sources import profiles as prof_src
from tierwise.sources.tables import read_table, table_path, written
from tierwise.streaming import activity_stream as stream

log = logging.getLogger(__name__)

# The last report of each job run, by job name.
REPORTS: dict[str, dict] = {}


def _report(job: str, **values) -> None:
    """Record and log a job report (the caller has computed the values)."""
    REPORTS[job] = values
    log.info("%s: %s", job, values)


def _removal(job: str, before: DataFrame, after: DataFrame) -> None:
    rows_in, rows_out = before.count(), after.count()
    _report(job, rows_in=rows_in, rows_out=rows_out, removed=rows_in - rows_out)


def report(job: str) -> dict:
    """The report of the last run of ``job``."""
    return REPORTS.get(job, {})


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, name)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "developer_profiles")


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _manifest(spark: SparkSession, data_dir: str, feature_set: str) -> list[str]:
    return fe.feature_names(read_table(spark, data_dir, "feature_manifest"), feature_set)


# -- loading and mapping ----------------------------------------------------

def load_profiles(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Profiles read through the typed loader; ``report`` adds rows, columns, rows per tier."""
    df = prof_src.load_profiles(spark, table_path(data_dir, "developer_profiles"))
    if report:
        _report("load_profiles", **prof_src.load_report(df))
    return df


def map_external_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return ext.map_external_schema(read_table(spark, data_dir, "external_users"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """External users aligned to the 33-feature manifest; absent and dropped columns logged."""
    manifest = _manifest(spark, data_dir, "set_33")
    aligned, absent, dropped = fe.align_external_features(
        read_table(spark, data_dir, "external_users"), manifest)
    log.info("align_features: absent=%s dropped=%s", absent, dropped)
    return aligned


def language_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return lang.language_count(_profiles(spark, data_dir))


def language_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return lang.list_entropy(read_table(spark, data_dir, "external_users"))


def primary_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return lang.list_primary_language(read_table(spark, data_dir, "external_users"))


# -- cleaning ---------------------------------------------------------------

def drop_inactive(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Active profiles; ``report`` counts the removed rows."""
    profiles = _profiles(spark, data_dir)
    out = cln.drop_inactive(profiles)
    if report:
        _removal("drop_inactive", profiles, out)
    return out


def dedup_profiles(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """First snapshots; ``report`` counts the removed rows."""
    profiles = _profiles(spark, data_dir)
    out = first_snapshots(profiles)
    if report:
        out = written(out, "first-snapshots")
        _removal("dedup_profiles", profiles, out)
    return out


def winsorize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _capped = cln.winsorize_upper(_profiles(spark, data_dir))
    return report


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cln.null_counts(_profiles(spark, data_dir))


def encode_primary_language(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Label codes and counts; the table is also written under ``out_dir`` for reuse."""
    codes = cln.fit_language_encoder(_profiles(spark, data_dir))
    codes.write.mode("overwrite").parquet(os.path.join(_out(spark, out_dir, "language_encoder"), "codes"))
    return codes


def clean_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean profiles, report what each step changed, write and return the processed table.

    The deduplicated rows feed the report, the caps and the output, so they
    are persisted once instead of being recomputed by each of them.
    """
    profiles = _profiles(spark, data_dir)
    counts = profiles.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(cln.inactive_predicate(), F.lit(False))).alias("inactive")
    ).collect()[0]
    first = first_snapshots(cln.drop_inactive(profiles)).persist()
    kept = first.count()
    caps_report, capped = cln.winsorize_upper(first)
    caps = [r.asDict() for r in caps_report.collect()]
    nulls = {r["column"]: r["null_count"] for r in cln.null_counts(capped).collect()}
    _report("clean_profiles", rows_in=counts["rows"], removed_inactive=counts["inactive"],
            removed_repeats=counts["rows"] - counts["inactive"] - kept, caps=caps,
            nulls_filled=nulls)
    filled = cln.fill_nulls(capped)
    cleaned = cln.apply_language_encoder(filled, cln.fit_language_encoder(filled))
    path = os.path.join(_out(spark, out_dir, "clean_profiles"), "processed")
    cleaned.write.mode("overwrite").parquet(path)
    first.unpersist()
    return spark.read.parquet(path)


# -- features ---------------------------------------------------------------

def engineer_features_33(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.engineer_features_33(_profiles(spark, data_dir))


def feature_set_export(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Rounded 28 features of the cleaned profiles; writes the four export parts."""
    features = _manifest(spark, data_dir, "set_28") or FEATURES_28
    engineered = fe.engineer_features_28(cln.clean_profiles(_profiles(spark, data_dir)))
    paths = store.export_feature_set(engineered, features,
                                     _out(spark, out_dir, "feature_set_export"))
    written = spark.read.parquet(paths["engineered"])
    return fe.select_features(written, features)


def build_feature_matrix(spark: SparkSession, data_dir: str, report: bool = True
                         ) -> DataFrame:
    requested = _manifest(spark, data_dir, "set_33") or FEATURES_33
    engineered = fe.engineer_features_28(cln.clean_profiles(_profiles(spark, data_dir)))
    matrix, kept, skipped = fe.build_feature_matrix(engineered, requested)
    log.info("build_feature_matrix: %d feature columns, skipped %s", len(kept), skipped)
    if report:
        _report("build_feature_matrix", skipped=skipped,
                shape=(matrix.count(), len(kept)))
    return matrix


def load_features_and_labels(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Export the 28-feature set, then read it back joined on the key."""
    base = _out(spark, out_dir, "feature_export")
    feature_set_export(spark, data_dir, base)
    paths = store.export_paths(base)
    return store.load_features_and_labels(spark, paths["features"], paths["labels"],
                                          paths["manifest"])


# -- profiling --------------------------------------------------------------

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.quality_report({
        "developer_profiles": (_profiles(spark, data_dir), KEY),
        "commit_events": (read_table(spark, data_dir, "commit_events"), "event_id"),
        "external_users": (read_table(spark, data_dir, "external_users"), "user_id"),
    })


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_columns(_profiles(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_describe(_profiles(spark, data_dir))


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skewness_report(_profiles(spark, data_dir))


def log_transform_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.log_transform_effect(_profiles(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_distribution(_profiles(spark, data_dir))


def gini_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.gini_impurity(_profiles(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_profiles(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.collinear_pairs(_profiles(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.iqr_outliers(_profiles(spark, data_dir))


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.group_stats(_profiles(spark, data_dir))


def class_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_gap(_profiles(spark, data_dir))


def linear_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language entropy against the composite score of the same row."""
    profiles = _profiles(spark, data_dir)
    dims = sc.absolute_dimensions(profiles, ids=("language_entropy",))
    pairs = dims.select("language_entropy", sc.composite_score().alias("dna_score"))
    return prof.linear_association(pairs, "language_entropy", "dna_score")


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_tokens(_profiles(spark, data_dir))


def growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.growth_report(_profiles(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(_profiles(spark, data_dir))


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.normal_fit(_profiles(spark, data_dir))


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.zscore(_profiles(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    from tierwise.plans.projection import explained_variance
    return explained_variance(fe.engineer_features_33(_profiles(spark, data_dir)), FEATURES_33)


def project_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each developer's place on the two main axes of the feature space, next to the tier."""
    from tierwise.plans.projection import fit_pca, project
    feats = written(fe.engineer_features_33(_profiles(spark, data_dir)), "features")
    return project(feats, fit_pca(feats, FEATURES_33), [KEY, LABEL])


# -- sampling and scaling ---------------------------------------------------

def _first_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_snapshots(_profiles(spark, data_dir)).select(KEY, LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.stratified_split(_first_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.stratified_folds(_first_labels(spark, data_dir))


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.balance_classes(first_snapshots(_profiles(spark, data_dir)))


def inject_label_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.inject_label_noise(_first_labels(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.sample_rows(_profiles(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the scaler on all rows; write its statistics and the scaled rows.

    Returns the statistics as written under ``scaler``; the rows are under ``scaled``.
    """
    base = _out(spark, out_dir, "standard_scale")
    rows = fe.engineer_features_33(_profiles(spark, data_dir))
    smp.fit_standard_scaler(rows, FEATURES_33).write.parquet(os.path.join(base, "scaler"))
    stats = spark.read.parquet(os.path.join(base, "scaler"))
    fitted = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    smp.apply_standard_scaler(rows, fitted, FEATURES_33).write.parquet(os.path.join(base, "scaled"))
    return stats


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.class_weights(first_snapshots(_profiles(spark, data_dir)))


# -- scoring ----------------------------------------------------------------

def absolute_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.absolute_dimensions(_profiles(spark, data_dir))


def composite_score_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.composite_score_tier(_profiles(spark, data_dir))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.tier_summary(_profiles(spark, data_dir))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.percentile_rank_rows(_profiles(spark, data_dir))


def percentile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.percentile_dimensions(fe.engineer_features_33(_profiles(spark, data_dir)))


def approx_percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.approx_percentile_dimensions(fe.engineer_features_33(_profiles(spark, data_dir)))


def decode_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.decode_probabilities(_predictions(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.soft_vote(_predictions(spark, data_dir))


def continuous_scoring(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Blend the recorded ensemble probabilities with batch percentiles; write the scores."""
    preds = _predictions(spark, data_dir)
    feats = fe.engineer_features_33(_profiles(spark, data_dir))
    scores = sc.continuous_scores(sc.soft_vote(preds), feats)
    path = os.path.join(_out(spark, out_dir, "continuous_scoring"), "scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature and the predicted tier add to the scores of ``continuous_scoring``."""
    preds = _predictions(spark, data_dir)
    feats = fe.engineer_features_33(_profiles(spark, data_dir))
    return sc.explain_scores(sc.soft_vote(preds), feats)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _predictions(spark, data_dir)
    feats = fe.engineer_features_33(_profiles(spark, data_dir))
    return sc.score_summary(sc.continuous_scores(sc.soft_vote(preds), feats))


# -- evaluation -------------------------------------------------------------

def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate_predictions(_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(read_table(spark, data_dir, "model_results"))


def append_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend the run history with the evaluated predictions and write it."""
    history = read_table(spark, data_dir, "model_results")
    extended = ev.append_results(history, ev.evaluate_predictions(_predictions(spark, data_dir)))
    path = os.path.join(_out(spark, out_dir, "append_results"), "history")
    extended.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_deltas(_predictions(spark, data_dir))


def phase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.phase_progress(read_table(spark, data_dir, "model_results"))


def importance_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    original = _profiles(spark, data_dir).columns
    return ev.importance_by_origin(read_table(spark, data_dir, "feature_importances"), original)


def failure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.failure_analysis(_predictions(spark, data_dir))


def explain_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = fe.engineer_features_33(_profiles(spark, data_dir))
    return ev.explain_failures(_predictions(spark, data_dir), feats)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.failure_summary(_predictions(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.majority_baseline(_predictions(spark, data_dir))


def error_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_overlap(_predictions(spark, data_dir))


def errors_by_profile_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.errors_by_profile_type(_predictions(spark, data_dir), _profiles(spark, data_dir))


# -- commit activity --------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commit_events")


def dedup_events(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """First deliveries; ``report`` counts the rows removed as repeats."""
    events = _events(spark, data_dir)
    out = act.dedup_events(events)
    if report:
        with partitions_for(spark, events.count()):
            out = written(out, "first-deliveries")
        _removal("dedup_events", events, out)
    return out


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.monthly_activity(_events(spark, data_dir))


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_trend(_events(spark, data_dir))


def activity_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_decay(_events(spark, data_dir))


def activity_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported trend and decay of each profile against those measured from the feed."""
    return act.activity_signals(_profiles(spark, data_dir), _events(spark, data_dir))


def profiles_from_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build activity profiles from the event feed, write the table and return it."""
    path = os.path.join(_out(spark, out_dir, "profiles_from_events"), "profiles")
    events = _events(spark, data_dir)
    with partitions_for(spark, events.count()):
        act.profiles_from_events(events).write.parquet(path)
    return spark.read.parquet(path)


def activity_stream_counts(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Run the commit-count stream over the event files and return its result table."""
    base = _out(spark, out_dir, "activity_stream")
    # A glob over the table's file(s): the stream source reads folders or patterns.
    source = table_path(data_dir, "commit_events") + "*"
    metrics = stream.run_commit_count_stream(
        spark, source, os.path.join(base, "counts"), os.path.join(base, "checkpoint"),
        stream.StreamSettings(bytes_per_batch=256 << 20))
    log.info("activity_stream_counts: %s", metrics)
    return stream.read_commit_counts(spark, os.path.join(base, "counts")) \
        .select("developer_id", F.col("month"), "commits")
