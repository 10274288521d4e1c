"""Every deterministic job agrees with an independent DuckDB statement of the same question."""

import os

import pytest

from tests.oracle import assert_same
from tierwise.operators import activity as act
from tierwise.operators import cleaning as cln
from tierwise.operators import drift
from tierwise.operators import evaluation as ev
from tierwise.operators import features as fe
from tierwise.operators import languages as lang
from tierwise.operators import profiling as prof
from tierwise.operators import sampling as smp
from tierwise.operators import scoring as sc
from tierwise.plans import table_jobs as jobs
from tierwise.plans import training
from tierwise.sources import external as ext
from tierwise.sources import profiles as prof_src

CASES = [
    (jobs.load_profiles, prof_src.LOAD_PROFILES_SQL),
    (jobs.map_external_schema, ext.MAP_EXTERNAL_SCHEMA_SQL),
    (jobs.align_features, fe.ALIGN_FEATURES_SQL),
    (jobs.language_count, lang.LANGUAGE_COUNT_SQL),
    (jobs.language_entropy, lang.LANGUAGE_ENTROPY_SQL),
    (jobs.primary_language, lang.PRIMARY_LANGUAGE_SQL),
    (jobs.drop_inactive, cln.DROP_INACTIVE_SQL),
    (jobs.dedup_profiles, cln.DEDUP_PROFILES_SQL),
    (jobs.winsorize_upper, cln.WINSORIZE_UPPER_SQL),
    (jobs.fill_nulls, cln.FILL_NULLS_SQL),
    (jobs.encode_primary_language, cln.ENCODE_PRIMARY_LANGUAGE_SQL),
    (jobs.clean_profiles, cln.CLEAN_PROFILES_SQL),
    (jobs.engineer_features_33, fe.ENGINEER_FEATURES_33_SQL),
    (jobs.feature_set_export, fe.FEATURE_SET_EXPORT_SQL),
    (jobs.build_feature_matrix, fe.BUILD_FEATURE_MATRIX_SQL),
    (jobs.load_features_and_labels, fe.FEATURE_SET_EXPORT_SQL),
    (jobs.quality_report, prof.QUALITY_REPORT_SQL),
    (jobs.describe_columns, prof.DESCRIBE_COLUMNS_SQL),
    (jobs.skewness_report, prof.SKEWNESS_REPORT_SQL),
    (jobs.log_transform_effect, prof.LOG_TRANSFORM_EFFECT_SQL),
    (jobs.class_distribution, prof.CLASS_DISTRIBUTION_SQL),
    (jobs.gini_impurity, prof.GINI_IMPURITY_SQL),
    (jobs.correlation_matrix, prof.CORRELATION_MATRIX_SQL),
    (jobs.collinear_pairs, prof.COLLINEAR_PAIRS_SQL),
    (jobs.iqr_outliers, prof.IQR_OUTLIERS_SQL),
    (jobs.group_stats, prof.GROUP_STATS_SQL),
    (jobs.class_gap, prof.CLASS_GAP_SQL),
    (jobs.top_tokens, prof.TOP_TOKENS_SQL),
    (jobs.growth_report, prof.GROWTH_REPORT_SQL),
    (jobs.histogram, prof.HISTOGRAM_SQL),
    (jobs.zscore, prof.ZSCORE_SQL),
    (jobs.standard_scale, smp.STANDARD_SCALE_SQL),
    (jobs.class_weights, smp.CLASS_WEIGHTS_SQL),
    (jobs.absolute_dimensions, sc.ABSOLUTE_DIMENSIONS_SQL),
    (jobs.composite_score_tier, sc.COMPOSITE_SCORE_TIER_SQL),
    (jobs.tier_summary, sc.TIER_SUMMARY_SQL),
    (jobs.percentile_rank, sc.PERCENTILE_RANK_SQL),
    (jobs.decode_probabilities, sc.DECODE_PROBABILITIES_SQL),
    (jobs.soft_vote, sc.SOFT_VOTE_SQL),
    (jobs.continuous_scoring, sc.CONTINUOUS_SCORING_SQL),
    (jobs.score_summary, sc.SCORE_SUMMARY_SQL),
    (jobs.evaluate_model, ev.EVALUATE_MODEL_SQL),
    (jobs.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (jobs.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (jobs.compare_models, ev.COMPARE_MODELS_SQL),
    (jobs.append_results, ev.APPEND_RESULTS_SQL),
    (jobs.model_deltas, ev.MODEL_DELTAS_SQL),
    (jobs.phase_progress, ev.PHASE_PROGRESS_SQL),
    (jobs.importance_by_origin, ev.IMPORTANCE_BY_ORIGIN_SQL),
    (jobs.failure_analysis, ev.FAILURE_ANALYSIS_SQL),
    (jobs.explain_failures, ev.EXPLAIN_FAILURES_SQL),
    (jobs.failure_summary, ev.FAILURE_SUMMARY_SQL),
    (jobs.majority_baseline, ev.MAJORITY_BASELINE_SQL),
    (jobs.dedup_events, act.DEDUP_EVENTS_SQL),
    (jobs.monthly_activity, act.MONTHLY_ACTIVITY_SQL),
    (jobs.activity_trend, act.ACTIVITY_TREND_SQL),
    (jobs.activity_decay, act.ACTIVITY_DECAY_SQL),
    (jobs.activity_stream_counts, act.ACTIVITY_STREAM_COUNTS_SQL),
    (jobs.activity_signals, act.ACTIVITY_SIGNALS_SQL),
    (jobs.profiles_from_events, act.PROFILES_FROM_EVENTS_SQL),
    (jobs.normal_fit, prof.NORMAL_FIT_SQL),
    (jobs.explain_scores, sc.EXPLAIN_SCORES_SQL),
    (jobs.error_overlap, ev.ERROR_OVERLAP_SQL),
    (jobs.errors_by_profile_type, ev.ERRORS_BY_PROFILE_TYPE_SQL),
    (training.scoring_drift, drift.SCORING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    assert_same(job(spark, odd), sql, odd)
