"""Compare every job that can be expressed in SQL with its reference query, row by row."""

import pytest

from riskspark.plans import (
    audits,
    audits_sql,
    curves,
    curves_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    loading,
    loading_sql,
    publishing,
    publishing_sql,
    rating,
    rating_sql,
    scoring,
    scoring_sql,
    screening,
    screening_sql,
)
from riskspark.streaming import jobs as streams
from riskspark.streaming import jobs_sql as streams_sql
from tests.support import assert_tables_equal, run_sql, started_together

REFERENCE_SQL_BY_JOB = {
    features.build_training_features: features_sql.TRAINING_FEATURES,
    features.build_scoring_features: features_sql.SCORING_FEATURES,
    features.prepare_feature_store: features_sql.FEATURE_STORE_COLUMNS,
    features.build_wide_features: features_sql.WIDE_FEATURES,
    features.refresh_features: features_sql.REFRESHED_FEATURES,
    features.month_end_features: features_sql.MONTH_END_FEATURES,
    features.derive_latest_value_features: features_sql.LATEST_VALUE_FEATURES,
    features.quantize_half_precision: features_sql.HALF_PRECISION_LOSSES,
    loading.load_statements: loading_sql.LOADED_STATEMENTS,
    loading.merge_restated_statements: loading_sql.CURRENT_STATEMENTS,
    loading.read_label_files: loading_sql.PARSED_LABEL_LINES,
    loading.upsert_labels: loading_sql.MERGED_LABELS,
    audits.statement_column_profile: audits_sql.COLUMN_PROFILE,
    audits.statement_history_audit: audits_sql.HISTORY_AUDIT,
    audits.label_coverage_audit: audits_sql.LABEL_COVERAGE,
    inputs.fit_category_codes: inputs_sql.CATEGORY_CODES,
    inputs.apply_category_codes: inputs_sql.ENCODED_CATEGORIES,
    inputs.training_matrix: inputs_sql.TRAINING_MATRIX,
    inputs.scoring_matrix: inputs_sql.SCORING_MATRIX,
    inputs.write_fold_splits: inputs_sql.FOLD_SIDE_COUNTS,
    screening.category_default_rates: screening_sql.CATEGORY_DEFAULT_RATES,
    screening.single_feature_gini: screening_sql.SINGLE_FEATURE_RATINGS,
    screening.best_split_per_feature: screening_sql.BEST_SPLITS,
    screening.feature_drift: screening_sql.FEATURE_DRIFT,
    screening.feature_correlation: screening_sql.FEATURE_CORRELATION,
    scoring.score_with_saved_model: scoring_sql.PREDICTIONS,
    scoring.score_with_fold_average: scoring_sql.FOLD_AVERAGES,
    scoring.holdout_evaluation: scoring_sql.HOLDOUT_METRICS,
    scoring.half_precision_score_shift: scoring_sql.HALF_PRECISION_SHIFT,
    scoring.column_ablation_importance: scoring_sql.COLUMN_ABLATION,
    scoring.explain_scores_by_family: scoring_sql.FAMILY_CONTRIBUTIONS,
    scoring.monthly_score_history: scoring_sql.SCORE_HISTORY,
    scoring.risk_band_migration: scoring_sql.BAND_MIGRATION,
    rating.rank_by_score: rating_sql.SCORE_RANKS,
    rating.lorenz_curve: rating_sql.LORENZ_CURVE,
    rating.capture_rate: rating_sql.CAPTURE_RATES,
    rating.normalized_gini: rating_sql.GINIS,
    rating.oof_risk_score: rating_sql.POOLED_RISK_SCORES,
    rating.fold_scores: rating_sql.FOLD_RISK_SCORES,
    rating.log_loss: rating_sql.LOG_LOSSES,
    rating.calibration_table: rating_sql.CALIBRATION_BANDS,
    rating.model_report: rating_sql.MODEL_REPORT,
    rating.model_leaderboard: rating_sql.LEADERBOARD,
    rating.risk_score_by_segment: rating_sql.SEGMENT_RISK_SCORES,
    rating.prediction_drift: rating_sql.PREDICTION_DRIFT,
    curves.union_fold_predictions: curves_sql.FINAL_FOLD_PREDICTIONS,
    curves.learning_curve: curves_sql.LEARNING_CURVES,
    curves.early_stopping: curves_sql.STOPPING_ROUNDS,
    curves.best_round_predictions: curves_sql.BEST_ROUND_PREDICTIONS,
    publishing.export_oof_files: publishing_sql.EXPORTED_PREDICTIONS,
    publishing.publish_latest_predictions: publishing_sql.LATEST_PREDICTIONS,
    publishing.top_risk_swap_sets: publishing_sql.SWAP_SETS,
    publishing.blend_models: publishing_sql.MODEL_BLEND,
    streams.stream_customer_features: streams_sql.CURRENT_FEATURES,
    streams.stream_score_customers: streams_sql.CURRENT_PREDICTIONS,
    streams.stream_statement_intake: streams_sql.MONTHLY_INTAKE,
    streams.stream_label_matching: streams_sql.TRAINABLE_CUSTOMERS,
    streams.stream_score_monitor: streams_sql.DAILY_SCORES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    with started_together(
        request, lambda job: job(spark, sample_dir).toArrow()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def odd_results(request, cramped_spark, odd_dir):
    with started_together(
        request, lambda job: job(cramped_spark, odd_dir).toArrow()
    ) as futures:
        yield futures


@parametrize_jobs
def test_matches_sql_on_sample_data(job, sample_results, sample_dir):
    assert_tables_equal(
        sample_results[job].result(), run_sql(sample_dir, REFERENCE_SQL_BY_JOB[job])
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases_using_large_data_code_paths(
    job, odd_results, odd_dir
):
    assert_tables_equal(
        odd_results[job].result(), run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job])
    )
