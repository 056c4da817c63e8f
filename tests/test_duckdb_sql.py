"""Each query over the input tables against its DuckDB SQL."""

import pytest

from listenchurn.operators import duckdb_sql as R
from listenchurn.plans import archive_jobs, deliveries, flagship, landed, model_jobs, prep, reports, scoring

from tests.compare import assert_matches

CASES = {
    "utf8_filter": (landed.utf8_filter, R.UTF8_FILTER_SQL, 0),
    "parse_play_log": (landed.parse_play_log, R.PARSE_PLAY_LOG_SQL, 0),
    "parse_download_log": (landed.parse_download_log, R.PARSE_DOWNLOAD_LOG_SQL, 0),
    "valid_plays": (landed.valid_plays, R.VALID_PLAYS_SQL, 0),
    "reject_counts_by_file": (landed.reject_counts_by_file, R.REJECT_COUNTS_BY_FILE_SQL, 0),
    "assign_windows": (landed.assign_windows, R.ASSIGN_WINDOWS_SQL, 0),
    "play_window_features": (landed.play_window_features, R.PLAY_WINDOW_FEATURES_SQL, 1e-9),
    "download_window_features": (landed.download_window_features, R.DOWNLOAD_WINDOW_FEATURES_SQL, 0),
    "observed_users": (landed.observed_users, R.OBSERVED_USERS_SQL, 0),
    "label_window_join": (landed.label_window_join, R.LABEL_WINDOW_JOIN_SQL, 0),
    "recency": (landed.recency, R.RECENCY_SQL, 0),
    "inactivity_flags": (landed.inactivity_flags, R.INACTIVITY_FLAGS_SQL, 0),
    "churn_label": (landed.churn_label, R.CHURN_LABEL_SQL, 0),
    "churn_label_any_activity": (landed.churn_label_any_activity, R.CHURN_LABEL_ANY_ACTIVITY_SQL, 0),
    "play_wide": (landed.play_wide, R.PLAY_WIDE_SQL, 1e-9),
    "download_wide": (landed.download_wide, R.DOWNLOAD_WIDE_SQL, 0),
    "join_activity_tables": (landed.join_activity_tables, R.JOIN_ACTIVITY_TABLES_SQL, 1e-9),
    "churn_table": (landed.churn_table, R.CHURN_TABLE_SQL, 1e-6),
    "daily_activity": (reports.daily_activity, R.DAILY_ACTIVITY_SQL, 0),
    "window_activity_totals": (reports.window_activity_totals, R.WINDOW_ACTIVITY_TOTALS_SQL, 0),
    "cohort_retention": (reports.cohort_retention, R.COHORT_RETENTION_SQL, 1e-12),
    "activity_pattern_counts": (reports.activity_pattern_counts, R.ACTIVITY_PATTERN_COUNTS_SQL, 0),
    "feature_means_by_label": (reports.feature_means_by_label, R.FEATURE_MEANS_BY_LABEL_SQL, 1e-9),
    "feature_label_correlation": (reports.feature_label_correlation, R.FEATURE_LABEL_CORRELATION_SQL, 1e-9),
    "feature_summary": (reports.feature_summary, R.FEATURE_SUMMARY_SQL, 1e-9),
    "outlier_trim": (reports.outlier_trim, R.OUTLIER_TRIM_SQL, 1e-6),
    "outlier_trim_inclusive": (reports.outlier_trim_inclusive, R.OUTLIER_TRIM_INCLUSIVE_SQL, 1e-6),
    "classification_metrics": (scoring.classification_metrics, R.CLASSIFICATION_METRICS_SQL, 1e-12),
    "auc_from_labels": (scoring.auc_from_labels, R.AUC_FROM_LABELS_SQL, 1e-12),
    "auc_from_scores": (scoring.auc_from_scores, R.AUC_FROM_SCORES_SQL, 1e-12),
    "confusion_matrix": (scoring.confusion_matrix, R.CONFUSION_MATRIX_SQL, 0),
    "roc_curve": (scoring.roc_curve, R.ROC_CURVE_SQL, 1e-12),
    "classification_report": (scoring.classification_report, R.CLASSIFICATION_REPORT_SQL, 1e-12),
    "outlier_mask": (reports.outlier_mask, R.OUTLIER_MASK_SQL, 1e-6),
    "cap_values": (prep.cap_values, R.CAP_VALUES_SQL, 1e-6),
    "log_transform": (prep.log_transform, R.LOG_TRANSFORM_SQL, 1e-6),
    "standardize": (prep.standardize, R.STANDARDIZE_SQL, 1e-6),
    "naive_bayes": (model_jobs.naive_bayes, R.NAIVE_BAYES_SQL, 1e-6),
    "churn_features": (flagship.churn_features, R.OUTLIER_TRIM_SQL, 1e-6),
    "churn_features_custom_windows": (flagship.churn_features_custom_windows, R.CHURN_FEATURES_CUSTOM_WINDOWS_SQL,
                                      1e-6),
    "manifest_scan": (archive_jobs.manifest_scan, R.MANIFEST_SCAN_SQL, 0),
    "churn_by_device": (reports.churn_by_device, R.CHURN_BY_DEVICE_SQL, 1e-12),
    "singer_loyalty": (reports.singer_loyalty, R.SINGER_LOYALTY_SQL, 1e-12),
    "download_follow_through": (reports.download_follow_through, R.DOWNLOAD_FOLLOW_THROUGH_SQL, 0),
    "repair_double_loads": (deliveries.repair_double_loads, R.REPAIR_DOUBLE_LOADS_SQL, 0),
    "missing_log_files": (deliveries.missing_log_files, R.MISSING_LOG_FILES_SQL, 0),
    "manifest_by_kind": (archive_jobs.manifest_by_kind, R.MANIFEST_BY_KIND_SQL, 0),
    "manifest_by_date": (archive_jobs.manifest_by_date, R.MANIFEST_BY_DATE_SQL, 0),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, folder, name):
    fn, sql, tol = CASES[name]
    source = f"{data_root}/{folder}"
    assert_matches(fn(spark, source), source, sql, tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_rejects_match(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    landed_part = archive_jobs.ingest_rejects(spark, source).filter("source = 'landed'")
    assert_matches(landed_part, source, R.LANDED_REJECTS_SQL, 0)
