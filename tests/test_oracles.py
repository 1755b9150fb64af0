"""Every query with a SQL statement of its result matches DuckDB on that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from zonecast.plans import baseline, dashboard, evaluation, features, history, ingest, model, outlook
from zonecast.streaming import feed_jobs, live_features, upsert

CASES = [
    (ingest.zone_lookup, ingest.ZONE_LOOKUP_SQL),
    (ingest.clean_trips, ingest.CLEAN_TRIPS_SQL),
    (ingest.rejected_trips, ingest.REJECTED_TRIPS_SQL),
    (ingest.ingest_profile, ingest.INGEST_PROFILE_SQL),
    (ingest.ingest_profile_all_months, ingest.INGEST_PROFILE_ALL_MONTHS_SQL),
    (ingest.hourly_demand_job, ingest.HOURLY_DEMAND_JOB_SQL),
    (ingest.all_months_hourly_demand, ingest.ALL_MONTHS_HOURLY_DEMAND_SQL),
    (ingest.stage_month_rewrite, ingest.STAGE_MONTH_REWRITE_SQL),
    (features.feature_table_job, features.FEATURE_TABLE_JOB_SQL),
    (features.feature_retention, features.FEATURE_RETENTION_SQL),
    (features.all_months_features, features.ALL_MONTHS_FEATURES_SQL),
    (features.last_days_split, features.LAST_DAYS_SPLIT_SQL),
    (features.split_summary, features.SPLIT_SUMMARY_SQL),
    (baseline.fraction_split, baseline.FRACTION_SPLIT_SQL),
    (baseline.seasonal_means, baseline.SEASONAL_MEANS_SQL),
    (baseline.zone_means, baseline.ZONE_MEANS_SQL),
    (baseline.baseline_forecast_job, baseline.BASELINE_FORECAST_JOB_SQL),
    (baseline.baseline_overall_metrics, baseline.BASELINE_OVERALL_METRICS_SQL),
    (baseline.all_months_baseline_metrics, baseline.ALL_MONTHS_BASELINE_METRICS_SQL),
    (baseline.baseline_zone_mae, baseline.BASELINE_ZONE_MAE_SQL),
    (baseline.top_baseline_zones, baseline.TOP_BASELINE_ZONES_SQL),
    (baseline.baseline_errors_by_zone, baseline.BASELINE_ERRORS_BY_ZONE_SQL),
    (baseline.baseline_worst_zones_report, baseline.BASELINE_WORST_ZONES_REPORT_SQL),
    (baseline.baseline_errors_by_hour, baseline.BASELINE_ERRORS_BY_HOUR_SQL),
    (evaluation.normalize_predictions, evaluation.NORMALIZE_PREDICTIONS_SQL),
    (evaluation.row_errors, evaluation.ROW_ERRORS_SQL),
    (evaluation.overall_metrics, evaluation.OVERALL_METRICS_SQL),
    (evaluation.errors_by_hour, evaluation.ERRORS_BY_HOUR_SQL),
    (evaluation.forecast_evaluation_job, evaluation.FORECAST_EVALUATION_JOB_SQL),
    (evaluation.error_csv_roundtrip, evaluation.ERROR_CSV_ROUNDTRIP_SQL),
    (evaluation.top_zones_by_mae, evaluation.TOP_ZONES_BY_MAE_SQL),
    (evaluation.top_zones_by_relative_error, evaluation.TOP_ZONES_BY_RELATIVE_ERROR_SQL),
    (evaluation.worst_hours, evaluation.WORST_HOURS_SQL),
    (evaluation.report_columns, evaluation.REPORT_COLUMNS_SQL),
    (evaluation.predictions_with_zones, evaluation.PREDICTIONS_WITH_ZONES_SQL),
    (evaluation.zone_catalog, evaluation.ZONE_CATALOG_SQL),
    (evaluation.zone_labels, evaluation.ZONE_LABELS_SQL),
    (dashboard.load_series_table, dashboard.LOAD_SERIES_TABLE_SQL),
    (dashboard.zone_series, dashboard.ZONE_SERIES_SQL),
    (dashboard.zone_kpis, dashboard.ZONE_KPIS_SQL),
    (dashboard.actual_vs_predicted, dashboard.ACTUAL_VS_PREDICTED_SQL),
    (dashboard.available_months, dashboard.AVAILABLE_MONTHS_SQL),
    (model.assemble_features, model.ASSEMBLE_FEATURES_SQL),
    (feed_jobs.stream_clean_trips, feed_jobs.STREAM_CLEAN_TRIPS_SQL),
    (feed_jobs.rejected_feed_records, feed_jobs.REJECTED_FEED_RECORDS_SQL),
    (feed_jobs.stream_hourly_demand, feed_jobs.STREAM_HOURLY_DEMAND_SQL),
    (feed_jobs.stream_hourly_demand_final, feed_jobs.STREAM_HOURLY_DEMAND_FINAL_SQL),
    (feed_jobs.late_feed_records, feed_jobs.LATE_FEED_RECORDS_SQL),
    (upsert.hourly_demand_upsert, upsert.HOURLY_DEMAND_UPSERT_SQL),
    (upsert.incremental_feature_refresh, upsert.INCREMENTAL_FEATURE_REFRESH_SQL),
    (baseline.zone_demand_profile, baseline.ZONE_DEMAND_PROFILE_SQL),
    (baseline.zone_error_drift, baseline.ZONE_ERROR_DRIFT_SQL),
    (baseline.baseline_error_by_horizon, baseline.BASELINE_ERROR_BY_HORIZON_SQL),
    (baseline.zone_hour_coverage, baseline.ZONE_HOUR_COVERAGE_SQL),
    (ingest.zone_hour_coverage_all_months, ingest.ZONE_HOUR_COVERAGE_ALL_MONTHS_SQL),
    (dashboard.saved_error_rankings, dashboard.SAVED_ERROR_RANKINGS_SQL),
    (history.rolling_backtest_job, history.ROLLING_BACKTEST_JOB_SQL),
    (evaluation.borough_forecast_report, evaluation.BOROUGH_FORECAST_REPORT_SQL),
    (outlook.next_month_forecast_job, outlook.NEXT_MONTH_FORECAST_JOB_SQL),
    (live_features.live_feature_job, live_features.LIVE_FEATURE_JOB_SQL),
    (feed_jobs.feed_lateness_profile, feed_jobs.FEED_LATENESS_PROFILE_SQL),
]
IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES, ids=IDS)
def test_matches_sql_odd(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES, ids=IDS)
def test_matches_sql_medium(spark, medium_dir, query, sql):
    assert_same(query(spark, medium_dir), medium_dir, sql)
