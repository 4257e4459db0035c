"""Each query against its equivalent DuckDB statement over the same tables.

Run on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from table_checks import assert_frames_match, duck, spark_rows
from tidecast.plans import feed_jobs, forecast_jobs, load_jobs, run_jobs, series_jobs, stream_jobs, table_jobs

CASES = {
    "cast_measurement": (series_jobs.cast_measurement, series_jobs.CAST_MEASUREMENT_SQL),
    "parse_date": (series_jobs.parse_date, series_jobs.PARSE_DATE_SQL),
    "calendar_features": (series_jobs.calendar_features, series_jobs.CALENDAR_FEATURES_SQL),
    "mean_by_time": (series_jobs.mean_by_time, series_jobs.MEAN_BY_TIME_SQL),
    "series_revisions": (load_jobs.series_revisions, load_jobs.SERIES_REVISIONS_SQL),
    "time_bounds": (series_jobs.time_bounds, series_jobs.TIME_BOUNDS_SQL),
    "holdout_split": (series_jobs.holdout_split, series_jobs.HOLDOUT_SPLIT_SQL),
    "monthly_series": (series_jobs.monthly_series, series_jobs.MONTHLY_SERIES_SQL),
    "current_sensors": (series_jobs.current_sensors, series_jobs.CURRENT_SENSORS_SQL),
    "series_head": (series_jobs.series_head, series_jobs.SERIES_HEAD_SQL),
    "drop_warmup": (series_jobs.drop_warmup, series_jobs.DROP_WARMUP_SQL),
    "future_frame": (series_jobs.future_frame, series_jobs.FUTURE_FRAME_SQL),
    "trailing_range": (series_jobs.trailing_range, series_jobs.TRAILING_RANGE_SQL),
    "gap_report": (series_jobs.gap_report, series_jobs.GAP_REPORT_SQL),
    "align_actuals": (forecast_jobs.align_actuals, forecast_jobs.ALIGN_ACTUALS_SQL),
    "forecast_tail": (forecast_jobs.forecast_tail, forecast_jobs.FORECAST_TAIL_SQL),
    "interval_coverage_report": (forecast_jobs.interval_coverage_report, forecast_jobs.INTERVAL_COVERAGE_REPORT_SQL),
    "forecast_horizon_accuracy": (forecast_jobs.forecast_horizon_accuracy, forecast_jobs.FORECAST_HORIZON_ACCURACY_SQL),
    "late_arrivals_report": (feed_jobs.late_arrivals_report, feed_jobs.LATE_ARRIVALS_REPORT_SQL),
    "hourly_future_frame": (feed_jobs.hourly_future_frame, feed_jobs.HOURLY_FUTURE_FRAME_SQL),
    "rename_columns": (series_jobs.rename_columns, series_jobs.RENAME_COLUMNS_SQL),
    "duplicate_dates_report": (series_jobs.duplicate_dates_report, series_jobs.DUPLICATE_DATES_REPORT_SQL),
    "reading_quality_report": (series_jobs.reading_quality_report, series_jobs.READING_QUALITY_REPORT_SQL),
    "regular_grid_fill": (series_jobs.regular_grid_fill, series_jobs.REGULAR_GRID_FILL_SQL),
    "monthly_climatology": (series_jobs.monthly_climatology, series_jobs.MONTHLY_CLIMATOLOGY_SQL),
    "series_catalog": (series_jobs.series_catalog, series_jobs.SERIES_CATALOG_SQL),
    "metric_summary": (forecast_jobs.metric_summary, forecast_jobs.METRIC_SUMMARY_SQL),
    "load_series": (series_jobs.load_series, series_jobs.LOAD_SERIES_SQL),
    "sort_by_time": (series_jobs.sort_by_time, series_jobs.SORT_BY_TIME_SQL),
    "monthly_future_frame": (series_jobs.monthly_future_frame, series_jobs.MONTHLY_FUTURE_FRAME_SQL),
    "forecast_metrics": (forecast_jobs.forecast_metrics, forecast_jobs.FORECAST_METRICS_SQL),
    "live_vs_validation_error": (forecast_jobs.live_vs_validation_error, forecast_jobs.LIVE_VS_VALIDATION_ERROR_SQL),
    "forecast_skill_report": (forecast_jobs.forecast_skill_report, forecast_jobs.FORECAST_SKILL_REPORT_SQL),
    "champion_versions": (run_jobs.champion_versions, run_jobs.CHAMPION_VERSIONS_SQL),
    "monitor_performance": (forecast_jobs.monitor_performance, forecast_jobs.MONITOR_PERFORMANCE_SQL),
    "sink_forecast_table": (table_jobs.sink_forecast_table, forecast_jobs.SINK_FORECAST_TABLE_SQL),
    "feature_table": (table_jobs.feature_table, table_jobs.FEATURE_TABLE_SQL),
    "labels_table": (table_jobs.labels_table, table_jobs.LABELS_TABLE_SQL),
    "ingest_daily_series": (table_jobs.ingest_daily_series, table_jobs.INGEST_DAILY_SERIES_SQL),
    "prepare_featured_series": (table_jobs.prepare_featured_series, table_jobs.PREPARE_FEATURED_SERIES_SQL),
    "rmse": (forecast_jobs.rmse, forecast_jobs.RMSE_SQL),
    "current_forecast": (forecast_jobs.current_forecast, forecast_jobs.CURRENT_FORECAST_SQL),
    "trial_summary": (run_jobs.trial_summary, run_jobs.TRIAL_SUMMARY_SQL),
    "model_versions": (run_jobs.model_versions, run_jobs.MODEL_VERSIONS_SQL),
    "latest_model_version": (run_jobs.latest_model_version, run_jobs.LATEST_MODEL_VERSION_SQL),
    "forecast_run_audit": (run_jobs.forecast_run_audit, run_jobs.FORECAST_RUN_AUDIT_SQL),
    "model_leaderboard": (run_jobs.model_leaderboard, run_jobs.MODEL_LEADERBOARD_SQL),
    "region_daily_mean": (series_jobs.region_daily_mean, series_jobs.REGION_DAILY_MEAN_SQL),
    "backtest_folds": (series_jobs.backtest_folds, series_jobs.BACKTEST_FOLDS_SQL),
    "backtest_last_value": (series_jobs.backtest_last_value, series_jobs.BACKTEST_LAST_VALUE_SQL),
    "linear_trend_holdout_rmse": (series_jobs.linear_trend_holdout_rmse, series_jobs.LINEAR_TREND_HOLDOUT_RMSE_SQL),
    "best_trial": (run_jobs.best_trial, run_jobs.BEST_TRIAL_SQL),
    "tpe_choice_scores": (run_jobs.tpe_choice_scores, run_jobs.TPE_CHOICE_SCORES_SQL),
    "search_space": (series_jobs.search_space, series_jobs.SEARCH_SPACE_SQL),
    "seasonal_naive_forecast": (series_jobs.seasonal_naive_forecast, series_jobs.SEASONAL_NAIVE_FORECAST_SQL),
    "input_example": (series_jobs.input_example, series_jobs.INPUT_EXAMPLE_SQL),
    "history_forecast_overlay": (forecast_jobs.history_forecast_overlay, forecast_jobs.HISTORY_FORECAST_OVERLAY_SQL),
    "compare_to_baseline": (forecast_jobs.compare_to_baseline, forecast_jobs.COMPARE_TO_BASELINE_SQL),
    "hourly_series": (feed_jobs.hourly_series, feed_jobs.HOURLY_SERIES_SQL),
    "feed_sequence_gaps": (feed_jobs.feed_sequence_gaps, feed_jobs.FEED_SEQUENCE_GAPS_SQL),
    "upsert_clean_series": (table_jobs.upsert_clean_series, stream_jobs.STREAM_UPSERT_CLEAN_SERIES_SQL),
    "stream_ingest_readings": (stream_jobs.stream_ingest_readings, stream_jobs.STREAM_INGEST_READINGS_SQL),
    "stream_upsert_clean_series": (stream_jobs.stream_upsert_clean_series, stream_jobs.STREAM_UPSERT_CLEAN_SERIES_SQL),
    "stream_feed_dedupe": (stream_jobs.stream_feed_dedupe, stream_jobs.STREAM_FEED_DEDUPE_SQL),
    "stream_hourly_series": (stream_jobs.stream_hourly_series, stream_jobs.STREAM_HOURLY_SERIES_SQL),
    "stream_reading_alerts": (stream_jobs.stream_reading_alerts, stream_jobs.STREAM_READING_ALERTS_SQL),
    "stream_forecast_accuracy": (stream_jobs.stream_forecast_accuracy, stream_jobs.STREAM_FORECAST_ACCURACY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_matches_duckdb_statement(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    actual = spark_rows(job(spark, tables_dir))
    expected = duck(sql, tables_dir)
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_approximate_error_percentiles_within_rank_bounds(spark, request, tables):
    """Counts are exact; each percentile lies within one hundredth of rank of the exact one."""
    import math

    import numpy as np

    tables_dir = request.getfixturevalue(tables)
    actual = spark_rows(forecast_jobs.approx_error_percentiles(spark, tables_dir))
    rows = duck(
        f"SELECT family, CAST(date_trunc('month', ds) AS DATE) AS month, abs(y - yhat) AS a "
        f"FROM ({forecast_jobs.ALIGNED_SQL})",
        tables_dir,
    )
    rows["month"] = rows["month"].astype(str)
    exact = {key: np.sort(g["a"].to_numpy()) for key, g in rows.groupby(["family", "month"], dropna=False)}
    assert len(actual) == len(exact)
    for rec in actual.itertuples(index=False):
        a = exact[(rec.family, str(rec.month)[:10])]
        n = len(a)
        assert rec.n == n
        for q, got in ((0.5, rec.p50), (0.9, rec.p90), (0.99, rec.p99)):
            lo = a[max(0, math.floor((q - 0.01) * (n - 1)))]
            hi = a[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= got <= hi, (rec.family, rec.month, q, got, lo, hi)
