"""Physical plans: table jobs stay JVM-side, prune the scan and keep keyed windows parallel."""

from __future__ import annotations

import pytest

from tidecast.operators import daily_state
from tidecast.plans import feed_jobs, forecast_jobs, model_jobs, run_jobs, selection_jobs, series_jobs, table_jobs

JVM_ONLY = [
    series_jobs.rename_columns, series_jobs.cast_measurement, series_jobs.parse_date,
    series_jobs.calendar_features, series_jobs.sort_by_time, series_jobs.mean_by_time,
    series_jobs.trailing_range, series_jobs.time_bounds, series_jobs.holdout_split,
    series_jobs.drop_warmup, series_jobs.series_head, series_jobs.future_frame,
    series_jobs.input_example, series_jobs.search_space, series_jobs.regular_grid_fill,
    series_jobs.backtest_folds, series_jobs.backtest_last_value, series_jobs.seasonal_naive_forecast,
    series_jobs.linear_trend_holdout_rmse, forecast_jobs.align_actuals, forecast_jobs.forecast_metrics,
    forecast_jobs.metric_summary, forecast_jobs.history_forecast_overlay, forecast_jobs.forecast_tail,
    forecast_jobs.current_forecast, feed_jobs.hourly_series, run_jobs.best_trial, run_jobs.log_run,
    table_jobs.upsert_clean_series,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation_and_no_single_partition_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [series_jobs.series_head, series_jobs.input_example, forecast_jobs.forecast_tail],
                         ids=lambda j: j.__name__)
def test_top_k_per_series_is_limited_before_the_shuffle(spark, small_dir, job):
    assert "WindowGroupLimit" in _plan(job(spark, small_dir))


def test_daily_series_scan_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(series_jobs.mean_by_time(spark, small_dir))
    assert "remarks" not in plan and "ingested_at" not in plan


def test_one_run_of_a_store_prunes_to_its_partition(spark, tmp_path, small_dir):
    from tidecast.sources.io import scan_run_partition, write_run_partition

    root = str(tmp_path / "store")
    series = series_jobs.mean_by_time(spark, small_dir)
    write_run_partition(series, root, "r1")
    write_run_partition(series, root, "r2")
    plan = _plan(scan_run_partition(spark, root, "r1"))
    assert "PartitionFilters: [isnotnull(run_id" in plan and "(run_id" in plan and "= r1)" in plan


@pytest.mark.parametrize("job", [model_jobs.predict, model_jobs.seasonal_trend_fit], ids=lambda j: j.__name__)
def test_fits_and_dates_share_one_reading_of_the_exports(spark, small_dir, job):
    assert "obs_value" not in _plan(job(spark, small_dir))


def test_lines_are_shuffled_once_for_the_daily_series(spark, small_dir):
    assert _plan(series_jobs.mean_by_time(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_series_of_a_load_are_found_without_shuffling_its_lines(spark, small_dir):
    plan = _plan(selection_jobs.series_with_numbers(series_jobs.readings(spark, small_dir)))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2 and "source_file" not in plan


def test_kept_lines_are_compared_without_their_text(spark, small_dir):
    kept = daily_state.typed_lines(series_jobs.readings(spark, small_dir))
    assert [name for name, kind in kept.dtypes if kind == "string"] == ["source_file", "sensor_code"]
