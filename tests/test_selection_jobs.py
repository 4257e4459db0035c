"""Jobs that choose, tune, refit and reload models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.operators import forecasting as fc
from tidecast.plans import feature_jobs, forecast_jobs, run_jobs, selection_jobs, series_jobs


def _by_series(rows):
    return {r.sensor_code: r for r in rows}


@pytest.fixture(scope="module")
def catalog(spark, small_dir):
    return _by_series(series_jobs.series_catalog(spark, small_dir).collect())


def test_saved_winners_forecast_what_the_forecast_table_holds(spark, small_dir, catalog):
    rows = selection_jobs.best_model_forecast(spark, small_dir).collect()
    table = {(r.sensor_code, r.ds): r.yhat for r in spark.table("default.auto_forecast").where("ds is not null").collect()}
    for code, known in catalog.items():
        own = [r for r in rows if r.sensor_code == code]
        assert sum(r.is_future for r in own) == 30 and len(own) == known.n_obs + 30
        for r in own:
            assert r.status == known.status and (r.y is None) == r.is_future
            if r.is_future and r.status == "ok":
                assert r.yhat_lower <= r.yhat <= r.yhat_upper and r.yhat == pytest.approx(table[code, r.ds])


def test_each_series_has_both_families_and_the_lower_error_is_chosen(spark, small_dir, catalog):
    rows = selection_jobs.backtest_metrics_summary(spark, small_dir).collect()
    assert sorted((str(r.sensor_code), r.family) for r in rows) == sorted((str(c), f) for c in catalog for f in fc.FAMILIES)
    for code in catalog:
        arima, trend = sorted((r for r in rows if r.sensor_code == code), key=lambda r: r.family)
        assert arima.folds == trend.folds >= arima.scored_folds == trend.scored_folds
        if not arima.scored_folds:
            assert arima.rmse is None and not arima.chosen and not trend.chosen
        else:
            assert trend.chosen == (trend.rmse < arima.rmse) and arima.chosen != trend.chosen


def test_the_tuned_model_wins_only_with_a_lower_error(spark, small_dir, catalog):
    rows = _by_series(selection_jobs.beat_baseline_run(spark, small_dir).collect())
    assert {c: r.status for c, r in rows.items()} == {c: r.status for c, r in catalog.items()}
    for code, r in rows.items():
        assert r.train_rows + r.test_rows == catalog[code].n_obs and r.test_rows <= 30
        if r.status == "ok":
            assert r.winner == (fc.SEASONAL_TREND if r.tuned_rmse < r.baseline_rmse else fc.ARIMA)
        else:
            assert r.winner is None and r.baseline_rmse is None and r.tuned_rmse is None


def test_refits_use_the_best_trial_of_the_latest_run(spark, small_dir):
    rows = selection_jobs.refit_best_settings(spark, small_dir).collect()
    done = spark.read.parquet(f"{small_dir}/tuning_trials.parquet").where("status = 'ok' and loss is not null and not isnan(loss)").collect()
    assert {r.sensor_code for r in rows} == {t.sensor_code for t in done}
    for r in rows:
        run = max((t.finished_at, t.parent_run_id) for t in done if t.sensor_code == r.sensor_code)[1]
        best = min((t.loss, t.trial_no) for t in done if t.sensor_code == r.sensor_code and t.parent_run_id == run)[1]
        assert (r.parent_run_id, r.trial_no) == (run, best)
        assert (r.rmse is not None) == (r.status == "ok")


def test_tuning_prefers_weekly_seasonality_where_weekdays_differ(spark, small_dir):
    rows = selection_jobs.tune_planted_signal(spark, small_dir).collect()
    weekly = [r for r in rows if r.train_rows >= 365 and r.weekday_share > 0.5]
    assert weekly and all(r.weekly_seasonality != "false" and r.trials == 20 for r in weekly)


def test_a_second_load_refits_only_the_series_it_changed(spark, tmp_path):
    def lines(code, first, n, loaded):
        days = [dt.date(2023, 1, 1) + dt.timedelta(days=first + i) for i in range(n)]
        return [(code, first + i, code, f"{d.month}/{d.day}/{d.year}", str(d.day % 7), dt.datetime(2024, 1, loaded)) for i, d in enumerate(days)]

    schema = "source_file string, line_no int, sensor_code string, obs_date string, obs_value string, ingested_at timestamp"
    early = spark.createDataFrame(lines("same", 0, 90, 1) + lines("more", 0, 90, 1) + lines("short", 0, 9, 1), schema)
    late = spark.createDataFrame(lines("more", 90, 5, 2), schema)
    path = str(tmp_path / "models")
    selection_jobs.refit_changed(early, early, path, "load-1")
    before = _by_series(selection_jobs.kept_models(early, path, "load-1").collect())
    for _ in range(2):  # repeating a load changes nothing
        selection_jobs.refit_changed(early.union(late), late, path, "load-2")
        after = _by_series(selection_jobs.kept_models(early.union(late), path, "load-2").collect())
        assert {c: (r.model_version, r.refitted) for c, r in after.items()} == {"same": (1, False), "more": (2, True), "short": (0, False)}
        assert after["same"].next_yhat == before["same"].next_yhat and after["short"].next_yhat is None


def test_lines_without_a_series_column_forecast_as_one_series(spark, small_dir):
    lines = series_jobs.readings(spark, small_dir).drop("sensor_code")
    alone = {r.ds: r.yhat for r in selection_jobs.forecast_one_series(lines).collect()}
    keyed = {r.ds: r.yhat for r in selection_jobs.forecast_one_series(lines.withColumn("sensor_code", F.lit("s")), ["sensor_code"]).collect()}
    assert alone.keys() == keyed.keys() and all(alone[d] == pytest.approx(keyed[d]) for d in alone)


def test_the_calendar_model_beats_each_sensors_mean(spark, small_dir):
    out = feature_jobs.feature_model_run(spark, small_dir)
    split = series_jobs.holdout_split(spark, small_dir).where("sensor_code is not null")
    means = split.where("not is_test").groupBy("sensor_code").agg(F.avg("y").alias("mean"), F.count("*").alias("n")).where("n >= 730")
    error = out.join(means, "sensor_code").agg(F.avg(F.expr("pow(y - yhat, 2)")).alias("model"), F.avg(F.expr("pow(y - mean, 2)")).alias("mean")).first()
    assert error.model < error.mean
    assert out.where("yhat is null").count() == 0


def test_kept_tables_take_a_rerun_without_new_rows(spark, small_dir, tmp_path):
    events = run_jobs._events(spark, small_dir)
    half = events.agg(F.expr("percentile_approx(event_ts, 0.5)")).first()[0]
    first = set(run_jobs.register_champions(events.where(F.col("event_ts") <= half), str(tmp_path / "champions")).collect())
    for _ in range(2):
        rows = run_jobs.register_champions(events, str(tmp_path / "champions")).collect()
        assert first <= set(rows) and len({(r.model_name, r.version) for r in rows}) == len(rows)
    errors = forecast_jobs.live_vs_validation_error(spark, small_dir)
    for _ in range(2):
        kept = forecast_jobs.keep_live_errors(errors, str(tmp_path / "errors"))
        assert kept.count() == errors.count()
