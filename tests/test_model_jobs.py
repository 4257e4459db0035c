"""Model jobs over whole tables: every series has a result, and what is saved is what forecasts."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.models import arima
from tidecast.operators import forecasting as fc
from tidecast.operators import runs, series
from tidecast.operators.series import sort_by_time
from tidecast.plans import model_jobs, run_jobs, series_jobs


@pytest.mark.parametrize("job", [model_jobs.auto_forecast, model_jobs.arima_training_run, model_jobs.seasonal_trend_tuning_run])
def test_every_series_has_a_result_with_a_status(spark, small_dir, job):
    catalog = {r.sensor_code: r.status for r in series_jobs.series_catalog(spark, small_dir).collect()}
    rows = job(spark, small_dir).collect()
    assert {r.sensor_code for r in rows} == set(catalog)
    for row in rows:
        if catalog[row.sensor_code] == "too_short":
            assert row.status == "too_short" and row.yhat is None
        elif row.status == "ok":
            assert row.yhat is not None


@pytest.mark.parametrize("job", [model_jobs.arima_fit, model_jobs.seasonal_trend_fit, model_jobs.backtest, model_jobs.model_save_load])
def test_model_jobs_return_rows_for_each_long_series(spark, small_dir, job):
    long = {r.sensor_code for r in series_jobs.series_catalog(spark, small_dir).where("n_obs >= 90").collect()}
    assert long <= {r.sensor_code for r in job(spark, small_dir).collect()}


def test_fitted_history_keeps_actuals_also_of_the_series_without_a_code(spark, small_dir):
    known = series_jobs.mean_by_time(spark, small_dir).where("y is not null").groupBy("sensor_code").count()
    expected = {r.sensor_code: r["count"] for r in known.collect()}
    for job in (model_jobs.predict, model_jobs.scheduled_forecast_scoring):
        found = job(spark, small_dir).groupBy("sensor_code").agg(F.count("y").alias("n")).collect()
        assert {r.sensor_code: r.n for r in found} == expected


def _days(n: int, start: dt.date = dt.date(2020, 1, 1)) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_a_short_series_gets_a_status_and_no_forecast(spark):
    rows = [("long", d, float(i % 7)) for i, d in enumerate(_days(200))] + [("short", d, float(i)) for i, d in enumerate(_days(11))]
    s = spark.createDataFrame(rows, "sensor_code string, ds date, y double")
    models = fc.fit_seasonal_trend(s, ["sensor_code"])
    assert {r.sensor_code: r.status for r in models.collect()} == {"long": "ok", "short": "too_short"}
    frame = series.future_frame(s, ["sensor_code"], 30, "day").where("is_future")
    out = fc.predict(models, frame, ["sensor_code"], include_history=False).toPandas()
    assert out[out.sensor_code == "short"].yhat.isna().all()
    assert out[out.sensor_code == "long"].yhat.between(-3, 9).all()


def test_one_series_needs_no_key(spark):
    s = spark.createDataFrame([(d, float(i % 7)) for i, d in enumerate(_days(200))], "ds date, y double")
    frame = series.future_frame(s, [], 30, "day").where("is_future")
    out = fc.predict(fc.fit_seasonal_trend(s, []), frame, [], include_history=False).collect()
    assert len(out) == 30 and all(r.yhat is not None for r in out)


def test_a_fit_that_would_explode_is_replaced_by_a_stable_one():
    grows = 1.3 ** np.arange(60.0)
    state = arima.fit(grows, {"p": 1, "d": 0, "q": 0, "P": 0, "D": 0, "Q": 0, "m": 1, "const": True})
    assert state["orders"]["p"] == 0 and state["orders"]["unstable"] == [1, 0, 0, 0]
    assert arima.forecast(state, 30)[0].max() <= grows.max()


def test_families_are_compared_on_folds_that_all_completed(spark):
    day = dt.date(2020, 1, 1)
    rows = []
    for fold, (a, b) in enumerate([(1.0, 2.0), (None, 50.0)]):  # the first family fails on the hard fold
        rows += [("s", fc.ARIMA, 1, fold, day, day, 0.0, a, None, None), ("s", fc.SEASONAL_TREND, None, fold, day, day, 0.0, b, None, None)]
    preds = spark.createDataFrame(rows, "k string, family string, period int, fold int, cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double")
    found = {r.family: r for r in fc.backtest_summary(fc.backtest_metrics(preds, ["k"]), ["k"]).collect()}
    assert found[fc.ARIMA].failed_folds == 1 and found[fc.SEASONAL_TREND].failed_folds == 0
    assert found[fc.SEASONAL_TREND].val_rmse == pytest.approx(2.0)
    assert {r.folds for r in found.values()} == {1}


def test_a_late_registration_leaves_earlier_versions_alone(spark, small_dir, tmp_path):
    path = str(tmp_path / "registry")
    events = run_jobs._events(spark, small_dir)
    last = runs.registrations(events).agg(F.expr("percentile_approx(registered_at, 0.5)")).first()[0]
    first = {tuple(r) for r in run_jobs.register_versions(events.where(F.col("event_ts") >= last), path).collect()}
    second = {tuple(r) for r in run_jobs.register_versions(events, path).collect()}
    third = run_jobs.register_versions(events, path).collect()
    kept = {(name, version, run) for name, version, run, _ in first}
    assert first and kept <= {(name, version, run) for name, version, run, _ in second} and len(second) > len(first)
    assert len(third) == len(second)


def test_a_name_that_is_null_is_registered_once(spark, tmp_path):
    rows = [(i, run, "register", "model_name", name, dt.datetime(2024, 1, i)) for i, (run, name) in enumerate([("a", None), ("b", "m"), ("c", None)], 1)]
    events = spark.createDataFrame(rows, "event_id bigint, run_id string, kind string, key string, value string, event_ts timestamp")
    for _ in range(3):
        found = run_jobs.register_versions(events, str(tmp_path / "registry")).collect()
        assert sorted((r.run_id, r.model_name, r.version) for r in found) == [("a", None, 1), ("b", "m", 1), ("c", None, 2)]


def test_a_run_record_keeps_the_last_value_of_each_name(spark):
    day = dt.datetime(2024, 1, 1)
    events = [
        (1, "start", None, "nightly", None, None, 0), (2, "tag", "team", "a", None, None, 1), (3, "tag", "team", "b", None, None, 2),
        (4, "param", "depth", "3", None, None, 1), (5, "metric", "rmse", None, 2.5, 1, 5), (6, "metric", "rmse", None, 1.5, 2, 4),
        (6, "metric", "rmse", None, 1.5, 2, 4), (7, "end", None, "FINISHED", None, None, 9),
    ]
    rows = [(i, "r", 7, kind, key, value, number, step, day + dt.timedelta(minutes=at)) for i, kind, key, value, number, step, at in events]
    table = spark.createDataFrame(rows, "event_id bigint, run_id string, experiment_id bigint, kind string, key string, value string, value_num double, step bigint, event_ts timestamp")
    (run,) = runs.log_run(table).collect()
    assert (run.run_id, run.experiment_id, run.run_name, run.status) == ("r", 7, "nightly", "FINISHED")
    assert (run.start_time, run.end_time) == (day, day + dt.timedelta(minutes=9))
    assert (run.tags, run.params, run.metrics) == ({"team": "b"}, {"depth": "3"}, {"rmse": 1.5})


def test_every_kind_of_trend_is_fitted_by_its_settings(spark, small_dir):
    models = model_jobs.seasonal_trend_fit(spark, small_dir).where("status = 'ok'").collect()
    kinds = {(json.loads(m.params)["growth"], json.loads(m.params)["seasonality_mode"]) for m in models}
    assert {("linear", "additive"), ("linear", "multiplicative"), ("flat", "additive"), ("flat", "multiplicative")} <= kinds
    assert all(json.loads(m.state)["settings"]["growth"] == json.loads(m.params)["growth"] for m in models)
    short = spark.createDataFrame([("s", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 5), 9.0) for i in range(90)], "sensor_code string, ds date, y double, cap double")
    (model,) = fc.fit_with_settings(short, spark.createDataFrame([("s", "logistic")], "sensor_code string, growth string"), ["sensor_code"]).collect()
    assert (model.status, model.message) == ("ok", "history too short for yearly seasonality")


def test_rows_of_one_date_are_split_and_stay_in_order(spark):
    rows = spark.range(20000).select(F.lit(None).cast("date").alias("date"), F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        done = sort_by_time(rows, []).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.part for r in done}) > 1
    assert [r.line_no for r in done] == list(range(20000))
