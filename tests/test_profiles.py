"""Forecasts from a level and a cycle, and the parts of trend-seasonality models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import duck, spark_rows
from tidecast.models.seasonal_trend import Settings
from tidecast.operators import forecasting as fc
from tidecast.operators import profiles
from tidecast.plans import model_jobs, profile_jobs
from tidecast.plans.feed_jobs import HOURLY_SERIES_SQL
from tidecast.plans.series_jobs import DAILY_SERIES_SQL


def _rmse(e):
    return math.sqrt(float(np.mean(np.square(e.astype(float)))))


def test_hours_of_a_series_follow_its_day_and_its_newest_level(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start + dt.timedelta(hours=h), 10 * math.sin(h % 24 / 24 * 2 * math.pi) + (50 if h >= 480 else 0)) for h in range(720)]
    rows += [(2, start, 3.0), (None, start, 4.0)]
    models = profiles.fit_hours(spark.createDataFrame(rows, "k int, hour timestamp, y double"), "k")
    ahead = [(k, start + dt.timedelta(hours=720 + h)) for k in (1, 2, None, 3) for h in range(24)]
    out = spark_rows(profiles.predict_hours(models, spark.createDataFrame(ahead, "k int, hour timestamp"), "k"))
    own = out[out.k == 1].sort_values("hour")
    expected = [10 * math.sin(h / 24 * 2 * math.pi) + 50 for h in range(24)]
    assert np.abs(own.yhat - expected).max() < 2
    assert ((own.yhat_lower < expected) & (expected < own.yhat_upper)).all()
    assert set(out[out.k == 2].yhat) == {3.0} and set(out[out.k.isna()].yhat) == {4.0}
    assert out[out.k == 3].yhat.isna().all() and len(out) == 96


def test_a_short_series_borrows_the_season_of_others_only(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=d) for d in range(365)]

    def season(day):
        return 10.0 if 4 <= day.month <= 9 else -10.0

    long = spark.createDataFrame([(k, d, level + season(d)) for k, level in (("a", 0.0), (None, 100.0)) for d in days], "k string, ds date, y double")
    known = spark.createDataFrame([("new", d, 30 + season(d)) for d in days[:20]] + [("a", days[0], -10.0)], long.schema)
    ahead = spark.createDataFrame([("new", dt.date(2023, 7, 1)), ("a", dt.date(2023, 7, 1))], "k string, ds date")
    found = {r.k: r for r in profiles.forecast_by_borrowed_season(known, ahead, long, ["k"]).collect()}
    assert found["new"].n_known == 20 and found["new"].yhat == pytest.approx(40) and found["a"].yhat == pytest.approx(10)
    assert found["new"].yhat_lower <= found["new"].yhat <= found["new"].yhat_upper
    alone = profiles.forecast_by_borrowed_season(known, ahead, long.where("k = 'a'"), ["k"])
    assert {r.k: r.yhat is None for r in alone.collect()} == {"new": False, "a": True}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_sensors_with_short_histories_are_forecast_better_than_by_their_mean(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    out = spark_rows(profile_jobs.short_history_forecast(spark, tables_dir))
    days = duck(f"SELECT * FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL", tables_dir).sort_values("ds")
    first = days[days.groupby("sensor_code", dropna=False).cumcount() < 59].groupby("sensor_code", dropna=False)["y"].mean().rename("mean")
    test = out[out.y.notna()].merge(first.reset_index(), on="sensor_code")
    assert len(test) and (test.n_known == 59).all() and _rmse(test.y - test.yhat) < _rmse(test.y - test["mean"])


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_hourly_forecasts_are_better_than_each_sensors_mean(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    out = spark_rows(profile_jobs.hourly_forecast_run(spark, tables_dir))
    hours = duck(f"SELECT * FROM ({HOURLY_SERIES_SQL}) WHERE y IS NOT NULL", tables_dir).sort_values("hour")
    train = hours[hours.groupby("sensor_id").cumcount(ascending=False) >= 24].groupby("sensor_id")["y"].mean().rename("mean")
    test = out[~out.is_future & (out.status == "ok")].merge(train.reset_index(), on="sensor_id")
    assert (out[out.is_future].groupby("sensor_id").size() == 24).all()
    assert len(test) and _rmse(test.y - test.yhat) < _rmse(test.y - test["mean"])


def test_parts_of_a_model_make_its_prediction(spark):
    rows = [("s", dt.date(2023, 1, 1) + dt.timedelta(days=d), 20 + d / 100 + [0, 1, 4, 2, 0, -3, -4][d % 7], 60.0) for d in range(400)]
    s = spark.createDataFrame(rows, "k string, ds date, y double, cap double").withColumn("ds", F.col("ds"))
    for growth in ("linear", "flat", "logistic"):
        for mode in ("additive", "multiplicative"):
            models = fc.fit_seasonal_trend(s, ["k"], Settings(growth=growth, seasonality_mode=mode), cap_col="cap")
            whole = spark_rows(fc.predict(models, s.select("k", "ds"), ["k"])).sort_values("ds")
            parts = spark_rows(fc.components(models, s, ["k"])).sort_values("ds")
            assert np.allclose(parts.yhat, whole.yhat) and (parts.growth == growth).all() and (parts.seasonality_mode == mode).all()


def test_weekly_patterns_repeat_and_add_up_to_nothing(spark, small_dir):
    out = spark_rows(model_jobs.forecast_components(spark, small_dir))
    kind = ["sensor_code", "growth", "seasonality_mode"]
    weekly = out.assign(day=out.ds.map(lambda d: d.weekday())).groupby([*kind, "day"], dropna=False).weekly.agg(["min", "max"])
    assert (weekly["max"] - weekly["min"]).max() < 1e-9
    assert weekly["min"].groupby(kind, dropna=False).sum().abs().max() < 1e-9
    assert out[out.growth == "flat"].groupby(kind, dropna=False).trend.nunique().max() == 1
    assert set(out.growth) == {"linear", "flat", "logistic"} and (out.groupby(kind, dropna=False).y.apply(lambda y: y.isna().sum()) == 30).all()
