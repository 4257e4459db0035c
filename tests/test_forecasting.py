"""Fitting, prediction, backtesting and tuning over several generated series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_frames_match, spark_rows
from tidecast.models.seasonal_trend import Settings
from tidecast.operators import forecasting as fc

KEYS = ["sensor_code"]
LINEAR = Settings(growth="linear", yearly_seasonality="false", weekly_seasonality="false", n_changepoints=0)
START = dt.date(2020, 1, 1)


def _series(spark, specs, days=200, seed=0):
    """Rows ``sensor_code, ds, y`` for (code, intercept, slope) specs, with noise and gaps."""
    rng = np.random.default_rng(seed)
    rows = []
    for code, a, b in specs:
        for i in range(days):
            if i % 17 == 5:
                continue  # a gap in the series
            rows.append((code, START + dt.timedelta(days=i), float(a + b * i + rng.normal(0, 0.5))))
    return spark.createDataFrame(rows, "sensor_code string, ds date, y double")


def test_keyed_fit_equals_least_squares_per_series_and_null_key_is_a_series(spark):
    specs = [("A", 1.0, 0.1), ("B", 5.0, -0.2), (None, 2.0, 0.0)]
    s = _series(spark, specs)
    models = fc.fit_seasonal_trend(s, KEYS, LINEAR)
    frame = spark.createDataFrame([(c, START + dt.timedelta(days=300)) for c, _, _ in specs], "sensor_code string, ds date")
    got = {r.sensor_code: r.yhat for r in fc.predict(models, frame, KEYS).collect()}
    pdf = s.toPandas()
    for code, _, _ in specs:
        part = pdf[pdf.sensor_code.isna()] if code is None else pdf[pdf.sensor_code == code]
        t = np.array([(d - START).days for d in part.ds], dtype=float)
        slope, icpt = np.polyfit(t - t.min(), part.y.to_numpy(), 1)
        assert got[code] == pytest.approx(icpt + slope * (300 - t.min()), rel=1e-8)


def test_short_and_bad_series_get_a_status_without_failing_others(spark):
    s = _series(spark, [("A", 1.0, 0.1)]).unionByName(
        spark.createDataFrame([("S", START, 1.0)], "sensor_code string, ds date, y double")
    )
    arima_models = {r.sensor_code: r.status for r in fc.fit_arima(s, KEYS, (1, 7), 30).collect()}
    assert arima_models == {"A": "ok", "S": "too_short"}
    logistic = Settings(growth="logistic", yearly_seasonality="false", weekly_seasonality="false")
    st = {r.sensor_code: (r.status, r.message) for r in fc.fit_seasonal_trend(s, KEYS, logistic, min_obs=1).collect()}
    assert st["A"][0] == "failed" and "cap" in st["A"][1]


def test_saved_models_predict_the_same_after_loading(spark, tmp_path):
    s = _series(spark, [("A", 1.0, 0.1), ("B", 3.0, 0.05)])
    models = fc.fit_arima(s, KEYS, (1, 7), 30).unionByName(fc.fit_seasonal_trend(s, KEYS, Settings()))
    frame = spark.createDataFrame(
        [(c, START + dt.timedelta(days=200 + i)) for c in "AB" for i in range(1, 11)], "sensor_code string, ds date"
    )
    path = str(tmp_path / "models")
    models.write.parquet(path)
    loaded = spark.read.parquet(path)
    for family in fc.FAMILIES:
        before = fc.predict(models.where(F.col("family") == family), frame, KEYS).toPandas().sort_values(["sensor_code", "ds"])
        after = fc.predict(loaded.where(F.col("family") == family), frame, KEYS).toPandas().sort_values(["sensor_code", "ds"])
        assert before["yhat"].notna().all()
        np.testing.assert_allclose(before["yhat"].to_numpy(), after["yhat"].to_numpy())
        assert (before["yhat_lower"] < before["yhat"]).all() and (before["yhat"] < before["yhat_upper"]).all()


def test_backtest_folds_do_not_see_data_after_their_cut(spark):
    s = _series(spark, [("A", 1.0, 0.1)], days=240)
    last = START + dt.timedelta(days=239)
    cut = last - dt.timedelta(days=20 + 2 * 20)  # fold 2 with horizon 20
    changed = s.withColumn("y", F.when(F.col("ds") > F.lit(cut), F.col("y") * 10).otherwise(F.col("y")))
    for family in fc.FAMILIES:
        a = fc.backtest(s, KEYS, family, horizon=20, folds=3, min_train=30).where("fold = 2").toPandas()
        b = fc.backtest(changed, KEYS, family, horizon=20, folds=3, min_train=30).where("fold = 2").toPandas()
        a, b = a.sort_values(["period", "ds"]), b.sort_values(["period", "ds"])
        assert len(a) > 0
        np.testing.assert_allclose(a["yhat"].to_numpy(), b["yhat"].to_numpy())


def test_backtest_metrics_per_fold(spark):
    s = _series(spark, [("A", 1.0, 0.1), ("B", 2.0, 0.0)], days=150)
    preds = fc.backtest(s, KEYS, fc.SEASONAL_TREND, horizon=10, folds=4, min_train=20, settings=LINEAR)
    metrics = fc.backtest_metrics(preds, KEYS).toPandas()
    assert sorted(metrics.groupby("sensor_code").fold.apply(sorted).tolist()) == [[0, 1, 2, 3]] * 2
    assert (metrics.rmse >= metrics.mae - 1e-12).all()


def test_saved_models_forecast_without_a_shuffle(spark, tmp_path):
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=d), 5.0 + d % 7 + d / 50) for k in ("a", None) for d in range(120)] + [("short", dt.date(2024, 1, 1), 1.0)]
    s = spark.createDataFrame(rows, "k string, ds date, y double")
    fc.fit_seasonal_trend(s, ["k"]).union(fc.fit_arima(s.where("k is null"), ["k"], (7,)).withColumn("k", F.lit("arima"))).write.parquet(str(tmp_path / "models"))
    models = spark.read.parquet(str(tmp_path / "models"))
    found = fc.forecast_ahead(models, ["k"], 30)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    days = found.select("k", "ds")
    assert days.count() == 90
    assert_frames_match(spark_rows(found), spark_rows(fc.predict(models, days, ["k"]).select(found.columns)))
