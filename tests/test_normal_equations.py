"""Models solved from shared sums against fits of their own, and proposals against the score table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidecast.models import seasonal_trend
from tidecast.models.seasonal_trend import NormalEquations, Settings
from tidecast.operators.forecasting import running_fits
from tidecast.operators.series import holdout_split

START = dt.date(2021, 1, 1)


def _history(days: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    choose = np.random.default_rng(seed)
    t = np.flatnonzero(choose.random(days) < 0.9).astype(float)
    t -= t[0]
    return t, 12 + 0.02 * t + 5 * np.sin(2 * np.pi * t / 365.25) + 2 * np.cos(2 * np.pi * t / 7) + choose.normal(0, 0.7, len(t))


@pytest.mark.parametrize("growth", ["linear", "flat"])
@pytest.mark.parametrize("orders", [("false", "3", "false"), ("true", "true", "true"), ("6", "false", "false")])
def test_a_choice_of_columns_is_the_model_fitted_alone(growth, orders):
    t, y = _history(900)
    settings = Settings(growth, "additive", *orders)
    sums = NormalEquations.of(t, y, Settings(yearly_seasonality="12", weekly_seasonality="7", daily_seasonality="true"))
    ahead = np.arange(t[-1] + 1, t[-1] + 60)
    alone, chosen = seasonal_trend.fit(t, y, settings), sums.state(settings)
    for ours, theirs in zip(seasonal_trend.predict(chosen, ahead), seasonal_trend.predict(alone, ahead), strict=True):
        np.testing.assert_allclose(ours, theirs, rtol=1e-6)


def test_running_sums_equal_a_fit_per_fold_on_the_same_grid():
    t, y = _history(1100)
    obs = pd.DataFrame({"ds": pd.Timestamp(START) + pd.to_timedelta(t, "D"), "y": y})
    settings = Settings(n_changepoints=12)
    cuts = [obs["ds"].max() - pd.Timedelta(days=30 * (i + 1)) for i in range(20)]
    models = running_fits(obs, settings, cuts)
    longest = t[t <= t[-1] - 30][-1]
    for i, cut in enumerate(cuts):
        model, part = models[cut], t <= t[-1] - 30 * (i + 1)
        grid = np.array([j / 13 for j in range(1, 13) if j / 13 <= 0.8 * t[part][-1] / longest])
        assert np.allclose(model["changepoints"], grid) and model["n"] == part.sum()
        s = t[part] / longest
        x = np.column_stack([np.ones(len(s)), s, np.maximum(s[:, None] - grid, 0), seasonal_trend.fourier(t[part], 365.25, 10), seasonal_trend.fourier(t[part], 7, 3)])
        penalty = np.sqrt([0, 0, *[10.0] * len(grid), *[1e-3] * 26])
        theta = np.linalg.lstsq(np.vstack([x, np.diag(penalty)]), np.concatenate([y[part] / model["y_scale"], np.zeros(x.shape[1])]), rcond=None)[0]
        np.testing.assert_allclose(x @ model["theta"], x @ theta, atol=1e-8)
        assert model["sigma"] == pytest.approx(np.sqrt(((y[part] / model["y_scale"] - x @ theta) ** 2).sum() / (len(s) - x.shape[1])), rel=1e-6)


@pytest.fixture(scope="module")
def split(spark):
    rows = []
    for code, days, cap in (("long", 900, 40.0), ("year", 200, None), ("short", 20, None), (None, 500, None)):
        t, y = _history(days, days)
        rows += [(code, START + dt.timedelta(days=int(d)), float(v), cap) for d, v in zip(t, y, strict=True)]
    series = spark.createDataFrame(rows, "sensor_code string, ds date, y double, cap double")
    return holdout_split(series, ["sensor_code"], 15).cache()


def test_daily_terms_of_one_value_a_day_need_no_equation():
    """They repeat the trend's level, so a model solved without them is the same model."""
    days, y = _history(500)
    settings = Settings(yearly_seasonality="false", weekly_seasonality="3", daily_seasonality="true")
    sums = NormalEquations.of(days, y, settings)
    every = sums.chosen(settings)
    fewer = every[sums.needed()[every]]
    assert len(every) - len(fewer) == 8
    np.testing.assert_allclose(sums.columns(days)[:, fewer] @ sums.solve(fewer), sums.columns(days)[:, every] @ sums.solve(every), atol=1e-8)
