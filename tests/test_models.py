"""Per-series solvers on generated series with known answers."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tidecast.models import arima, seasonal_trend
from tidecast.models.seasonal_trend import Settings


def test_arma_coefficients_are_recovered():
    rng = np.random.default_rng(7)
    n = 3000
    e = rng.normal(0, 1, n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = 0.6 * y[t - 1] + e[t] + 0.4 * e[t - 1]
    state = arima.fit(y, {"p": 1, "d": 0, "q": 1, "P": 0, "D": 0, "Q": 0, "m": 1, "const": False})
    assert state["ar"]["1"] == pytest.approx(0.6, abs=0.05)
    assert state["ma"]["1"] == pytest.approx(0.4, abs=0.05)
    assert state["sigma2"] == pytest.approx(1.0, rel=0.1)


def test_random_walk_forecast_repeats_last_value():
    rng = np.random.default_rng(1)
    y = np.cumsum(rng.normal(0, 1, 500))
    state = arima.fit(y, {"p": 0, "d": 1, "q": 0, "P": 0, "D": 0, "Q": 0, "m": 1, "const": False})
    yhat, lo, hi = arima.forecast(state, 10)
    np.testing.assert_allclose(yhat, y[-1])
    width = hi - lo
    assert np.all(np.diff(width) > 0), "intervals widen with the horizon"


def test_seasonal_naive_repeats_last_week():
    rng = np.random.default_rng(2)
    week = np.array([5.0, 1.0, 3.0, 8.0, 2.0, 9.0, 4.0])
    y = np.tile(week, 60) + rng.normal(0, 0.01, 420)
    state = arima.fit(y, {"p": 0, "d": 0, "q": 0, "P": 0, "D": 1, "Q": 0, "m": 7, "const": False})
    yhat, _, _ = arima.forecast(state, 14)
    np.testing.assert_allclose(yhat, np.tile(y[-7:], 2))


def test_order_search_finds_weekly_differencing():
    rng = np.random.default_rng(3)
    week = np.array([5.0, 1.0, 3.0, 8.0, 2.0, 9.0, 4.0])
    y = np.tile(week, 80) + rng.normal(0, 0.3, 560)
    orders = arima.search_orders(y, 7)
    assert orders["D"] == 1


def test_order_search_decomposes_no_candidate_of_its_own(monkeypatch):
    y = 20 + np.random.default_rng(3).normal(0, 1, 900).cumsum()
    calls, full = [], np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *a, **k: calls.append(1) or full(*a, **k))
    arima.search_orders(y, 7)
    assert not calls
    constant = arima.search_orders(np.full(900, 3.0), 7)  # singular, so solved one by one
    assert calls and constant["p"] == constant["q"] == 0


@pytest.mark.parametrize("ma", [{1: 0.4}, {1: -0.9, 2: 0.3, 7: 0.5}, {70: 0.8}])
@pytest.mark.parametrize("n", [1, 63, 64, 500])
def test_innovations_by_blocks_are_those_of_the_recursion(ma, n):
    w = np.random.default_rng(n).normal(0, 1, n)
    expected = w - 0.1
    for t in range(n):
        expected[t] -= sum(b * expected[t - lag] for lag, b in ma.items() if lag <= t)
    np.testing.assert_allclose(arima._innovations(w, 0.1, {}, ma), expected, rtol=1e-9, atol=1e-12)


def test_flat_model_is_the_mean():
    rng = np.random.default_rng(4)
    y = rng.normal(10, 2, 200)
    s = Settings(growth="flat", yearly_seasonality="false", weekly_seasonality="false", seasonality_penalty=0.0)
    state = seasonal_trend.fit(np.arange(200.0), y, s)
    yhat, _, _ = seasonal_trend.predict(state, np.array([250.0]))
    assert yhat[0] == pytest.approx(y.mean(), rel=1e-9)


def test_linear_model_without_changepoints_is_least_squares():
    rng = np.random.default_rng(5)
    t = np.arange(300.0)
    y = 3.0 + 0.05 * t + rng.normal(0, 1, 300)
    s = Settings(growth="linear", yearly_seasonality="false", weekly_seasonality="false", n_changepoints=0)
    state = seasonal_trend.fit(t, y, s)
    slope, intercept = np.polyfit(t, y, 1)
    yhat, _, _ = seasonal_trend.predict(state, np.array([400.0]))
    assert yhat[0] == pytest.approx(intercept + slope * 400.0, rel=1e-8)


def test_weekly_seasonality_is_learned_and_intervals_cover():
    rng = np.random.default_rng(6)
    t = np.arange(700.0)
    y = 20 + 3 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 0.5, 700)
    s = Settings(growth="linear", yearly_seasonality="false", weekly_seasonality="3")
    state = seasonal_trend.fit(t[:600], y[:600], s)
    yhat, lo, hi = seasonal_trend.predict(state, t[600:])
    assert np.sqrt(np.mean((yhat - y[600:]) ** 2)) < 0.7
    assert 0.85 < np.mean((y[600:] >= lo) & (y[600:] <= hi)) <= 1.0


def test_logistic_growth_needs_a_cap_and_stays_below_it():
    t = np.arange(400.0)
    y = 50 / (1 + np.exp(-(t - 200) / 30))
    s = Settings(growth="logistic", yearly_seasonality="false", weekly_seasonality="false")
    with pytest.raises(ValueError):
        seasonal_trend.fit(t, y, s)
    state = seasonal_trend.fit(t, y, s, cap=50.0)
    yhat, _, _ = seasonal_trend.predict(state, np.array([800.0]))
    assert yhat[0] <= 50.0 + 1e-6


def test_multiplicative_mode_scales_seasonality_with_trend():
    rng = np.random.default_rng(8)
    t = np.arange(730.0)
    level = 10 + 0.05 * t
    y = level * (1 + 0.2 * np.sin(2 * np.pi * t / 7)) + rng.normal(0, 0.1, 730)
    s = Settings(growth="linear", seasonality_mode="multiplicative", yearly_seasonality="false", weekly_seasonality="3")
    state = seasonal_trend.fit(t[:700], y[:700], s)
    yhat, _, _ = seasonal_trend.predict(state, t[700:])
    assert np.sqrt(np.mean((yhat - y[700:]) ** 2)) < 0.5


def test_boolean_and_digit_seasonality_settings():
    assert seasonal_trend.seasonality_order(True, 3) == 3
    assert seasonal_trend.seasonality_order("true", 3) == 3
    assert seasonal_trend.seasonality_order("1", 3) == 1
    assert seasonal_trend.seasonality_order("false", 3) == 0
    with pytest.raises(ValueError):
        seasonal_trend.seasonality_order("weekly", 3)


def test_a_saved_trend_model_is_small_and_keeps_its_intervals():
    days = np.arange(1200.0)
    state = seasonal_trend.fit(days, 8 + np.sin(days / 58) + np.cos(days * 1.7), seasonal_trend.Settings())
    assert len(json.dumps(state)) < 20_000
    rows = {**state, "cov": seasonal_trend._unpacked(state["cov"], len(state["theta"])).tolist()}
    assert np.array_equal(seasonal_trend.predict(state, days), seasonal_trend.predict(rows, days))


@pytest.mark.parametrize("growth", ["flat", "linear"])
def test_multiplying_seasons_that_never_change_are_solved_in_few_steps(growth):
    """Daily terms of one value a day are a level beside the trend; more steps must find no better split of the two."""
    rng = np.random.default_rng(3)
    t = np.arange(700.0)
    y = (20 + 0.01 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 7)) + rng.normal(0, 1, len(t))
    settings = seasonal_trend.Settings(growth=growth, seasonality_mode="multiplicative", yearly_seasonality="false", daily_seasonality="true")
    few, many = (seasonal_trend.fit(t, y, settings, max_iter=n) for n in (25, 2000))
    assert few["theta"] == many["theta"]
    ahead = np.arange(700.0, 730.0)
    assert np.allclose(seasonal_trend.predict(few, ahead)[0], (20 + 0.01 * ahead) * (1 + 0.2 * np.sin(2 * np.pi * ahead / 7)), atol=3 if growth == "linear" else 8)
