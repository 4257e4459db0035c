"""Fitting, forecasting, validating and tuning models over many series.

Spark does the data work: collapsing lines to one value per series and day,
splitting, laying out folds and candidates, joining forecasts to actuals and
aggregating metrics. Only the solve for one series runs in Python, inside a
grouped pandas function (``applyInPandas`` / ``cogroup``) with Arrow transfer.

A group is one series after :func:`mean_by_time`, so it holds at most one
row per day whatever the raw volume of its sensor: a sensor with a third of
all lines is still one day-long row per date here, pre-aggregated before the
shuffle. Fan-out over folds, periods and candidates happens inside the
group, so the series is shuffled once, not once per fold or candidate.

The model table has one row per series (and period or candidate where
noted): ``keys..., family, params, state, ds_min, ds_max, n_obs, warmup,
status, message``. ``params`` and ``state`` are JSON strings, so loading a
model never executes code. ``status`` is ``ok``, ``too_short`` or
``failed``; bad data in one series becomes a status row, not a failed job.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidecast.functions.cleaning import is_finite
from tidecast.models import arima, seasonal_trend, single_threaded_blas
from tidecast.models.seasonal_trend import SEASONALITIES, Settings, is_linear
from tidecast.operators.series import MIN_OBS, join_on_keys

ARIMA = "arima"
SEASONAL_TREND = "seasonal_trend"
FAMILIES = (ARIMA, SEASONAL_TREND)

MODEL_FIELDS = [
    StructField("family", StringType()),
    StructField("params", StringType()),
    StructField("state", StringType()),
    StructField("ds_min", DateType()),
    StructField("ds_max", DateType()),
    StructField("n_obs", LongType()),
    StructField("warmup", IntegerType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
]
MODEL_COLUMNS = [f.name for f in MODEL_FIELDS]

PREDICTION_FIELDS = [
    StructField("ds", DateType()),
    StructField("y", DoubleType()),
    StructField("yhat", DoubleType()),
    StructField("yhat_lower", DoubleType()),
    StructField("yhat_upper", DoubleType()),
]


# ------------------------------------------------------------------ helpers


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [StructField(k, df.schema[k].dataType, True) for k in keys]


def _schema(df: DataFrame, keys: Sequence[str], fields: Sequence[StructField]) -> StructType:
    return StructType(_key_fields(df, keys) + list(fields))


def _key_row(pdf: pd.DataFrame, keys: Sequence[str]) -> dict:
    return {k: pdf[k].iloc[0] for k in keys}


def _times(ds: pd.Series) -> pd.Series:
    """Dates as timestamps; a cache would not help, since a series has each date once."""
    return ds if ds.dtype.kind == "M" else pd.to_datetime(ds, cache=False)


def _observed(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows with a finite value, in date order, one per date."""
    y = pd.to_numeric(pdf["y"], errors="coerce")
    out = pdf.assign(y=y, ds=_times(pdf["ds"]))
    out = out[np.isfinite(out["y"].to_numpy(dtype=float, na_value=np.nan))]
    return out.sort_values("ds").drop_duplicates("ds", keep="last")


def _days(ds: pd.Series, origin: pd.Timestamp) -> np.ndarray:
    return ((_times(ds) - origin) / pd.Timedelta(days=1)).to_numpy(dtype=float)


def _daily_grid(obs: pd.DataFrame) -> tuple[np.ndarray, pd.DatetimeIndex]:
    """Values on every day from the first to the last date, gaps carried forward."""
    s = pd.Series(obs["y"].to_numpy(dtype=float), index=pd.DatetimeIndex(obs["ds"]))
    full = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="D")).ffill()
    return full.to_numpy(dtype=float), full.index


def _model_row(keys: dict, family: str, params: dict, state: dict | None, obs: pd.DataFrame, warmup: int,
               status: str, message: str | None) -> dict:
    return {
        **keys,
        "family": family,
        "params": json.dumps(params, sort_keys=True),
        "state": None if state is None else json.dumps(state),
        "ds_min": obs["ds"].min().date() if len(obs) else None,
        "ds_max": obs["ds"].max().date() if len(obs) else None,
        "n_obs": int(len(obs)),
        "warmup": int(warmup),
        "status": status,
        "message": message,
    }


def _frame(rows: list[dict], schema: StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=schema.fieldNames())


def fit_input(series: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """The columns a fit needs, observed rows only, pruned before the shuffle."""
    return series.where(is_finite(F.col("y"))).select(*keys, "ds", "y", *extra)


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``by`` into ``spark.sql.shuffle.partitions`` parts.

    Series are small in bytes but costly to fit, so adaptive execution would
    coalesce the grouping shuffle into a few tasks; an explicit partition
    count keeps one fit task per core. The grouping that follows reuses this
    partitioning, so it adds no second shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(c) for c in by])


# ------------------------------------------------------ seasonal-trend model


def settings_from(params: dict, base: Settings | None = None) -> Settings:
    """Settings from a mapping of parameter name to text value."""
    base = base or Settings()
    known = {k: v for k, v in params.items() if k in asdict(base) and v is not None}
    for k in ("n_changepoints",):
        if k in known:
            known[k] = int(known[k])
    for k in ("changepoint_range", "changepoint_penalty", "seasonality_penalty", "interval_width"):
        if k in known:
            known[k] = float(known[k])
    return replace(base, **known)


def _shape(settings: Settings) -> tuple:
    """What tells a searched model from others: several names can stand for one order."""
    return settings.growth, settings.seasonality_mode, *(settings.order(name) for name in SEASONALITIES)


def _seen_seasons(settings: Settings, days: float) -> Settings:
    """The settings without seasons longer than a history of so many days, which can't tell them from its trend."""
    return replace(settings, **{f"{name}_seasonality": "false" for name, (period, _) in SEASONALITIES.items() if period > days + 1})


def _seasonal_trend_state(obs: pd.DataFrame, settings: Settings, cap: float | None) -> dict:
    """The fitted model, with the seasons that its history can show."""
    origin = obs["ds"].min()
    settings = _seen_seasons(settings, (obs["ds"].max() - origin).days + 1)
    state = seasonal_trend.fit(_days(obs["ds"], origin), obs["y"].to_numpy(dtype=float), settings, cap)
    state["origin"] = origin.date().isoformat()
    return state


def _cap_of(pdf: pd.DataFrame, cap_col: str | None) -> float | None:
    if cap_col is None or cap_col not in pdf.columns:
        return None
    caps = pd.to_numeric(pdf[cap_col], errors="coerce").dropna()
    return float(caps.iloc[0]) if len(caps) else None


def fit_seasonal_trend(
    series: DataFrame,
    keys: Sequence[str],
    settings: Settings | None = None,
    cap_col: str | None = None,
    min_obs: int = MIN_OBS,
) -> DataFrame:
    """Fit the trend-plus-seasonality model per series; one model row each.

    ``series`` is ``keys..., ds, y`` and, for saturating growth, a cap column
    ``cap_col`` (constant per series). A series with fewer than ``min_obs``
    finite values is ``too_short``; one whose fit raises (say, logistic growth
    without a cap) is ``failed`` with the reason.
    """
    settings = settings or Settings()
    settings.validate()
    k = list(keys)
    extra = [cap_col] if cap_col else []
    schema = _schema(series, k, MODEL_FIELDS)
    params = {n: getattr(settings, n) for n in asdict(settings)}

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        key = _key_row(pdf, k)
        obs = _observed(pdf)
        if len(obs) < min_obs:
            return _frame([_model_row(key, SEASONAL_TREND, params, None, obs, 0, "too_short", f"{len(obs)} observations")], schema)
        try:
            state = _seasonal_trend_state(obs, settings, _cap_of(pdf, cap_col))
            row = _model_row(key, SEASONAL_TREND, params, state, obs, 0, "ok", _left_out(state, settings))
        except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
            row = _model_row(key, SEASONAL_TREND, params, None, obs, 0, "failed", str(exc))
        return _frame([row], schema)

    return spread(fit_input(series, k, extra), k).groupBy(*k).applyInPandas(fit_group, schema)


def _left_out(state: dict, settings: Settings) -> str | None:
    """What a model lacks of its settings, in words."""
    names = [name for name in SEASONALITIES if settings.order(name) and not Settings(**state["settings"]).order(name)]
    return f"history too short for {' and '.join(names)} seasonality" if names else None


def fit_with_settings(series: DataFrame, settings: DataFrame, keys: Sequence[str], min_obs: int = 2) -> DataFrame:
    """Trend-plus-seasonality models with settings from a table; one model row for each of its rows.

    ``series`` is ``keys..., ds, y`` and, for saturating growth, ``cap``.
    ``settings`` is ``keys...`` and any of the searched parameters as text; the
    others keep their defaults, and a series may have several rows. Statuses are
    those of :func:`fit_seasonal_trend`. A series is shuffled once for all its
    settings; without settings it has no model.
    """
    k = list(keys)
    schema = _schema(series, k, MODEL_FIELDS)
    names = [name for name in asdict(Settings()) if name in settings.columns]

    def fit_group(data: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        if data.empty:
            return _frame([], schema)
        key, obs, cap, rows = _key_row(data, k), _observed(data), _cap_of(data, "cap"), []
        for values in chosen[names].to_dict("records"):
            state, status, message = None, "too_short", f"{len(obs)} observations"
            if len(obs) >= min_obs:
                try:
                    wanted = settings_from(values)
                    state = _seasonal_trend_state(obs, wanted, cap)
                    status, message = "ok", _left_out(state, wanted)
                except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
                    status, message = "failed", str(exc)
            rows.append(_model_row(key, SEASONAL_TREND, values, state, obs, 0, status, message))
        return _frame(rows, schema)

    data = spread(fit_input(series, k, ["cap"] if "cap" in series.columns else []), k)
    own = settings.select(*[F.col(c).alias(c) for c in k], *names)  # may come from the same table as the series
    return data.groupBy(*k).cogroup(spread(own, k).groupBy(*k)).applyInPandas(fit_group, schema)


# ------------------------------------------------------------------- ARIMA


def _arima_holdout(obs: pd.DataFrame, m: int, horizon: int) -> tuple[dict, float | None]:
    """Orders chosen on all but the last ``horizon`` days, and their holdout RMSE."""
    last = obs["ds"].max()
    cut = last - pd.Timedelta(days=horizon)
    train = obs[obs["ds"] <= cut]
    test = obs[obs["ds"] > cut]
    if len(train) < max(2 * horizon, 3 * m + 10) or test.empty:
        grid, _ = _daily_grid(obs)
        return arima.search_orders(grid, m), None
    grid, idx = _daily_grid(train)
    orders = arima.search_orders(grid, m)
    state = arima.fit(grid, orders)
    steps = ((test["ds"] - idx[-1]) / pd.Timedelta(days=1)).astype(int).to_numpy()
    yhat, _, _ = arima.forecast(state, int(steps.max()))
    e = test["y"].to_numpy(dtype=float) - yhat[steps - 1]
    return orders, float(np.sqrt(np.mean(e * e)))


def fit_arima(
    series: DataFrame,
    keys: Sequence[str],
    periods: Sequence[int] = (1, 7),
    horizon: int = 30,
    min_obs: int = 20,
) -> DataFrame:
    """Seasonal ARIMA per series, orders and seasonal period chosen automatically.

    Each series is fitted once per period in ``periods`` (the rows are
    exploded by period, so the two fits of a series run in parallel): orders
    are searched on all but the last ``horizon`` days and scored by RMSE on
    those days; the period with the lowest holdout RMSE wins (the smallest
    period on ties or when too short to score), and its orders are refitted
    on the whole history.
    """
    k = list(keys)
    candidates = fit_arima_periods(series, k, periods, horizon, min_obs)
    rank = Window.partitionBy(*k).orderBy(
        F.when(F.col("status") == "ok", 0).otherwise(1),
        F.col("val_rmse").asc_nulls_last(),
        F.col("period"),
    )
    best = candidates.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1)
    return best.select(*k, *MODEL_COLUMNS)


def fit_arima_periods(
    series: DataFrame,
    keys: Sequence[str],
    periods: Sequence[int] | DataFrame = (1, 7),
    horizon: int = 30,
    min_obs: int = 20,
) -> DataFrame:
    """One ARIMA model row per series and seasonal period, with its holdout RMSE.

    ``periods`` is a list tried for every series, or a table ``keys...,
    period`` naming the periods of each series (as chosen by a backtest).
    """
    k = list(keys)
    schema = _schema(series, k, [StructField("period", IntegerType()), *MODEL_FIELDS, StructField("val_rmse", DoubleType())])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        key = _key_row(pdf, k)
        m = int(pdf["period"].iloc[0])
        obs = _observed(pdf)
        if len(obs) < min_obs:
            row = _model_row(key, ARIMA, {"m": m}, None, obs, 0, "too_short", f"{len(obs)} observations")
            return _frame([{**row, "period": m, "val_rmse": None}], schema)
        try:
            orders, val = _arima_holdout(obs, m, horizon)
            grid, _ = _daily_grid(obs)
            state = arima.fit(grid, orders)
            note = "too short for a holdout: orders chosen on all days" if val is None else None
            row = _model_row(key, ARIMA, state["orders"], state, obs, state["warmup"], "ok", note)
        except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
            row, val = _model_row(key, ARIMA, {"m": m}, None, obs, 0, "failed", str(exc)), None
        return _frame([{**row, "period": m, "val_rmse": val}], schema)

    if isinstance(periods, DataFrame):
        exploded = join_on_keys(fit_input(series, k), periods.select(*k, F.col("period").cast("int")), k)
    else:
        exploded = fit_input(series, k).withColumn(
            "period", F.explode(F.array(*[F.lit(int(p)) for p in periods]))
        )
    return spread(exploded, [*k, "period"]).groupBy(*k, "period").applyInPandas(fit_group, schema)


# ----------------------------------------------------------------- predict


def _predict_arima(model: dict, frame: pd.DataFrame, width: float) -> tuple[np.ndarray, ...]:
    state = json.loads(model["state"])
    state_width = width
    ds = pd.to_datetime(frame["ds"])
    last = pd.Timestamp(model["ds_max"])
    n = len(frame)
    yhat, lo, hi = (np.full(n, np.nan) for _ in range(3))
    ahead = (ds > last).to_numpy()
    if ahead.any():
        steps = ((ds[ahead] - last) / pd.Timedelta(days=1)).astype(int).to_numpy()
        f, fl, fh = arima.forecast(state, int(steps.max()), state_width)
        yhat[ahead], lo[ahead], hi[ahead] = f[steps - 1], fl[steps - 1], fh[steps - 1]
    hist = ~ahead
    if hist.any() and "y" in frame.columns:
        obs = _observed(frame[hist].assign(ds=frame["ds"][hist]))
        if len(obs):
            grid, idx = _daily_grid(obs)
            f, fl, fh = arima.fitted(state, grid, state_width)
            pos = pd.Series(np.arange(len(idx)), index=idx)
            where = pos.reindex(ds[hist]).to_numpy()
            ok = ~np.isnan(where)
            sel = np.flatnonzero(hist)[ok]
            at = where[ok].astype(int)
            yhat[sel], lo[sel], hi[sel] = f[at], fl[at], fh[at]
    return yhat, lo, hi


def _predict_seasonal_trend(model: dict, frame: pd.DataFrame, width: float) -> tuple[np.ndarray, ...]:
    state = json.loads(model["state"])
    state["settings"]["interval_width"] = width
    t = _days(frame["ds"], pd.Timestamp(state["origin"]))
    return seasonal_trend.predict(state, t)


def predict(
    models: DataFrame,
    frame: DataFrame,
    keys: Sequence[str],
    interval_width: float = 0.95,
    include_history: bool = True,
) -> DataFrame:
    """Fitted values and forecasts with intervals at the dates of ``frame``.

    ``frame`` is ``keys..., ds`` and optionally ``y``; dates after a model's
    last training date are forecasts, earlier ones fitted values (ARIMA needs
    ``y`` for those). With ``include_history=False`` only forecast dates are
    returned. A series whose model is not ``ok`` keeps its dates with null
    predictions; a series without a model is left out. The frame and the
    model table are co-grouped by key, one shuffle of each.
    """
    k = list(keys)
    if "y" not in frame.columns:
        frame = frame.withColumn("y", F.lit(None).cast("double"))
    frame = frame.select(*k, "ds", "y")
    schema = _schema(frame, k, [StructField("family", StringType()), *PREDICTION_FIELDS])

    def predict_group(fr: pd.DataFrame, md: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        if fr.empty or md.empty:
            return _frame([], schema)
        model = md.iloc[0].to_dict()
        if not include_history and model["ds_max"] is not None:
            fr = fr[pd.to_datetime(fr["ds"]) > pd.Timestamp(model["ds_max"])]
            if fr.empty:
                return _frame([], schema)
        fr = fr.sort_values("ds").reset_index(drop=True)
        n = len(fr)
        yhat = lo = hi = np.full(n, np.nan)
        if model["status"] == "ok":
            if model["family"] == ARIMA:
                yhat, lo, hi = _predict_arima(model, fr, interval_width)
            else:
                yhat, lo, hi = _predict_seasonal_trend(model, fr, interval_width)
        out = fr[k + ["ds", "y"]].copy()
        out["family"] = model["family"]
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = yhat, lo, hi
        return out[schema.fieldNames()]

    model_side = spread(models.select(*k, *MODEL_COLUMNS), k)
    return spread(frame, k).groupBy(*k).cogroup(model_side.groupBy(*k)).applyInPandas(predict_group, schema)


def forecast_ahead(models: DataFrame, keys: Sequence[str], horizon: int, interval_width: float = 0.95) -> DataFrame:
    """Forecasts for the ``horizon`` days after each model's last training date: ``keys..., ds, family, yhat`` and bounds.

    A saved model has all that these days need, so each task forecasts from the
    model rows that it reads, and nothing is shuffled. Models that aren't
    ``ok`` have no rows.
    """
    k = list(keys)
    schema = _schema(models, k, [PREDICTION_FIELDS[0], MODEL_FIELDS[0], *PREDICTION_FIELDS[2:]])

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        single_threaded_blas()
        for batch in batches:
            for model in batch.to_dict("records"):
                days = pd.DataFrame({"ds": pd.date_range(model["ds_max"], periods=horizon + 1)[1:]})
                step = _predict_arima if model["family"] == ARIMA else _predict_seasonal_trend
                days["yhat"], days["yhat_lower"], days["yhat_upper"] = step(model, days, interval_width)
                yield days.assign(**{c: model[c] for c in (*k, "family")})[schema.fieldNames()]

    return models.where(F.col("status") == "ok").select(*k, *MODEL_COLUMNS).mapInPandas(forecast, schema)


def components(models: DataFrame, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What trend and seasons contribute to trend-seasonality models at the dates of ``frame``.

    ``frame`` is ``keys..., ds``. A series may have several models; each gives
    a row per date: ``keys..., growth, seasonality_mode, ds, trend, yearly,
    weekly, daily, yhat``. Models that aren't ``ok`` have no rows.
    """
    k = list(keys)
    parts = ["trend", *SEASONALITIES]
    fields = [StructField("growth", StringType()), StructField("seasonality_mode", StringType()), StructField("ds", DateType())]
    schema = _schema(frame, k, fields + [StructField(name, DoubleType()) for name in parts])

    def split_group(dates: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for text in fitted["state"] if len(dates) else ():
            state = json.loads(text)
            values = seasonal_trend.components(state, _days(dates["ds"], pd.Timestamp(state["origin"])))
            kind = {name: state["settings"][name] for name in ("growth", "seasonality_mode")}
            tables.append(dates[[*k, "ds"]].assign(**kind, **values)[schema.fieldNames()])
        return pd.concat(tables) if tables else _frame([], schema)

    usable = models.where((F.col("status") == "ok") & (F.col("family") == SEASONAL_TREND)).select(*k, "state")
    rows = spread(frame.select(*k, "ds"), k).groupBy(*k).cogroup(spread(usable, k).groupBy(*k)).applyInPandas(split_group, schema)
    seasons = sum((F.col(name) for name in SEASONALITIES), F.lit(0.0))
    added = F.col("seasonality_mode") == "additive"
    return rows.withColumn("yhat", F.when(added, F.col("trend") + seasons).otherwise(F.col("trend") * (1 + seasons)))


# ---------------------------------------------------------------- backtest


def _fold_cuts(last: pd.Timestamp, folds: int, horizon: int, step: int) -> list[tuple[int, pd.Timestamp]]:
    return [(f, last - pd.Timedelta(days=horizon + f * step)) for f in range(folds)]


def running_fits(obs: pd.DataFrame, settings: Settings, cuts: Sequence[pd.Timestamp]) -> dict[pd.Timestamp, dict]:
    """The linear trend-seasonality model of the days up to each cut, from sums that grow from cut to cut.

    All cuts share one scale and one grid of changepoints, evenly spaced over
    the dates up to the latest cut; a model has those in the first part of its
    own history (``changepoint_range``). The grid depends on dates alone and
    the scale of the values on the earliest history, so no model learns from
    a value after its cut.
    """
    origin, cuts = obs["ds"].min(), sorted(cuts)
    days, y = _days(obs["ds"], origin), obs["y"].to_numpy(dtype=float)
    ends = [int(np.searchsorted(days, (cut - origin) / pd.Timedelta(days=1), "right")) for cut in cuts]
    longest = float(max(days[ends[-1] - 1], 1.0))
    grid = np.arange(1, settings.n_changepoints + 1) / (settings.n_changepoints + 1)
    sums = seasonal_trend.NormalEquations(settings, longest, float(max(np.abs(y[: ends[0]]).max(), 1e-12)), grid)
    models, start = {}, 0
    for cut, end in zip(cuts, ends, strict=True):
        sums.add(days[start:end], y[start:end])
        start, last = end, days[end - 1]
        state = sums.state(_seen_seasons(settings, last + 1), settings.changepoint_range * last / longest)
        models[cut] = {**state, "origin": origin.date().isoformat()}
    return models


BACKTEST_FIELDS = [
    StructField("family", StringType()),
    StructField("period", IntegerType()),
    StructField("fold", IntegerType()),
    StructField("cutoff", DateType()),
    *PREDICTION_FIELDS,
]


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    family: str = ARIMA,
    horizon: int = 30,
    folds: int = 20,
    step: int | None = None,
    min_train: int | None = None,
    periods: Sequence[int] = (1, 7),
    settings: Settings | None = None,
) -> DataFrame:
    """Expanding-window forecasts of one model family, one row per fold test date.

    Fold ``k`` cuts at ``last - (horizon + k * step)`` days, trains on dates
    up to the cut and forecasts the next ``horizon`` days; folds with fewer
    than ``min_train`` training rows are dropped. The folds of a series loop
    inside its group, so the series is shuffled once. ARIMA runs once per
    seasonal period (parallel groups); its orders are chosen once, on the
    earliest fold's training slice, and refitted per fold, so no fold sees
    data after its cut. A trend-seasonality model that is linear in its
    coefficients is fitted to all folds in one pass (:func:`running_fits`).
    Score the rows with :func:`backtest_metrics`.
    """
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}, got {family!r}")
    k = list(keys)
    step = horizon if step is None else step
    min_train = 2 * horizon if min_train is None else min_train
    settings = settings or Settings()
    schema = _schema(series, k, BACKTEST_FIELDS)

    def run_group(pdf: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        key = _key_row(pdf, k)
        m = int(pdf["period"].iloc[0]) if "period" in pdf.columns else None
        obs = _observed(pdf)
        if obs.empty:
            return _frame([], schema)
        origin, dates, y = obs["ds"].min(), obs["ds"].to_numpy(), obs["y"].to_numpy(dtype=float)
        days = _days(obs["ds"], origin).astype(int)
        cuts = [(fold, cut, int(np.searchsorted(days, (cut - origin).days, "right")))
                for fold, cut in _fold_cuts(obs["ds"].max(), folds, horizon, step)]
        cuts = [(fold, cut, end) for fold, cut, end in cuts if end >= max(min_train, 2)]
        if not cuts:
            return _frame([], schema)
        orders = None
        if family == ARIMA:
            grid, _ = _daily_grid(obs)  # gaps are filled from before them, so each fold's grid is a first part of it
            try:
                orders = arima.search_orders(grid[: days[cuts[-1][2] - 1] + 1], m)
            except (ValueError, np.linalg.LinAlgError):
                orders = None  # each fold counts as failed
        running = running_fits(obs, settings, [cut for _, cut, _ in cuts]) if family == SEASONAL_TREND and is_linear(settings) else {}
        parts = []
        for fold, cut, end in cuts:
            test = slice(end, int(np.searchsorted(days, (cut - origin).days + horizon, "right")))
            n = test.stop - end
            if not n:
                continue
            try:
                if family == ARIMA:
                    if orders is None:
                        raise ValueError("no orders fit")
                    state = arima.fit(grid[: days[end - 1] + 1], orders)
                    steps = days[test] - days[end - 1]
                    f, fl, fh = arima.forecast(state, int(steps.max()), settings.interval_width)
                    yhat, lo, hi = f[steps - 1], fl[steps - 1], fh[steps - 1]
                else:
                    state = running.get(cut) or _seasonal_trend_state(obs[:end], settings, _cap_of(pdf, "cap"))
                    yhat, lo, hi = seasonal_trend.predict(state, days[test].astype(float))
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                yhat = lo = hi = np.full(n, np.nan)
            parts.append((np.full(n, fold), np.full(n, cut.to_datetime64()), dates[test], y[test], yhat, lo, hi))
        if not parts:
            return _frame([], schema)
        columns = dict(zip(["fold", "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper"], map(np.concatenate, zip(*parts)), strict=True))
        return pd.DataFrame(columns).assign(**key, family=family, period=m)[schema.fieldNames()]

    extra = ["cap"] if "cap" in series.columns else []
    data = fit_input(series, k, extra)
    if family == ARIMA:
        data = data.withColumn("period", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
        return spread(data, [*k, "period"]).groupBy(*k, "period").applyInPandas(run_group, schema)
    return spread(data, k).groupBy(*k).applyInPandas(run_group, schema)


def backtest_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The seven accuracy measures per series, family, period and fold.

    A fold whose forecast isn't finite throughout has ``status`` ``failed`` and
    no measures; the others are ``ok``.
    """
    from tidecast.operators.evaluate import METRICS, metric_columns

    fold = [*keys, "family", "period", "fold", "cutoff"]
    finite = F.coalesce(is_finite(F.col("yhat")), F.lit(False))
    scored = predictions.groupBy(*fold).agg(F.min(finite).alias("_ok"), *metric_columns())
    return scored.select(
        *fold, *[F.when(F.col("_ok"), F.col(m)).alias(m) for m in METRICS], F.when(F.col("_ok"), "ok").otherwise("failed").alias("status")
    )


def backtest_summary(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold metrics averaged per series, family and period (the validation score).

    Only folds that every family and period of the series completed count, so
    that no candidate gains by failing on a hard fold. ``failed_folds`` counts
    a candidate's own failures.
    """
    from tidecast.operators.evaluate import METRICS

    done = F.col("status") == "ok"
    shared = F.min(done).over(Window.partitionBy(*keys, "fold"))
    return metrics.withColumn("_shared", shared).groupBy(*keys, "family", "period").agg(
        F.count(F.when(F.col("_shared"), 1)).alias("folds"),
        F.count(F.when(~done, 1)).alias("failed_folds"),
        *[F.avg(F.when(F.col("_shared"), F.col(m))).alias(f"val_{m}") for m in METRICS],
    )


def family_summary(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`backtest_summary` with one row per family: of several seasonal periods only the best counts."""
    family = [*keys, "family"]
    best = best_candidate(backtest_summary(metrics, keys), family).select(*family, "period")
    return backtest_summary(join_on_keys(best, metrics, [*family, "period"]), keys)


def best_candidate(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, the family and period of lowest mean RMSE; ARIMA and shorter periods win ties.

    Where no fold was completed by all, the candidate with fewest failures wins.
    """
    rank = Window.partitionBy(*keys).orderBy(
        F.col("val_rmse").asc_nulls_last(), "failed_folds", F.when(F.col("family") == ARIMA, 0).otherwise(1), "period"
    )
    return summary.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1).drop("_rn")


# ------------------------------------------------------------------- tuning


TRIAL_FIELDS = [
    StructField("trial_no", IntegerType()),
    StructField("trial_id", IntegerType()),
    StructField("loss", DoubleType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
]


def score_candidates(
    split: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    parameters: Sequence[str],
    base: Settings | None = None,
) -> DataFrame:
    """Holdout RMSE of each candidate setting per series.

    ``split`` is ``keys..., ds, y, is_test[, cap]``; ``candidates`` is
    ``keys..., trial_no, trial_id`` and one text column per parameter. Each
    candidate is fitted on the train rows and scored on the test rows; a
    failed fit is a trial with a null loss. Series and candidates are
    co-grouped by key, so a series is shuffled once per round.
    """
    k = list(keys)
    params = list(parameters)
    base = base or Settings()
    schema = _schema(candidates, k, [*TRIAL_FIELDS, *[StructField(p, StringType()) for p in params]])

    def score_group(data: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        if cands.empty:
            return _frame([], schema)
        key = _key_row(cands, k)
        train = _observed(data[~data["is_test"].astype(bool)]) if not data.empty else data
        test = _observed(data[data["is_test"].astype(bool)]) if not data.empty else data
        cap = _cap_of(data, "cap") if not data.empty else None
        rows, known = [], {}
        for c in cands.sort_values("trial_no").itertuples(index=False):
            c = c._asdict()
            values = {p: c[p] for p in params}
            loss, status, message = None, "fail", None
            if len(train) < MIN_OBS // 2 or test.empty:
                message = "too_short"
            else:
                try:
                    settings = settings_from(values, base)
                    if (shape := _shape(settings)) not in known:
                        state = _seasonal_trend_state(train, settings, cap)
                        yhat, _, _ = seasonal_trend.predict(state, _days(test["ds"], pd.Timestamp(state["origin"])))
                        e = test["y"].to_numpy(dtype=float) - yhat
                        known[shape] = float(np.sqrt(np.mean(e * e)))
                    loss = known[shape]
                    status = "ok" if math.isfinite(loss) else "fail"
                    loss = loss if status == "ok" else None
                except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
                    message = str(exc)
            rows.append({**key, "trial_no": int(c["trial_no"]), "trial_id": int(c["trial_id"]), "loss": loss,
                         "status": status, "message": message, **values})
        return _frame(rows, schema)

    data_cols = [*k, "ds", "y", "is_test"] + (["cap"] if "cap" in split.columns else [])
    cand_side = spread(candidates.select(*k, "trial_no", "trial_id", *params), k)
    return (
        spread(split.select(*data_cols), k)
        .groupBy(*k)
        .cogroup(cand_side.groupBy(*k))
        .applyInPandas(score_group, schema)
    )


def linear_losses(split: DataFrame, keys: Sequence[str], space: dict[str, list[str]], base: Settings | None = None) -> DataFrame:
    """The holdout RMSE of every candidate that is linear in its coefficients, one row per series.

    ``split`` is as in :func:`score_candidates`. Columns: ``keys...,
    has_cap`` and ``losses``, a map from candidate number to loss. A series is
    read once: its normal equations are summed for the widest candidate, and
    each other one is a choice of their columns. A series too short to score
    has an empty map, like one without linear candidates.
    """
    k, base = list(keys), base or Settings()
    schema = _schema(split, k, [StructField("has_cap", BooleanType()), StructField("losses", MapType(IntegerType(), DoubleType()))])
    settings = {number: settings_from(dict(zip(space, choice, strict=True)), base) for number, choice in enumerate(product(*space.values()))}
    linear = {number: candidate for number, candidate in settings.items() if is_linear(candidate)}
    widest = {f"{name}_seasonality": str(max((c.order(name) for c in linear.values()), default=0)) for name in SEASONALITIES}
    numbers: dict[tuple, list[int]] = {}  # several names can stand for one order
    for number, candidate in linear.items():
        numbers.setdefault(_shape(candidate), []).append(number)

    def score_group(data: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        train, test = (_observed(data[data["is_test"].astype(bool) == side]) for side in (False, True))
        losses: dict[int, float] = {}
        if len(train) >= MIN_OBS // 2 and len(test) and linear:
            origin = train["ds"].min()
            days, y = _days(train["ds"], origin), test["y"].to_numpy(dtype=float)
            sums = seasonal_trend.NormalEquations.of(days, train["y"].to_numpy(dtype=float), replace(base, **widest))
            ahead = sums.columns(_days(test["ds"], origin))
            needed, span = sums.needed(), days.max() + 1
            same: dict[bytes, float] = {}
            for alike in numbers.values():
                at = sums.chosen(_seen_seasons(linear[alike[0]], span))
                at = at[needed[at]]
                if (columns := at.tobytes()) not in same:
                    same[columns] = float(np.sqrt(np.mean((y - ahead[:, at] @ sums.solve(at) * sums.y_scale) ** 2)))
                if math.isfinite(same[columns]):
                    losses.update(dict.fromkeys(alike, same[columns]))
        return _frame([{**_key_row(data, k), "has_cap": _cap_of(data, "cap") is not None, "losses": losses}], schema)

    columns = [*k, "ds", "y", "is_test", *(["cap"] if "cap" in split.columns else [])]
    return spread(split.select(*columns), k).groupBy(*k).applyInPandas(score_group, schema)
