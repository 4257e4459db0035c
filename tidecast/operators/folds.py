"""Expanding-window validation folds and closed-form baseline forecasts.

Fold ``k = 0 .. folds-1`` of a series has ``cutoff = last - (horizon +
k*step)`` days; it trains on ``ds <= cutoff`` and tests on the next
``horizon`` days. When ``step == horizon`` each row falls in the test window
of exactly one fold, ``bucket = floor((last - ds) / horizon)``, and in the
training data of every fold below its bucket. Counting rows per bucket
therefore gives every fold's sizes without copying the series once per fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import _by_series, _keys, holdout_split, join_on_keys, observed


def _with_bucket(series: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    last = F.max("ds").over(_by_series(keys))
    return (
        observed(series)
        .withColumn("_last", last)
        .withColumn("_bucket", F.floor(F.datediff("_last", "ds") / horizon).cast("int"))
    )


def _fold_grid(bucketed: DataFrame, keys: list[str], folds: int, horizon: int) -> DataFrame:
    """Per series and fold: cutoff, train rows, test rows and the last train value.

    Buckets at or past ``folds`` are merged, so the join below pairs at most
    ``folds`` folds with ``folds + 1`` buckets per series.
    """
    capped = F.least(F.col("_bucket"), F.lit(folds))
    per_bucket = bucketed.groupBy(*keys, "_last", capped.alias("b")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max_by(F.col("y"), F.col("ds")).alias("last_y"),
        F.max("ds").alias("last_ds"),
    )
    grid = (
        per_bucket.select(*keys, "_last")
        .distinct()
        .select(*keys, "_last", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    )
    j = grid.alias("g").join(
        per_bucket.alias("p"),
        on=[F.col(f"g.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys] + [F.col("p.b") >= F.col("g.fold")],
        how="left",
    )
    is_test = F.col("p.b") == F.col("g.fold")
    is_train = F.col("p.b") > F.col("g.fold")
    return j.groupBy(*[F.col(f"g.{k}").alias(k) for k in keys], F.col("g._last").alias("_last"), F.col("g.fold").alias("fold")).agg(
        F.coalesce(F.sum(F.when(is_train, F.col("p.cnt"))), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum(F.when(is_test, F.col("p.cnt"))), F.lit(0)).cast("bigint").alias("test_rows"),
        F.max_by(F.when(is_train, F.col("p.last_y")), F.when(is_train, F.col("p.last_ds"))).alias("last_train_y"),
    ).withColumn("cutoff", F.date_sub("_last", F.col("fold") * horizon + horizon))


def backtest_folds(
    series: DataFrame,
    keys: Sequence[str] | None = None,
    horizon: int = 30,
    folds: int = 20,
    min_train: int | None = None,
) -> DataFrame:
    """Cutoff and train and test sizes of each series' expanding-window folds."""
    k = _keys(keys)
    min_train = 2 * horizon if min_train is None else min_train
    grid = _fold_grid(_with_bucket(series, k, horizon), k, folds, horizon)
    return grid.where(F.col("train_rows") >= min_train).select(
        *k, F.col("fold").cast("int"), "cutoff", "train_rows", "test_rows"
    )


def backtest_last_value(
    series: DataFrame,
    keys: Sequence[str] | None = None,
    horizon: int = 30,
    folds: int = 20,
    min_train: int | None = None,
) -> DataFrame:
    """Backtest of the forecast that repeats the last training value.

    This is ARIMA(0,1,0) without a constant. Each test row is scored against
    the value at its fold's latest training date.
    """
    k = _keys(keys)
    min_train = 2 * horizon if min_train is None else min_train
    bucketed = _with_bucket(series, k, horizon)
    grid = _fold_grid(bucketed, k, folds, horizon).where(
        (F.col("train_rows") >= min_train) & (F.col("test_rows") > 0)
    )
    tests = bucketed.where(F.col("_bucket") < folds).select(*k, F.col("_bucket").alias("fold"), "y")
    scored = join_on_keys(tests, grid.select(*k, "fold", "last_train_y"), k, extra=["fold"])
    e = F.col("y") - F.col("last_train_y")
    return scored.groupBy(*k, F.col("fold").cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")
    )


def seasonal_naive_forecast(
    series: DataFrame, keys: Sequence[str] | None = None, horizon: int = 30, period: int = 7
) -> DataFrame:
    """Forecast of seasonal ARIMA (0,0,0)(0,1,0) with ``period`` and no constant.

    Day ``last + i`` repeats the forward-filled value on day
    ``last + i - period * ceil(i / period)``, one of the last ``period`` grid
    days. The value on grid day ``g`` is the one at the latest date ``<= g``,
    always among the ``period + 1`` latest rows, so only those are kept (a
    per-task top-k) before they meet the ``period`` grid days.
    """
    k = _keys(keys)
    w = _by_series(k).orderBy(F.col("ds").desc())
    recent = (
        observed(series)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= period + 1)
        .withColumn("_last", F.max("ds").over(_by_series(k)))
        .withColumn("_first_rank", F.max("_rn").over(_by_series(k)))
    )
    grid = (
        recent.where(F.col("_rn") == 1)
        .select(*k, "_last", F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("_back"))
        .withColumn("g", F.date_sub("_last", F.col("_back")))
    )
    filled = (
        grid.alias("g")
        .join(
            recent.alias("r"),
            on=[F.col(f"g.{c}").eqNullSafe(F.col(f"r.{c}")) for c in k] + [F.col("r.ds") <= F.col("g.g")],
            how="left",
        )
        .groupBy(*[F.col(f"g.{c}").alias(c) for c in k], F.col("g._last").alias("_last"), F.col("g.g").alias("g"))
        .agg(F.max_by(F.col("r.y"), F.col("r.ds")).alias("value"))
    )
    steps = filled.select(*k, "_last", "g", "value").withColumn(
        "_i", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    src = F.date_add("_last", F.col("_i") - F.lit(period) * F.ceil(F.col("_i") / F.lit(period)).cast("int"))
    return steps.where(F.col("g") == src).select(
        *k, F.date_add("_last", F.col("_i")).alias("ds"), F.col("value").alias("yhat")
    )


def linear_trend_holdout_rmse(series: DataFrame, keys: Sequence[str] | None = None, horizon: int = 30) -> DataFrame:
    """Holdout RMSE of a straight line fitted by least squares to all but the last rows.

    ``t`` is the day number of ``ds``; slope and intercept come from Spark's
    ``regr_slope`` and ``regr_intercept`` aggregates, so the fit is one
    partial aggregation per series.
    """
    k = _keys(keys)
    w = _by_series(k)
    split = holdout_split(series, k, horizon).withColumn("t", F.unix_date("ds").cast("double"))
    train_y = F.when(~F.col("is_test"), F.col("y"))
    train_t = F.when(~F.col("is_test"), F.col("t"))
    fitted = split.select(
        *k,
        "is_test",
        "t",
        "y",
        F.regr_slope(train_y, train_t).over(w).alias("b"),
        F.regr_intercept(train_y, train_t).over(w).alias("a"),
    )
    e = F.when(F.col("is_test"), F.col("y") - (F.col("a") + F.col("b") * F.col("t")))
    agg = fitted.groupBy(*k).agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )
    return agg.select(
        *k, "train_rows", "test_rows", F.when(F.col("train_rows") >= 2, F.col("rmse")).alias("rmse")
    )
