"""Scoring forecasts against observed values.

Forecasts are ``keys..., ds, yhat[, yhat_lower, yhat_upper]`` plus any run
columns; actuals are a daily series ``keys..., ds, y``. Pairs are made by date
with an equi-join, never by position, so a missing day cannot shift them.
All metrics are built-in aggregates and run partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite

FORECAST_ID = ("run_id", "sensor_code", "ds")
METRICS = ("mse", "rmse", "mae", "mape", "mdape", "smape", "coverage")


def distinct_forecasts(forecast_log: DataFrame, require_yhat: bool = True) -> DataFrame:
    """Stored forecasts with runs written twice kept once (copies share their id)."""
    out = forecast_log.dropDuplicates(list(FORECAST_ID))
    return out.where(F.col("yhat").isNotNull()) if require_yhat else out


def align_actuals(forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """Forecast rows beside the finite observed value of the same series and date.

    The join keys are exactly the daily series' grouping keys, so the series
    side keeps the hash partitioning of its aggregation and is not shuffled
    again.
    """
    k = list(keys)
    obs = actuals.where(is_finite(F.col("y"))).select(*k, "ds", "y")
    return forecasts.join(obs, on=k + ["ds"], how="inner")


def _err() -> Column:
    return F.col("y") - F.col("yhat")


def _rmse(e: Column) -> Column:
    return F.sqrt(F.avg(e * e))


def _coverage() -> Column:
    both = F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull()
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")
    return F.avg(F.when(both, inside))


def metric_columns() -> list[Column]:
    """The seven accuracy aggregates plus the row count ``n``.

    ``mape`` and ``mdape`` skip rows with ``y = 0``; ``smape`` counts ``0/0``
    as 0; ``coverage`` uses rows with both bounds, null without any. All are
    fractions. ``mdape`` is an exact median over one group's rows.
    """
    e = _err()
    ape = F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))
    denom = F.abs(F.col("y")) + F.abs(F.col("yhat"))
    sape = F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.abs(e) / denom)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        _rmse(e).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(ape).alias("mape"),
        F.median(ape).alias("mdape"),
        F.avg(sape).alias("smape"),
        _coverage().alias("coverage"),
    ]


def rmse(aligned: DataFrame, by: Sequence[str] = ("run_id", "sensor_code")) -> DataFrame:
    """Row count and root mean squared error per group."""
    return aligned.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _rmse(_err()).alias("rmse"))


def forecast_metrics(aligned: DataFrame, by: Sequence[str] = ("run_id", "sensor_code")) -> DataFrame:
    """mse, rmse, mae, mape, mdape, smape and coverage per group."""
    return aligned.groupBy(*by).agg(*metric_columns())


def metric_summary(metrics: DataFrame, by: Sequence[str] = ("run_id",), names: Sequence[str] = METRICS) -> DataFrame:
    """Average each metric over a run's series, as rows named ``val_<metric>``."""
    means = metrics.groupBy(*by).agg(*[F.avg(m).alias(m) for m in names])
    long = means.unpivot(list(by), list(names), "metric", "mean_metrics")
    return long.withColumn("metric", F.concat(F.lit("val_"), F.col("metric")))


def monitor_performance(aligned: DataFrame, by: Sequence[str] = ("sensor_code", "family"), period: str = "month") -> DataFrame:
    """Error of stored forecasts per series, family and calendar period."""
    e = _err()
    return aligned.groupBy(*by, F.trunc("ds", period).alias(period)).agg(
        F.count(F.lit(1)).alias("n"), _rmse(e).alias("rmse"), F.avg(F.abs(e)).alias("mae"), _coverage().alias("coverage")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def forecast_horizon_accuracy(aligned: DataFrame, by: Sequence[str] = ("family",)) -> DataFrame:
    """Error by lead time, the days from the forecast's UTC date to ``ds``."""
    e = _err()
    lead = F.datediff(F.col("ds"), utc_date(F.col("made_at"))).cast("int")
    return aligned.groupBy(*by, lead.alias("lead")).agg(
        F.count(F.lit(1)).alias("n"),
        _rmse(e).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.col("yhat") - F.col("y")).alias("bias"),
    )


def interval_coverage_report(aligned: DataFrame, by: Sequence[str] = ("family", "sensor_code")) -> DataFrame:
    """How often the stored interval holds the observed value, and its mean width."""
    both = aligned.where(F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull())
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")
    return both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(inside).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"),
    )


def approx_error_percentiles(
    aligned: DataFrame,
    by: Sequence[str] = ("family",),
    period: str = "month",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of absolute error per group and period.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    ever sorted whole; its rank error is at most ``1 / accuracy``.
    """
    a = F.abs(_err())
    pct = F.percentile_approx(a, list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = aligned.groupBy(*by, F.trunc("ds", period).alias(period)).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p")
    )
    return out.select(*by, period, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def compare_to_baseline(
    forecasts: DataFrame,
    actuals: DataFrame,
    baseline: str = "arima",
    candidate: str = "seasonal_trend",
    keys: Sequence[str] = ("sensor_code",),
) -> DataFrame:
    """Per series, whether the candidate family beats the baseline on the same dates.

    A pair is a baseline and a candidate forecast for the same series and date
    made on the same UTC day, scored where the date has a finite actual. The
    baseline wins ties.
    """
    k = list(keys)
    fc = forecasts.withColumn("made_on", utc_date(F.col("made_at")))
    base = fc.where(F.col("family") == baseline).select(*k, "ds", "made_on", F.col("yhat").alias("yhat_b"))
    cand = fc.where(F.col("family") == candidate).select(*k, "ds", "made_on", F.col("yhat").alias("yhat_c"))
    obs = actuals.where(is_finite(F.col("y"))).select(*k, "ds", "y")
    pairs = base.join(cand, on=k + ["ds", "made_on"]).join(obs, on=k + ["ds"])
    eb = F.col("y") - F.col("yhat_b")
    ec = F.col("y") - F.col("yhat_c")
    return (
        pairs.groupBy(*k)
        .agg(F.count(F.lit(1)).alias("n"), _rmse(eb).alias("baseline_rmse"), _rmse(ec).alias("candidate_rmse"))
        .withColumn("improvement", F.col("baseline_rmse") - F.col("candidate_rmse"))
        .withColumn(
            "winner", F.when(F.col("candidate_rmse") < F.col("baseline_rmse"), candidate).otherwise(baseline)
        )
    )


def last_known_values(lines: DataFrame, asked: DataFrame, keys: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """The newest daily value that was known at each time asked for: ``keys..., made_at, naive``.

    ``lines`` are distinct cleaned export lines, ``asked`` has ``keys..., made_at``.
    Only lines loaded by then count, and only dates before that UTC date, so
    later loads never change an answer. A time without such a value has no row.

    A date can answer from its first load on, once the day is over. A running
    maximum over those moments finds the date for each time asked, so lines and
    times are never paired beyond the one date that each time needs.
    """
    k = list(keys)
    known = lines.where(F.col("date").isNotNull() & is_finite(F.col("measurement"))).select(*k, "date", "measurement", "ingested_at")
    day_over = F.timestamp_seconds((F.unix_date("date").cast("bigint") + 1) * 86400)
    days = known.groupBy(*k, "date").agg(F.min("ingested_at").alias("_loaded"))
    answers = days.select(*k, F.greatest("_loaded", day_over).alias("made_at"), "date", F.lit(False).alias("_asked"))
    times = asked.select(*k, "made_at").distinct().select(*k, "made_at", F.lit(None).cast("date").alias("date"), F.lit(True).alias("_asked"))
    newest = F.max("date").over(Window.partitionBy(*k).orderBy("made_at"))
    dates = answers.union(times).withColumn("date", newest).where(F.col("_asked") & F.col("date").isNotNull()).drop("_asked")
    loaded = dates.join(known, [*k, "date"]).where("ingested_at <= made_at")
    return loaded.groupBy(*k, "made_at").agg(F.avg("measurement").alias("naive"))


def forecast_skill(aligned: DataFrame, last_known: DataFrame, by: Sequence[str] = ("sensor_code", "family"), keys: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """How much better forecasts are than repeating the value last known when they were made.

    ``skill`` is one minus the ratio of both errors: 1 is perfect, below 0 is
    worse than repeating. It is null where repeating makes no error.
    """
    scored = aligned.join(last_known, [*keys, "made_at"]).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), _rmse(_err()).alias("rmse"), _rmse(F.col("y") - F.col("naive")).alias("naive_rmse")
    )
    return scored.withColumn("skill", F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse")))


def live_error(aligned: DataFrame, validation: DataFrame) -> DataFrame:
    """Error of each run's forecasts in use beside the error that its validation logged (``run_id, val_rmse``)."""
    live = aligned.groupBy("run_id", "family").agg(F.count(F.lit(1)).alias("n"), _rmse(_err()).alias("live_rmse"))
    ratio = F.when(F.col("val_rmse") != 0, F.col("live_rmse") / F.col("val_rmse"))
    return live.join(validation, "run_id", "left").select("run_id", "family", "n", "live_rmse", "val_rmse", ratio.alias("ratio"))


def current_forecast(forecasts: DataFrame, by: Sequence[str] = ("sensor_code", "family", "ds")) -> DataFrame:
    """The forecast in force per series, family and date: the latest run's value."""
    w = Window.partitionBy(*by).orderBy(F.col("made_at").desc(), F.col("run_id").desc())
    return forecasts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_run_forecast(forecasts: DataFrame, family: str, keys: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """Per series, the rows of ``family`` from its most recent run (ties: larger run_id)."""
    k = list(keys)
    fam = forecasts.where(F.col("family") == family)
    latest = fam.groupBy(*k).agg(F.max(F.struct("made_at", "run_id")).alias("_r")).select(
        *k, F.col("_r.run_id").alias("run_id")
    )
    return fam.join(latest, on=k + ["run_id"], how="inner")


def history_forecast_overlay(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """History and forecast on one time axis; either side may be absent."""
    k = list(keys)
    hist = series.select(*k, "ds", "y")
    fc = forecast.select(*k, "ds", "yhat", "yhat_lower", "yhat_upper")
    return hist.join(fc, on=k + ["ds"], how="full")


def forecast_tail(forecasts: DataFrame, by: Sequence[str] = ("run_id", "sensor_code"), h: int = 7) -> DataFrame:
    """The last ``h`` forecast dates and point values of each stored forecast."""
    w = Window.partitionBy(*by).orderBy(F.col("ds").desc())
    return (
        forecasts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= h).select(*by, "ds", "yhat")
    )
