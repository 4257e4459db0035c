"""Errors of stored forecasts, kept current load by load.

A load brings export lines, forecasts or both. It scores again only the
series and months for which it brought something; the kept scores of the others
stay as they are. Forecasts and daily sums are kept by month, so months that a
load doesn't touch aren't read either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite
from tidecast.operators import daily_state
from tidecast.operators.daily_state import matching, months_of
from tidecast.operators.evaluate import FORECAST_ID, align_actuals, monitor_performance
from tidecast.sources.load_log import LOAD, read_loads, write_load

FORECAST_SCHEMA = "run_id string, sensor_code string, family string, ds date, yhat double, yhat_lower double, yhat_upper double, month date"
SCORE_SCHEMA = "sensor_code string, family string, month date, n bigint, rmse double, mae double, coverage double"
GROUP = ("sensor_code", "family", "month")


def _keep_forecasts(forecasts: DataFrame, root: str, load: int) -> None:
    """Keep the load's forecasts with a finite value that no earlier load brought."""
    rows = forecasts.where(is_finite(F.col("yhat"))).dropDuplicates(list(FORECAST_ID)).withColumn("month", F.trunc("ds", "month"))
    rows = rows.select(*read_loads(forecasts.sparkSession, root, FORECAST_SCHEMA).drop(LOAD).columns)
    known = read_loads(forecasts.sparkSession, root, FORECAST_SCHEMA).where((F.col(LOAD) < load) & F.col("month").isin(months_of(rows)))
    write_load(matching(rows, known.select(*FORECAST_ID), FORECAST_ID, "left_anti"), root, load, by="month")


def add_load(readings: DataFrame, forecasts: DataFrame, root: str, load: int) -> None:
    """Bring the scores below ``root`` up to date with a load of export lines and forecasts.

    Loads are numbered in the order in which they are applied. Lines and
    forecasts that an earlier load brought count once, and a repeated load
    changes nothing.
    """
    spark = readings.sparkSession
    series_root, forecast_root = f"{root}/series", f"{root}/forecasts"
    daily_state.add_load(readings, series_root, load)
    _keep_forecasts(forecasts, forecast_root, load)

    changed = daily_state.revisions(spark, series_root).where(F.col(LOAD) == load).select("sensor_code", "month").distinct()
    kept = read_loads(spark, forecast_root, FORECAST_SCHEMA).where(F.col(LOAD) <= load)
    new = kept.where(F.col(LOAD) == load).select(*GROUP)
    months = months_of(changed.select("month").union(new.select("month")))
    kept = kept.where(F.col("month").isin(months))
    groups = new.union(matching(kept, changed, ("sensor_code", "month")).select(*GROUP)).distinct()
    actuals = daily_state.daily_means(spark, series_root, months)
    aligned = align_actuals(matching(kept, groups, GROUP).drop("month", LOAD), actuals)
    write_load(monitor_performance(aligned, ["sensor_code", "family"], "month"), f"{root}/scores", load)


def scores(spark: SparkSession, root: str, load: int) -> DataFrame:
    """The scores after a load: ``sensor_code, family, month, n, rmse, mae, previous_rmse, rescored``.

    ``previous_rmse`` is the error before the load, null for a month that had
    none, and ``rescored`` tells whether the load brought something for it.
    """
    kept = read_loads(spark, f"{root}/scores", SCORE_SCHEMA).where(F.col(LOAD) <= load)
    before = F.when(F.col(LOAD) < load, F.col(LOAD))
    return kept.groupBy(*GROUP).agg(
        F.max_by(F.struct("n", "rmse", "mae"), LOAD).alias("_s"), F.max_by("rmse", before).alias("previous_rmse"), (F.max(LOAD) == load).alias("rescored")
    ).select(*GROUP, "_s.*", "previous_rmse", "rescored")
