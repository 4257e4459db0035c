"""Forecasts of telemetry hours and of sensors with a short history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators import evaluate, feed, profiles, series
from tidecast.operators.series import MIN_OBS, join_on_keys
from tidecast.plans.common import KEYS, daily, messages
from tidecast.plans.model_jobs import HORIZON
from tidecast.sources.io import fresh_dir, scan_run_partition, sink_table, write_run_partition

DAY = 24
A_YEAR = 365


def hourly_forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the next 24 hours of every telemetry sensor, and its last 24 observed hours from those before.

    The models of both are saved, under the runs ``test`` and ``final``. Sensors
    with fewer than 48 hours have no forecast.
    """
    root, key = fresh_dir(spark, "hourly_forecasts"), "sensor_id"
    feed.hourly_series(messages(spark, tables_dir)).where("y is not null").select(key, "hour", "y").write.parquet(f"{root}/hours")
    hours = spark.read.parquet(f"{root}/hours")
    newest, whole = Window.partitionBy(key).orderBy(F.col("hour").desc()), Window.partitionBy(key)
    rows = hours.select("*", (F.row_number().over(newest) <= DAY).alias("is_test"), F.count("*").over(whole).alias("n"))
    rows = rows.withColumn("status", F.when(F.col("n") < 2 * DAY, "too_short").otherwise("ok"))
    ok = rows.where("status = 'ok'")
    write_run_partition(profiles.fit_hours(ok.where("not is_test").select(key, "hour", "y"), key), f"{root}/models", "test")
    write_run_partition(profiles.fit_hours(ok.select(key, "hour", "y"), key), f"{root}/models", "final")

    last = rows.groupBy(key, "status").agg(F.max("hour").alias("last"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(DAY)))
    ahead = last.select("*", steps.alias("step")).select(
        key, F.timestamp_add("HOUR", F.col("step"), F.col("last")).alias("hour"), F.lit(True).alias("is_future"), "status", F.lit(None).cast("double").alias("y")
    )
    past = rows.where("is_test").select(key, "hour", F.lit(False).alias("is_future"), "status", "y")
    parts = [profiles.predict_hours(scan_run_partition(spark, f"{root}/models", run), rows, key) for run, rows in (("test", past), ("final", ahead))]
    return spark.table(sink_table(parts[0].union(parts[1]), "hourly_forecast", path=f"{root}/forecasts"))


def short_history_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast sensors with fewer than 60 days by the season of those with a year or more.

    As a test, the 60th to 89th day of each long series is predicted from its
    first 59 and the other long series; the error is kept under the run.
    """
    root = fresh_dir(spark, "short_histories")
    series.observed(daily(spark, tables_dir)).write.parquet(f"{root}/daily")
    by_date = Window.partitionBy(*KEYS)
    rows = spark.read.parquet(f"{root}/daily").select("*", F.count("*").over(by_date).alias("n"), F.row_number().over(by_date.orderBy("ds")).alias("day"))
    long, short = rows.where(F.col("n") >= A_YEAR), rows.where(F.col("n") < MIN_OBS)
    columns = [*KEYS, "ds", "y"]
    known = short.union(long.where(F.col("day") < MIN_OBS)).select(columns)
    ends = short.groupBy(*KEYS).agg(F.max("ds").alias("last"))
    future = ends.select(*KEYS, F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", HORIZON))).alias("ds"), F.lit(None).cast("double").alias("y"))
    test = long.where(F.col("day").between(MIN_OBS, MIN_OBS + HORIZON - 1)).select(columns)
    out = profiles.forecast_by_borrowed_season(known, future.union(test), long.select(columns), KEYS)
    out = out.select(*KEYS, "ds", "n_known", "y", "yhat", "yhat_lower", "yhat_upper")
    forecast = spark.table(sink_table(out, "short_history_forecast", path=f"{root}/forecasts"))
    scored = forecast.where("y is not null and yhat is not null")
    write_run_partition(evaluate.rmse(scored, []), f"{root}/scores", uuid.uuid4().hex)
    return forecast
