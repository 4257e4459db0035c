"""Streaming jobs over the raw exports and the telemetry feed.

Each job reads its table as a file stream with the table's declared schema,
runs to the end of the available input and returns the table it keeps. The
target and checkpoint folders are new folders under the shared work folder,
so each call is one fresh pipeline; a long-running deployment passes fixed
folders to :mod:`tidecast.streaming.pipelines` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.plans.common import forecasts
from tidecast.plans.feed_jobs import FIRST_ARRIVALS_SQL, FIRST_COPIES_SQL
from tidecast.plans.forecast_jobs import DISTINCT_FORECASTS_SQL
from tidecast.plans.series_jobs import CLEAN_LINE_VALUES_SQL, DAILY_SERIES_SQL
from tidecast.plans.table_jobs import READINGS_SCHEMA
from tidecast.sources.io import fresh_dir, table
from tidecast.streaming import pipelines


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = {"readings": READINGS_SCHEMA, "sensor_feed": pipelines.MESSAGE_SCHEMA}[name]
    base = tables_dir.rstrip("/")
    return pipelines.stream_of(spark, f"{base}/{{{name}.parquet}}", schema, base=base)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream_clean_lines")
    return pipelines.ingest_lines(_stream(spark, tables_dir, "readings"), target, checkpoint)


def stream_upsert_clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream_clean_daily")
    return pipelines.upsert_lines(_stream(spark, tables_dir, "readings"), target, checkpoint)


def stream_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream_accuracy")
    stored = forecasts(spark, tables_dir).select("sensor_code", "family", "ds", "yhat")
    return pipelines.forecast_accuracy(_stream(spark, tables_dir, "readings"), stored, target, checkpoint)


def stream_feed_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream_messages")
    return pipelines.dedupe_messages(_stream(spark, tables_dir, "sensor_feed"), target, checkpoint)


def stream_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream_hourly")
    return pipelines.hourly_series(_stream(spark, tables_dir, "sensor_feed"), target, checkpoint)


def stream_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for readings outside the 95% interval of the forecast in force when they arrived."""
    target, checkpoint = _folders(spark, "stream_alerts")
    in_force = pipelines.forecasts_in_force(table(spark, tables_dir, "forecast_log"))
    in_force.write.parquet(f"{target}-forecasts")  # sorted once, not in each batch
    known = spark.read.schema(in_force.schema).parquet(f"{target}-forecasts")
    return pipelines.reading_alerts(_stream(spark, tables_dir, "readings"), known, target, checkpoint)


# Equivalent statements in DuckDB SQL over the same tables, used by the tests:
# the tables each stream should hold once all input has been read.

STREAM_INGEST_READINGS_SQL = f"""
SELECT DISTINCT source_file, line_no, sensor_code, date, measurement, remarks, ingested_at
FROM ({CLEAN_LINE_VALUES_SQL})
"""

STREAM_UPSERT_CLEAN_SERIES_SQL = f"""
SELECT sensor_code, date, measurement, ingested_at, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_code, date
                                   ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
      FROM ({CLEAN_LINE_VALUES_SQL}) WHERE date IS NOT NULL)
WHERE rn = 1
"""

STREAM_FEED_DEDUPE_SQL = FIRST_ARRIVALS_SQL

IN_TIME_SQL = "(SELECT * FROM sensor_feed WHERE arrived_at <= date_trunc('hour', event_ts) + INTERVAL 49 HOUR)"

STREAM_HOURLY_SERIES_SQL = f"""
SELECT sensor_id, date_trunc('hour', event_ts) AS hour, count(*) AS n,
       avg(CASE WHEN isfinite(value) THEN value END) AS y
FROM ({FIRST_COPIES_SQL.format(feed=IN_TIME_SQL)})
GROUP BY ALL
"""

STREAM_FORECAST_ACCURACY_SQL = f"""
SELECT f.sensor_code, f.family, count(*) AS n, sqrt(avg((d.y - f.yhat) * (d.y - f.yhat))) AS rmse,
       avg(abs(d.y - f.yhat)) AS mae, max(f.ds) AS last_ds
FROM ({DISTINCT_FORECASTS_SQL}) f JOIN ({DAILY_SERIES_SQL}) d ON f.sensor_code = d.sensor_code AND f.ds = d.ds
WHERE isfinite(d.y)
GROUP BY f.sensor_code, f.family
"""

STREAM_READING_ALERTS_SQL = f"""
SELECT source_file, line_no, family, sensor_code, ds, y, ingested_at, run_id, yhat, yhat_lower, yhat_upper
FROM (SELECT l.source_file, l.line_no, l.measurement AS y, l.ingested_at, f.*,
             row_number() OVER (PARTITION BY l.source_file, l.line_no, f.family ORDER BY f.made_at DESC, f.run_id DESC) AS age
      FROM (SELECT DISTINCT source_file, line_no, sensor_code, date, measurement, ingested_at FROM ({CLEAN_LINE_VALUES_SQL})) l
      JOIN forecast_log f ON l.sensor_code = f.sensor_code AND l.date = f.ds AND f.made_at <= l.ingested_at
      WHERE isfinite(l.measurement) AND isfinite(f.yhat) AND isfinite(f.yhat_lower) AND isfinite(f.yhat_upper))
WHERE age = 1 AND (y < yhat_lower OR y > yhat_upper)
"""
