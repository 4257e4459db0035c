"""Jobs over the hourly telemetry feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import feed, series
from tidecast.plans.common import messages
from tidecast.sources.io import table


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.hourly_series(messages(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_arrivals_report(messages(spark, tables_dir), 3600)


def feed_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_sequence_gaps(table(spark, tables_dir, "sensor_feed"))


def hourly_future_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = table(spark, tables_dir, "sensor_feed").select("sensor_id", feed.utc_hour(F.col("event_ts")).alias("hour"))
    return series.future_frame(hours, ["sensor_id"], 24, "hour", time_col="hour")


# Equivalent statements in DuckDB SQL over the same tables, used by the tests.

# Each message of a feed once: the fields of its first copy and the first value that isn't null.
FIRST_COPIES_SQL = """
SELECT message_id, arg_min(sensor_id, copy) AS sensor_id, arg_min(seq, copy) AS seq, arg_min(event_ts, copy) AS event_ts,
       arg_min(value, copy) AS value, min(arrived_at) AS arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, event_ts, sensor_id, seq, value) AS copy
      FROM {feed})
GROUP BY message_id
"""
FIRST_ARRIVALS_SQL = FIRST_COPIES_SQL.format(feed="sensor_feed")

HOURLY_SERIES_SQL = f"""
SELECT sensor_id, date_trunc('hour', event_ts) AS hour, count(*) AS n,
       avg(CASE WHEN isfinite(value) THEN value END) AS y
FROM ({FIRST_ARRIVALS_SQL}) GROUP BY ALL
"""

FEED_SEQUENCE_GAPS_SQL = """
SELECT sensor_id, min(seq) AS min_seq, max(seq) AS max_seq, count(DISTINCT seq) AS distinct_seq,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing, count(*) - count(DISTINCT message_id) AS copies
FROM sensor_feed GROUP BY sensor_id
"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT sensor_id, CAST(event_ts AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM ({FIRST_ARRIVALS_SQL}) GROUP BY ALL
"""

HOURLY_FUTURE_FRAME_SQL = """
WITH hours AS (SELECT DISTINCT sensor_id, date_trunc('hour', event_ts) AS hour FROM sensor_feed)
SELECT sensor_id, hour, false AS is_future FROM hours
UNION ALL
SELECT sensor_id, last + i * INTERVAL 1 HOUR AS hour, true AS is_future
FROM (SELECT sensor_id, max(hour) AS last FROM hours GROUP BY sensor_id), range(1, 25) AS steps(i)
"""
