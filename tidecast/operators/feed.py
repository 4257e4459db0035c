"""Hourly telemetry: de-duplicated messages, hourly series and delivery health.

The feed is delivered at least once: copies of a message share its
``message_id`` but may differ, mostly by a value that one of them lacks. Hours and days are taken in
UTC from epoch microseconds, so results do not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite

COPY_ORDER = ("arrived_at", "event_ts", "sensor_id", "seq")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per message: the fields of its first copy, and the first value that a copy carries.

    Copies are ordered by arrival, then by their other fields, so the result
    doesn't depend on the order of rows. Both minima aggregate partially.
    """
    first = F.min(F.struct(*COPY_ORDER)).alias("_first")
    valued = F.min(F.when(F.col("value").isNotNull(), F.struct(*COPY_ORDER, "value"))).alias("_valued")
    return feed.groupBy("message_id").agg(first, valued).select(
        "message_id", "_first.sensor_id", "_first.seq", "_first.event_ts", "_valued.value", "_first.arrived_at"
    )


def hourly_series(messages: DataFrame) -> DataFrame:
    """Message count and mean finite value per sensor and UTC hour."""
    v = F.col("value")
    return messages.groupBy("sensor_id", utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(is_finite(v), v)).alias("y")
    )


def late_arrivals_report(messages: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per sensor and UTC day: messages, late messages and the largest delay."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_ts")
    return messages.groupBy("sensor_id", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay_us > late_after_s * 1_000_000, 1)).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def feed_sequence_gaps(feed: DataFrame) -> DataFrame:
    """Lost messages from gaps in each sensor's counter, and re-delivered copies."""
    return (
        feed.groupBy("sensor_id")
        .agg(
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
            F.countDistinct("seq").alias("distinct_seq"),
            (F.count(F.lit(1)) - F.countDistinct("message_id")).alias("copies"),
        )
        .withColumn("missing", F.col("max_seq") - F.col("min_seq") + 1 - F.col("distinct_seq"))
        .select("sensor_id", "min_seq", "max_seq", "distinct_seq", "missing", "copies")
    )
