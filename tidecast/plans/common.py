"""Inputs shared by many jobs, derived from the raw tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.evaluate import align_actuals, distinct_forecasts
from tidecast.operators.feed import first_arrivals
from tidecast.operators.series import clean_lines, daily_series, distinct_lines
from tidecast.sources.io import table

KEYS = ["sensor_code"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "readings")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned export lines, every line kept (copies included)."""
    return clean_lines(readings(spark, tables_dir))


def distinct_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned export lines with delivered copies kept once."""
    return clean_lines(distinct_lines(readings(spark, tables_dir)))


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series ``sensor_code, ds, y`` of the raw exports."""
    return daily_series(readings(spark, tables_dir), KEYS)


def forecasts(spark: SparkSession, tables_dir: str, require_yhat: bool = True) -> DataFrame:
    return distinct_forecasts(table(spark, tables_dir, "forecast_log"), require_yhat)


def aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts beside the finite observed value of their date."""
    return align_actuals(forecasts(spark, tables_dir), daily(spark, tables_dir), KEYS)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry messages, each once with its first arrival."""
    return first_arrivals(table(spark, tables_dir, "sensor_feed"))
