"""Jobs that keep their tables up to date load by load, and forecast runs that can be stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import daily_state, resumable, series
from tidecast.operators import forecasting as fc
from tidecast.operators.series import MIN_OBS, join_on_keys
from tidecast.plans.common import KEYS, readings
from tidecast.plans.model_jobs import HORIZON, _saved
from tidecast.plans.series_jobs import CLEAN_LINE_VALUES_SQL
from tidecast.sources.io import fresh_dir, scan_run_partition, sink_table


def series_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily means of all load days so far, and show what each of these days added or revised."""
    root = fresh_dir(spark, "daily_state")
    daily_state.add_load(readings(spark, tables_dir), root, load=1)
    return daily_state.revisions(spark, root).select("sensor_code", "ds", "load_date", "n_lines", "y_before", "y_after")


def forecast_run(lines: DataFrame, root: str, run_id: str, table_name: str, most: float = 1.0) -> bool:
    """Fit every series, then publish 30 days of forecasts as the catalog table ``table_name``; return whether it did.

    A run that was stopped goes on with the series it hasn't fitted when it is
    called again with the same lines, folder and ``run_id``. Until all are
    fitted and forecast, readers of the table see that of the run before.
    ``most`` is the share of the waiting series' parts to fit in this call.
    """
    spark, models = lines.sparkSession, f"{root}/models"
    every_day = _saved(series.observed(series.daily_series(lines, KEYS)), f"{fresh_dir(spark, 'run_series')}/daily")
    long_enough = every_day.groupBy(*KEYS).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_OBS).select(*KEYS)
    s = join_on_keys(every_day, long_enough, KEYS)
    if not resumable.fit_unfinished(s, KEYS, lambda part: fc.fit_seasonal_trend(part, KEYS), models, run_id, fresh_dir(spark, "series_parts"), most=most):
        return False
    forecast = fc.forecast_ahead(scan_run_partition(spark, models, run_id), KEYS, HORIZON)
    sink_table(forecast.withColumn("run_id", F.lit(run_id)), table_name, path=f"{root}/forecasts")
    return True


# An equivalent statement in DuckDB SQL over the same tables, used by the tests.

SERIES_REVISIONS_SQL = f"""
SELECT sensor_code, ds, load_date, n_lines,
       sum(total) OVER before / sum(n_lines) OVER before AS y_before, sum(total) OVER so_far / sum(n_lines) OVER so_far AS y_after
FROM (SELECT sensor_code, date AS ds, load_date, count(*) AS n_lines, sum(measurement) AS total
      FROM (SELECT DISTINCT source_file, line_no, sensor_code, date, measurement, CAST(ingested_at AS DATE) AS load_date
            FROM ({CLEAN_LINE_VALUES_SQL}) WHERE date IS NOT NULL AND isfinite(measurement))
      GROUP BY ALL)
WINDOW before AS (PARTITION BY sensor_code, ds ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       so_far AS (PARTITION BY sensor_code, ds ORDER BY load_date)
"""
