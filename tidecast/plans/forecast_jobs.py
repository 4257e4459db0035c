"""Jobs that score the forecasts stored by past runs against observed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite
from tidecast.operators import evaluate, runs
from tidecast.plans.common import KEYS, aligned, daily, distinct_clean_lines, forecasts
from tidecast.plans.run_jobs import VALIDATION_RMSE_SQL
from tidecast.plans.series_jobs import CLEAN_LINE_VALUES_SQL, DAILY_SERIES_SQL
from tidecast.sources.io import fresh_dir, sink_table, table


def align_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aligned(spark, tables_dir).select(
        "run_id", "sensor_code", "family", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.rmse(aligned(spark, tables_dir), ["run_id", "sensor_code"])


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.forecast_metrics(aligned(spark, tables_dir), ["run_id", "sensor_code"])


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_series = evaluate.forecast_metrics(aligned(spark, tables_dir), ["run_id", "sensor_code"])
    return evaluate.metric_summary(per_series, ["run_id"])


def monitor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monitoring table ``default.forecast_monitoring``, replacing its last state, and read it."""
    errors = evaluate.monitor_performance(aligned(spark, tables_dir), ["sensor_code", "family"], "month")
    return spark.table(sink_table(errors, "forecast_monitoring", path=fresh_dir(spark, "forecast_monitoring")))


def keep_live_errors(errors: DataFrame, path: str) -> DataFrame:
    """Put runs into the monitoring table at ``path``, in place of what it has of them, and read the table."""
    errors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    return errors.sparkSession.read.schema(errors.schema).parquet(path).select(errors.columns)


def live_vs_validation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run forecasts as well in use as its validation promised, from a kept monitoring table."""
    scored = aligned(spark, tables_dir).where(is_finite(F.col("yhat")))
    errors = evaluate.live_error(scored, runs.validation_rmse(table(spark, tables_dir, "run_events")))
    return keep_live_errors(errors, fresh_dir(spark, "live_errors"))


def forecast_skill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill of stored forecasts against repeating the last value known when they were made."""
    scored = aligned(spark, tables_dir).where(is_finite(F.col("yhat")))
    known = evaluate.last_known_values(distinct_clean_lines(spark, tables_dir), table(spark, tables_dir, "forecast_log"), KEYS)
    return evaluate.forecast_skill(scored, known, ["sensor_code", "family"], KEYS)


def forecast_horizon_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.forecast_horizon_accuracy(aligned(spark, tables_dir), ["family"])


def interval_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.interval_coverage_report(aligned(spark, tables_dir), ["family", "sensor_code"])


def approx_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.approx_error_percentiles(aligned(spark, tables_dir), ["family"], "month")


def compare_to_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.compare_to_baseline(forecasts(spark, tables_dir), daily(spark, tables_dir), keys=KEYS)


def current_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = evaluate.current_forecast(forecasts(spark, tables_dir))
    return cur.select("sensor_code", "family", "ds", "run_id", "made_at", "yhat", "yhat_lower", "yhat_upper")


def forecast_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.forecast_tail(forecasts(spark, tables_dir, require_yhat=False), ["run_id", "sensor_code"], 7)


def history_forecast_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = evaluate.latest_run_forecast(forecasts(spark, tables_dir, require_yhat=False), "seasonal_trend", KEYS)
    return evaluate.history_forecast_overlay(daily(spark, tables_dir), latest, KEYS)


# Equivalent statements in DuckDB SQL over the same tables, used by the tests.

DISTINCT_FORECASTS_SQL = "SELECT DISTINCT * FROM forecast_log WHERE yhat IS NOT NULL"

RMSE_SQL = f"""
SELECT f.run_id, f.sensor_code, count(*) AS n, sqrt(avg((d.y - f.yhat) * (d.y - f.yhat))) AS rmse
FROM ({DISTINCT_FORECASTS_SQL}) f JOIN ({DAILY_SERIES_SQL}) d ON f.sensor_code = d.sensor_code AND f.ds = d.ds
WHERE isfinite(d.y)
GROUP BY f.run_id, f.sensor_code
"""

CURRENT_FORECAST_SQL = f"""
SELECT sensor_code, family, ds, run_id, made_at, yhat, yhat_lower, yhat_upper
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_code, family, ds ORDER BY made_at DESC, run_id DESC) AS rn
      FROM ({DISTINCT_FORECASTS_SQL}))
WHERE rn = 1
"""

ALIGNED_SQL = f"""
SELECT f.run_id, f.sensor_code, f.family, f.ds, d.y, f.yhat, f.yhat_lower, f.yhat_upper, f.made_at
FROM ({DISTINCT_FORECASTS_SQL}) f JOIN ({DAILY_SERIES_SQL}) d ON f.sensor_code = d.sensor_code AND f.ds = d.ds
WHERE isfinite(d.y)
"""

ALIGN_ACTUALS_SQL = f"SELECT run_id, sensor_code, family, ds, y, yhat, yhat_lower, yhat_upper FROM ({ALIGNED_SQL})"

FORECAST_TAIL_SQL = """
SELECT run_id, sensor_code, ds, yhat FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, sensor_code ORDER BY ds DESC) AS rn
  FROM (SELECT DISTINCT * FROM forecast_log))
WHERE rn <= 7
"""

INTERVAL_COVERAGE_REPORT_SQL = f"""
SELECT family, sensor_code, count(*) AS n,
       avg(CASE WHEN y BETWEEN yhat_lower AND yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(yhat_upper - yhat_lower) AS mean_width
FROM ({ALIGNED_SQL}) WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
GROUP BY family, sensor_code
"""

FORECAST_HORIZON_ACCURACY_SQL = f"""
SELECT family, CAST(ds - CAST(made_at AS DATE) AS INTEGER) AS lead, count(*) AS n,
       sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae, avg(yhat - y) AS bias
FROM ({ALIGNED_SQL}) GROUP BY ALL
"""

LIVE_VS_VALIDATION_ERROR_SQL = f"""
SELECT run_id, family, n, live_rmse, val_rmse, CASE WHEN val_rmse <> 0 THEN live_rmse / val_rmse END AS ratio
FROM (SELECT run_id, family, count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) AS live_rmse
      FROM ({ALIGNED_SQL}) WHERE isfinite(yhat) GROUP BY ALL)
LEFT JOIN ({VALIDATION_RMSE_SQL}) USING (run_id)
"""

FORECAST_SKILL_REPORT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_file, line_no, sensor_code, date, measurement, ingested_at FROM ({CLEAN_LINE_VALUES_SQL})
  WHERE date IS NOT NULL AND isfinite(measurement)),
days AS (
  SELECT a.sensor_code, a.made_at, l.date, avg(l.measurement) AS y
  FROM (SELECT DISTINCT sensor_code, made_at FROM forecast_log) a
  JOIN lines l ON l.sensor_code = a.sensor_code AND l.ingested_at <= a.made_at AND l.date < CAST(a.made_at AS DATE)
  GROUP BY ALL),
last_known AS (SELECT sensor_code, made_at, arg_max(y, date) AS naive FROM days GROUP BY ALL),
scored AS (
  SELECT sensor_code, family, count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
         sqrt(avg((y - naive) * (y - naive))) AS naive_rmse
  FROM ({ALIGNED_SQL}) JOIN last_known USING (sensor_code, made_at) WHERE isfinite(yhat) GROUP BY ALL)
SELECT *, CASE WHEN naive_rmse <> 0 THEN 1 - rmse / naive_rmse END AS skill FROM scored
"""

FORECAST_METRICS_SQL = f"""
SELECT run_id, sensor_code, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse,
       sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape,
       median(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mdape,
       avg(CASE WHEN abs(y) + abs(yhat) = 0 THEN 0.0 ELSE 2 * abs(y - yhat) / (abs(y) + abs(yhat)) END) AS smape,
       avg(CASE WHEN yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
                THEN CASE WHEN y BETWEEN yhat_lower AND yhat_upper THEN 1.0 ELSE 0.0 END END) AS coverage
FROM ({ALIGNED_SQL}) GROUP BY run_id, sensor_code
"""

MONITOR_PERFORMANCE_SQL = f"""
SELECT sensor_code, family, CAST(date_trunc('month', ds) AS DATE) AS month, count(*) AS n,
       sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
       avg(CASE WHEN yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
                THEN CASE WHEN y BETWEEN yhat_lower AND yhat_upper THEN 1.0 ELSE 0.0 END END) AS coverage
FROM ({ALIGNED_SQL}) GROUP BY ALL
"""

SINK_FORECAST_TABLE_SQL = "SELECT DISTINCT * FROM forecast_log"

METRIC_SUMMARY_SQL = f"""
SELECT run_id, 'val_' || metric AS metric, avg(value) AS mean_metrics
FROM ({FORECAST_METRICS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (mse, rmse, mae, mape, mdape, smape, coverage))
GROUP BY run_id, metric
"""

HISTORY_FORECAST_OVERLAY_SQL = f"""
WITH fam AS (SELECT DISTINCT * FROM forecast_log WHERE family = 'seasonal_trend'),
latest AS (SELECT sensor_code, run_id FROM (
             SELECT sensor_code, run_id, row_number() OVER (PARTITION BY sensor_code ORDER BY made_at DESC, run_id DESC) AS rn
             FROM fam) WHERE rn = 1),
fc AS (SELECT fam.* FROM fam JOIN latest USING (sensor_code, run_id))
SELECT sensor_code, ds, h.y, fc.yhat, fc.yhat_lower, fc.yhat_upper
FROM ({DAILY_SERIES_SQL}) h FULL JOIN fc USING (sensor_code, ds)
"""

COMPARE_TO_BASELINE_SQL = f"""
WITH fc AS (SELECT *, CAST(made_at AS DATE) AS made_on FROM ({DISTINCT_FORECASTS_SQL})),
pairs AS (
  SELECT b.sensor_code, d.y, b.yhat AS yhat_b, c.yhat AS yhat_c
  FROM fc b JOIN fc c ON b.sensor_code = c.sensor_code AND b.ds = c.ds AND b.made_on = c.made_on
  JOIN ({DAILY_SERIES_SQL}) d ON d.sensor_code = b.sensor_code AND d.ds = b.ds
  WHERE b.family = 'arima' AND c.family = 'seasonal_trend' AND isfinite(d.y)),
scored AS (SELECT sensor_code, count(*) AS n, sqrt(avg((y - yhat_b) * (y - yhat_b))) AS baseline_rmse,
                  sqrt(avg((y - yhat_c) * (y - yhat_c))) AS candidate_rmse
           FROM pairs GROUP BY sensor_code)
SELECT sensor_code, n, baseline_rmse, candidate_rmse, baseline_rmse - candidate_rmse AS improvement,
       CASE WHEN candidate_rmse < baseline_rmse THEN 'seasonal_trend' ELSE 'arima' END AS winner
FROM scored
"""
