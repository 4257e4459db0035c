"""Jobs over the raw daily exports and the daily series built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import folds, registry, series
from tidecast.plans.common import KEYS, daily, distinct_clean_lines, lines, readings
from tidecast.sources.io import table


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the configured date and value columns renamed."""
    return series.rename_columns(readings(spark, tables_dir), "obs_date", "obs_value")


def cast_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's value text beside the number it reads as."""
    raw = readings(spark, tables_dir).select("source_file", "line_no", "obs_value")
    return series.cast_measurement(raw, "measurement", source="obs_value")


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's date text beside the date it parses to under ``M/d/yyyy``."""
    raw = readings(spark, tables_dir).select("source_file", "line_no", "obs_date")
    return series.parse_date(raw, "date", source="obs_date")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed line dates with day of year, quarter, month and year."""
    raw = readings(spark, tables_dir).select("source_file", "line_no", "obs_date")
    dated = series.parse_date(raw, "date", source="obs_date").drop("obs_date")
    return series.calendar_features(dated, "date")


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines in series then date order, null dates first."""
    cleaned = lines(spark, tables_dir).select("sensor_code", "date", "measurement", "source_file", "line_no")
    return series.sort_by_time(cleaned, KEYS, "date")


def mean_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily(spark, tables_dir)


def trailing_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.trailing_range(daily(spark, tables_dir), KEYS)


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.time_bounds(daily(spark, tables_dir), KEYS)


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_catalog(daily(spark, tables_dir), KEYS)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.holdout_split(daily(spark, tables_dir), KEYS, 30)


def drop_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.drop_warmup(daily(spark, tables_dir), KEYS, 1)


def series_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_head(daily(spark, tables_dir), KEYS, 5)


def future_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.future_frame(series.observed(daily(spark, tables_dir)), KEYS, 30, "day")


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_series(daily(spark, tables_dir), KEYS)


def monthly_future_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = series.monthly_series(daily(spark, tables_dir), KEYS)
    return series.future_frame(monthly, KEYS, 12, "month", time_col="month")


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_climatology(daily(spark, tables_dir), KEYS)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.gap_report(daily(spark, tables_dir), KEYS)


def regular_grid_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.regular_grid_fill(daily(spark, tables_dir), KEYS)


def duplicate_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.duplicate_dates_report(distinct_clean_lines(spark, tables_dir), KEYS)


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.reading_quality_report(distinct_clean_lines(spark, tables_dir), KEYS, late_days=2)


def input_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    example = series.input_example(distinct_clean_lines(spark, tables_dir), KEYS, 5)
    return example.select("sensor_code", "date", "source_file", "line_no", "remarks")


def backtest_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folds.backtest_folds(daily(spark, tables_dir), KEYS, horizon=30, folds=20, min_train=60)


def backtest_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folds.backtest_last_value(daily(spark, tables_dir), KEYS, horizon=30, folds=20, min_train=60)


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folds.seasonal_naive_forecast(daily(spark, tables_dir), KEYS, horizon=30, period=7)


def linear_trend_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folds.linear_trend_holdout_rmse(daily(spark, tables_dir), KEYS, horizon=30)


def current_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.current_sensors(table(spark, tables_dir, "sensors"))


def region_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.region_daily_mean(daily(spark, tables_dir), table(spark, tables_dir, "sensors"))


def search_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidecast.operators.trials import search_space as space

    return space(table(spark, tables_dir, "sensors").select("sensor_code"), KEYS)


def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config-driven ingest of the raw exports, sorted by date."""
    from tidecast.sources.io import load_series as load

    config = {
        "input_data_file_path": f"{tables_dir.rstrip('/')}/readings.parquet",
        "input_file_type": "parquet",
        "date_column": "obs_date",
        "value_column": "obs_value",
    }
    return load(spark, config)



# Equivalent statements of some of these queries in DuckDB SQL over the same
# tables (one view per table), used by the tests as an independent check.

# Line values: trimmed value text read as a plain decimal ('NaN' is NaN), date
# text read as M/d/yyyy with one- or two-digit month and day, real dates only.
CLEAN_LINE_VALUES_SQL = r"""
SELECT source_file, line_no, sensor_code, obs_date, obs_value, remarks, ingested_at,
       CASE WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v AS DOUBLE)
            WHEN v = 'NaN' THEN 'NaN'::DOUBLE END AS measurement,
       CASE WHEN regexp_matches(obs_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN CAST(try_strptime(obs_date, '%m/%d/%Y') AS DATE) END AS date
FROM (SELECT *, regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS v FROM readings)
"""

# The daily series: distinct lines, dated ones, mean of finite values per sensor and date.
DAILY_SERIES_SQL = f"""
SELECT sensor_code, date AS ds, avg(CASE WHEN isfinite(measurement) THEN measurement END) AS y
FROM (SELECT DISTINCT * FROM ({CLEAN_LINE_VALUES_SQL}))
WHERE date IS NOT NULL
GROUP BY sensor_code, date
"""

CAST_MEASUREMENT_SQL = f"SELECT source_file, line_no, obs_value, measurement FROM ({CLEAN_LINE_VALUES_SQL})"

PARSE_DATE_SQL = f"SELECT source_file, line_no, obs_date, date FROM ({CLEAN_LINE_VALUES_SQL})"

CALENDAR_FEATURES_SQL = f"""
SELECT source_file, line_no, date,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
FROM ({CLEAN_LINE_VALUES_SQL})
"""

MEAN_BY_TIME_SQL = DAILY_SERIES_SQL

TIME_BOUNDS_SQL = f"""
SELECT sensor_code, min(ds) AS ds_min, max(ds) AS ds_max, count(*) AS n_obs
FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL GROUP BY sensor_code
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT sensor_code, ds, y, row_number() OVER (PARTITION BY sensor_code ORDER BY ds DESC) <= 30 AS is_test
FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL
"""

MONTHLY_SERIES_SQL = f"""
SELECT sensor_code, CAST(date_trunc('month', ds) AS DATE) AS month, avg(y) AS y, count(*) AS n_days
FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL GROUP BY ALL
"""

CURRENT_SENSORS_SQL = """
SELECT sensor_code, sensor_id, site_name, region, latitude, longitude, elevation_m, installed_on, retired_on,
       value_cap, updated_at, n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_code ORDER BY updated_at DESC, sensor_id DESC) AS rn,
             count(*) OVER (PARTITION BY sensor_code) AS n_rows
      FROM sensors)
WHERE rn = 1
"""

SERIES_HEAD_SQL = f"""
SELECT sensor_code, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_code ORDER BY ds) AS rn FROM ({DAILY_SERIES_SQL}))
WHERE rn <= 5
"""

DROP_WARMUP_SQL = f"""
SELECT sensor_code, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_code ORDER BY ds) AS rn FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL)
WHERE rn > 1
"""

FUTURE_FRAME_SQL = f"""
WITH obs AS (SELECT sensor_code, ds FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL)
SELECT DISTINCT sensor_code, ds, false AS is_future FROM obs
UNION ALL
SELECT sensor_code, CAST(last + i * INTERVAL 1 DAY AS DATE) AS ds, true AS is_future
FROM (SELECT sensor_code, max(ds) AS last FROM obs GROUP BY sensor_code), range(1, 31) AS steps(i)
"""

TRAILING_RANGE_SQL = f"""
SELECT sensor_code, ds, y FROM (
  SELECT *, max(ds) OVER (PARTITION BY sensor_code) AS last_ds FROM ({DAILY_SERIES_SQL}))
WHERE ds BETWEEN last_ds - 545 AND last_ds - 120
"""

GAP_REPORT_SQL = f"""
SELECT sensor_code, min(ds) AS first_ds, max(ds) AS last_ds, max(ds) - min(ds) + 1 AS expected_days,
       count(*) AS observed_days, max(ds) - min(ds) + 1 - count(*) AS missing_days,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, ds - lag(ds) OVER (PARTITION BY sensor_code ORDER BY ds) - 1 AS gap
      FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL)
GROUP BY sensor_code
"""

RENAME_COLUMNS_SQL = """
SELECT source_file, line_no, sensor_code, obs_date AS date, obs_value AS measurement, remarks, ingested_at
FROM readings
"""

LOAD_SERIES_SQL = f"""
SELECT source_file, line_no, sensor_code, date, measurement, remarks, ingested_at FROM ({CLEAN_LINE_VALUES_SQL})
"""

SORT_BY_TIME_SQL = f"SELECT sensor_code, date, measurement, source_file, line_no FROM ({CLEAN_LINE_VALUES_SQL})"

MONTHLY_FUTURE_FRAME_SQL = f"""
WITH months AS (SELECT DISTINCT sensor_code, CAST(date_trunc('month', ds) AS DATE) AS month
                FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL)
SELECT sensor_code, month, false AS is_future FROM months
UNION ALL
SELECT sensor_code, CAST(last + i * INTERVAL 1 MONTH AS DATE) AS month, true AS is_future
FROM (SELECT sensor_code, max(month) AS last FROM months GROUP BY sensor_code), range(1, 13) AS steps(i)
"""

DISTINCT_CLEAN_LINES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_LINE_VALUES_SQL})"

DUPLICATE_DATES_REPORT_SQL = f"""
SELECT sensor_code, date, count(*) AS n_lines,
       count(DISTINCT CASE WHEN isfinite(measurement) THEN measurement END) AS n_values,
       min(CASE WHEN isfinite(measurement) THEN measurement END) AS min_value,
       max(CASE WHEN isfinite(measurement) THEN measurement END) AS max_value,
       bool_or(starts_with(source_file, 'corrections/')) AS has_correction
FROM ({DISTINCT_CLEAN_LINES_SQL}) WHERE date IS NOT NULL
GROUP BY sensor_code, date HAVING count(*) >= 2
"""

READING_QUALITY_REPORT_SQL = f"""
SELECT sensor_code, count(*) AS lines, count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE measurement IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(measurement)) AS nan_values,
       count(*) FILTER (WHERE date IS NOT NULL
                        AND ingested_at > CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 2 DAY) AS late_lines,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM ({DISTINCT_CLEAN_LINES_SQL}) GROUP BY sensor_code
"""

REGULAR_GRID_FILL_SQL = f"""
WITH obs AS (SELECT sensor_code, ds, y FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL),
grid AS (SELECT sensor_code, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
         FROM obs GROUP BY sensor_code)
SELECT g.sensor_code, g.ds,
       last_value(o.y IGNORE NULLS) OVER (PARTITION BY g.sensor_code ORDER BY g.ds
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
       o.y IS NULL AS is_filled
FROM grid g LEFT JOIN obs o ON g.sensor_code IS NOT DISTINCT FROM o.sensor_code AND g.ds = o.ds
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT sensor_code, CAST(month(ds) AS INTEGER) AS month, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y,
       count(*) AS n_days, count(DISTINCT year(ds)) AS n_years
FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL GROUP BY ALL
"""

SERIES_CATALOG_SQL = f"""
SELECT sensor_code, min(ds) FILTER (WHERE y IS NOT NULL) AS ds_min, max(ds) FILTER (WHERE y IS NOT NULL) AS ds_max,
       count(*) FILTER (WHERE y IS NOT NULL) AS n_obs, count(*) FILTER (WHERE y IS NULL) AS n_null,
       CASE WHEN count(*) FILTER (WHERE y IS NOT NULL) < 60 THEN 'too_short' ELSE 'ok' END AS status
FROM ({DAILY_SERIES_SQL}) GROUP BY sensor_code
"""

REGION_DAILY_MEAN_SQL = f"""
WITH regions AS (SELECT sensor_code, region FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_code ORDER BY updated_at DESC, sensor_id DESC) AS rn FROM sensors)
  WHERE rn = 1)
SELECT r.region, d.ds, avg(d.y) AS y, count(*) AS n_sensors
FROM ({DAILY_SERIES_SQL}) d JOIN regions r ON d.sensor_code = r.sensor_code
WHERE d.y IS NOT NULL GROUP BY r.region, d.ds
"""

OBSERVED_FOLDS_SQL = f"""
WITH obs AS (SELECT sensor_code, ds, y, max(ds) OVER (PARTITION BY sensor_code) AS last_ds
             FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL),
folds AS (SELECT DISTINCT sensor_code, last_ds, f.k AS fold, CAST(last_ds - CAST(30 + 30 * f.k AS INTEGER) AS DATE) AS cutoff
          FROM obs, range(0, 20) AS f(k))
SELECT folds.sensor_code, CAST(fold AS INTEGER) AS fold, cutoff,
       count(*) FILTER (WHERE obs.ds <= cutoff) AS train_rows,
       count(*) FILTER (WHERE obs.ds > cutoff AND obs.ds <= cutoff + 30) AS test_rows,
       arg_max(obs.y, obs.ds) FILTER (WHERE obs.ds <= cutoff) AS last_train_y
FROM folds JOIN obs ON folds.sensor_code IS NOT DISTINCT FROM obs.sensor_code
GROUP BY folds.sensor_code, fold, cutoff
"""

BACKTEST_FOLDS_SQL = f"""
SELECT sensor_code, fold, cutoff, train_rows, test_rows FROM ({OBSERVED_FOLDS_SQL}) WHERE train_rows >= 60
"""

BACKTEST_LAST_VALUE_SQL = f"""
WITH f AS (SELECT * FROM ({OBSERVED_FOLDS_SQL}) WHERE train_rows >= 60 AND test_rows > 0),
obs AS (SELECT sensor_code, ds, y FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL)
SELECT f.sensor_code, f.fold, count(*) AS n, sqrt(avg((obs.y - f.last_train_y) ^ 2)) AS rmse,
       avg(abs(obs.y - f.last_train_y)) AS mae
FROM f JOIN obs ON f.sensor_code IS NOT DISTINCT FROM obs.sensor_code AND obs.ds > f.cutoff AND obs.ds <= f.cutoff + 30
GROUP BY f.sensor_code, f.fold
"""

LINEAR_TREND_HOLDOUT_RMSE_SQL = f"""
WITH s AS (SELECT sensor_code, y, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS t,
                  row_number() OVER (PARTITION BY sensor_code ORDER BY ds DESC) <= 30 AS is_test
           FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL),
fit AS (SELECT sensor_code, regr_intercept(y, t) FILTER (WHERE NOT is_test) AS a,
               regr_slope(y, t) FILTER (WHERE NOT is_test) AS b,
               count(*) FILTER (WHERE NOT is_test) AS train_rows, count(*) FILTER (WHERE is_test) AS test_rows
        FROM s GROUP BY sensor_code)
SELECT fit.sensor_code, train_rows, test_rows,
       CASE WHEN train_rows >= 2 THEN sqrt(avg((s.y - a - b * s.t) ^ 2) FILTER (WHERE s.is_test)) END AS rmse
FROM fit JOIN s ON fit.sensor_code IS NOT DISTINCT FROM s.sensor_code
GROUP BY fit.sensor_code, train_rows, test_rows, a, b
"""

# The seasonality search grid, choices in search order; trial_id is the
# mixed-radix number of the choice positions, the last parameter fastest.
SEARCH_SPACE_SQL = """
WITH m(i, v) AS (VALUES (0, 'multiplicative'), (1, 'additive')),
g(i, v) AS (VALUES (0, 'linear'), (1, 'logistic'), (2, 'flat')),
ys(i, v) AS (VALUES (0, 'false'), (1, 'true'), (2, '6'), (3, '8'), (4, '10'), (5, '12')),
ws(i, v) AS (VALUES (0, 'false'), (1, 'true'), (2, '1'), (3, '3'), (4, '7')),
dy(i, v) AS (VALUES (0, 'false'), (1, 'true'))
SELECT s.sensor_code, CAST((((m.i * 3 + g.i) * 6 + ys.i) * 5 + ws.i) * 2 + dy.i AS INTEGER) AS trial_id,
       m.v AS seasonality_mode, g.v AS growth, ys.v AS yearly_seasonality, ws.v AS weekly_seasonality,
       dy.v AS daily_seasonality
FROM (SELECT DISTINCT sensor_code FROM sensors) s, m, g, ys, ws, dy
"""

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH obs AS (SELECT sensor_code, ds, y FROM ({DAILY_SERIES_SQL}) WHERE y IS NOT NULL),
grid AS (SELECT sensor_code, CAST(max(ds) + CAST(i AS INTEGER) AS DATE) AS ds,
                CAST(max(ds) + CAST(i - 7 * ceil(i / 7) AS INTEGER) AS DATE) AS src
         FROM obs, range(1, 31) AS r(i) GROUP BY sensor_code, i)
SELECT g.sensor_code, g.ds,
       (SELECT arg_max(o.y, o.ds) FROM obs o
        WHERE o.sensor_code IS NOT DISTINCT FROM g.sensor_code AND o.ds <= g.src) AS yhat
FROM grid g
"""

INPUT_EXAMPLE_SQL = f"""
SELECT sensor_code, CAST(date AS TIMESTAMP) AS date, source_file, line_no, remarks FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_code
                               ORDER BY date DESC, ingested_at DESC, source_file DESC, line_no DESC) AS rn
  FROM (SELECT DISTINCT * FROM ({CLEAN_LINE_VALUES_SQL})) WHERE sensor_code IS NOT NULL AND date IS NOT NULL)
WHERE rn <= 5
"""
