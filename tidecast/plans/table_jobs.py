"""Jobs that write tables: cleaned and featured series, merges, feature and label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from tidecast.functions.cleaning import is_finite
from tidecast.operators import series
from tidecast.plans.common import daily, forecasts, readings
from tidecast.plans.series_jobs import DAILY_SERIES_SQL, LOAD_SERIES_SQL
from tidecast.sources import merge_log
from tidecast.sources.io import fresh_dir, load_series, sink_table

# Declared schema of a raw export: every delivered field is text.
READINGS_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("sensor_code", StringType()),
        StructField("obs_date", StringType()),
        StructField("obs_value", StringType()),
        StructField("remarks", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CLEAN_SERIES_KEY = ["sensor_code", "date"]
CLEAN_SERIES_ORDER = ["ingested_at", "source_file", "line_no"]
CLEAN_SERIES_COLUMNS = ["sensor_code", "date", "measurement", "ingested_at", "source_file", "line_no"]

FEATURE_KEY = ["sensor_code", "ds"]


def _config(tables_dir: str) -> dict[str, str]:
    return {
        "input_data_file_path": f"{tables_dir.rstrip('/')}/readings.parquet",
        "input_file_type": "parquet",
        "date_column": "obs_date",
        "value_column": "obs_value",
    }


def ingest_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw exports by config, write the cleaned table in date order, read it back.

    The configured columns are checked before anything is written. The
    global sort is a range-partitioned shuffle, so each written file holds a
    contiguous run of dates.
    """
    cleaned = load_series(spark, _config(tables_dir), schema=READINGS_SCHEMA, sort=True)
    path = fresh_dir(spark, "clean_series")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def prepare_featured_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned exports plus calendar features, written as the training table."""
    cleaned = load_series(spark, _config(tables_dir), schema=READINGS_SCHEMA, sort=False)
    featured = series.calendar_features(cleaned, "date")
    path = fresh_dir(spark, "featured_series")
    featured.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_clean_lines(lines: DataFrame, root: str, label: str | int) -> None:
    """Merge cleaned lines (dated ones) into the clean daily table at ``root``."""
    dated = lines.where(F.col("date").isNotNull()).select(*CLEAN_SERIES_COLUMNS)
    merge_log.merge_batch(dated, root, label, CLEAN_SERIES_KEY, CLEAN_SERIES_ORDER, CLEAN_SERIES_COLUMNS)


def clean_series_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily table: one row per sensor and date, latest loaded line."""
    return merge_log.current(spark, root, CLEAN_SERIES_KEY, CLEAN_SERIES_ORDER, CLEAN_SERIES_COLUMNS)


def upsert_clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw exports into the clean daily table and return the table."""
    root = fresh_dir(spark, "clean_daily")
    merge_clean_lines(series.clean_lines(readings(spark, tables_dir)), root, "readings")
    return clean_series_table(spark, root)


def sink_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored forecasts (copies once) to ``default.forecasts``; read it back."""
    fc = forecasts(spark, tables_dir, require_yhat=False)
    name = sink_table(fc, "forecasts", "default", path=fresh_dir(spark, "forecasts"))
    return spark.table(name)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured daily table keyed by sensor and date; bad keys go to a reject table."""
    featured = series.calendar_features(daily(spark, tables_dir), "ds")
    table_name, _ = write_keyed_table(
        featured,
        FEATURE_KEY,
        "daily_features",
        "Daily minimum temperature per sensor with calendar features",
        path=fresh_dir(spark, "daily_features"),
    )
    return spark.table(table_name)


def write_keyed_table(
    df: DataFrame, key: list[str], table_name: str, description: str, path: str, database: str = "default"
) -> tuple[str, str]:
    """Save ``df`` as a table with primary key ``key``; return (table, reject table).

    Rows with a null key column or a key held by more than one row go to
    ``<table>_rejects``; the rest form the table. The key count is a window
    over the key, one shuffle on the key columns.
    """
    from pyspark.sql import Window

    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    checked = counted.withColumn(
        "reject_reason", F.when(null_key, "null_key").when(F.col("_n") > 1, "repeated_key")
    ).drop("_n")
    checked.write.parquet(f"{path}/checked")
    marked = df.sparkSession.read.schema(checked.schema).parquet(f"{path}/checked")
    good = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = marked.where(F.col("reject_reason").isNotNull())
    name = sink_table(good, table_name, database, path=f"{path}/table")
    rejects = sink_table(bad, f"{table_name}_rejects", database, path=f"{path}/rejects")
    spark = df.sparkSession
    text = description.replace("'", "''")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{text}', 'primary_key' = '{','.join(key)}')"
    )
    return name, rejects


def labels_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and the value to learn (the daily value), saved at a path and name."""
    labels = daily(spark, tables_dir).where(F.col("sensor_code").isNotNull() & is_finite(F.col("y")))
    out = labels.select("sensor_code", "ds", F.col("y").alias("label"))
    name = sink_table(out, "daily_labels", "default", path=fresh_dir(spark, "daily_labels"))
    return spark.table(name)



# Equivalent statements in DuckDB SQL over the same tables, used by the tests.

FEATURE_TABLE_SQL = f"""
SELECT sensor_code, ds, y, CAST(dayofyear(ds) AS INTEGER) AS day_of_year, CAST(quarter(ds) AS INTEGER) AS quarter,
       CAST(month(ds) AS INTEGER) AS month, CAST(year(ds) AS INTEGER) AS year
FROM ({DAILY_SERIES_SQL}) WHERE sensor_code IS NOT NULL
"""

LABELS_TABLE_SQL = f"""
SELECT sensor_code, ds, y AS label FROM ({DAILY_SERIES_SQL}) WHERE sensor_code IS NOT NULL AND isfinite(y)
"""

INGEST_DAILY_SERIES_SQL = LOAD_SERIES_SQL

PREPARE_FEATURED_SERIES_SQL = f"""
SELECT *, CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
FROM ({LOAD_SERIES_SQL})
"""
