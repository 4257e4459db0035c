"""Sensor registry: resolve re-registrations and roll series up to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import observed

CURRENT_SENSOR_COLUMNS = (
    "sensor_code", "sensor_id", "site_name", "region", "latitude", "longitude", "elevation_m",
    "installed_on", "retired_on", "value_cap", "updated_at",
)


def current_sensors(sensors: DataFrame) -> DataFrame:
    """One current row per sensor code: latest ``updated_at``, ties by larger id.

    ``n_rows`` counts the registry rows of the code. Codes compare exactly.
    """
    w = Window.partitionBy("sensor_code")
    ranked = sensors.withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("updated_at").desc(), F.col("sensor_id").desc()))
    ).withColumn("n_rows", F.count(F.lit(1)).over(w))
    return ranked.where(F.col("_rn") == 1).select(*CURRENT_SENSOR_COLUMNS, "n_rows")


def region_daily_mean(series: DataFrame, sensors: DataFrame) -> DataFrame:
    """Region-level daily series: mean of the region's sensor series per date.

    Each sensor's region is taken from its current registry row. Series with
    no registry row (or a null code) are left out by the inner join. The
    registry is one row per sensor, so AQE broadcasts it when its measured
    size is under the broadcast threshold and sort-merges it otherwise.
    """
    regions = current_sensors(sensors).select("sensor_code", "region")
    joined = observed(series).join(regions, on="sensor_code", how="inner")
    return joined.groupBy("region", "ds").agg(F.avg("y").alias("y"), F.count(F.lit(1)).alias("n_sensors"))
