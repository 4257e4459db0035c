"""A model that learns from the calendar features of all sensors together."""

from __future__ import annotations

from math import pi

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import evaluate, series
from tidecast.plans.common import KEYS
from tidecast.plans.table_jobs import feature_table, labels_table
from tidecast.sources.io import fresh_dir, write_run_partition

_ANGLE = f"{2 * pi / 365.25} * day_of_year"
WAVES = {f"{wave}_{n}": f"{wave}({n} * {_ANGLE})" for n in (1, 2, 3) for wave in ("sin", "cos")}


def calendar_model() -> Pipeline:
    """A linear model of ``deviation``, what a value is above its sensor's level, on yearly waves."""
    waves = SQLTransformer(statement=f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in WAVES.items())} FROM __THIS__")
    inputs = VectorAssembler(inputCols=list(WAVES), outputCol="features")
    return Pipeline(stages=[waves, inputs, LinearRegression(labelCol="deviation", predictionCol="predicted", regParam=1e-3)])


def feature_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the last 30 rows of each sensor from its level and the season that all sensors share.

    The saved feature and label tables are joined on their keys. Levels and the
    model come from earlier rows only. Both are saved under the run with the
    error on the held-out rows; the saved ones make the predictions.
    """
    root = fresh_dir(spark, "feature_models")
    features = feature_table(spark, tables_dir).select(*KEYS, "ds", "day_of_year", "quarter", "month", "year")
    labelled = features.join(labels_table(spark, tables_dir).withColumnRenamed("label", "y"), [*KEYS, "ds"])
    series.holdout_split(labelled, KEYS, 30).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    train, test = rows.where("not is_test"), rows.where("is_test")
    train.groupBy(*KEYS).agg(F.avg("y").alias("level")).write.parquet(f"{root}/levels")
    levels = spark.read.parquet(f"{root}/levels")
    calendar_model().fit(train.join(levels, KEYS).withColumn("deviation", F.col("y") - F.col("level"))).write().save(f"{root}/model")
    predicted = PipelineModel.load(f"{root}/model").transform(test.join(levels, KEYS))
    out = predicted.select(*KEYS, "ds", "y", (F.col("level") + F.col("predicted")).alias("yhat"))
    write_run_partition(evaluate.rmse(out, KEYS), f"{root}/scores", "holdout")
    return out
