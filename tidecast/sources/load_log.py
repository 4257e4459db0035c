"""Tables that grow load by load.

Each load writes only its own folder, ``load=<number>``, and below it one
folder per value of the column ``by`` (say, the month). Loads are numbered in
the order in which they are applied. A load that is repeated, or that was cut
short, writes the same folders again, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load"


def write_load(rows: DataFrame, root: str, load: int, by: str | None = None) -> None:
    """Write the rows of one load.

    Rows are gathered by ``by`` first, so that a task doesn't write a small file
    for each of its values; adaptive execution splits a value with very many rows.
    """
    folders = [LOAD] if by is None else [LOAD, by]
    gathered = rows if by is None else rows.hint("rebalance", by)
    writer = gathered.withColumn(LOAD, F.lit(load).cast("bigint")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(root)


def read_loads(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All loads so far, with their number as ``load``; empty if there is none. ``schema`` has every other column."""
    whole = f"{schema}, {LOAD} bigint"
    try:
        return spark.read.schema(whole).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], whole)
