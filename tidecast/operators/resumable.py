"""Fits that go on where a stopped run left off.

Series are spread over a fixed number of parts by a hash of their keys. A run
fits some parts at a time, and each part's models appear as one finished folder.
These folders are the run's ledger: a run that was stopped, or whose job failed,
fits only the parts without one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The part of a series."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def finished_parts(spark: SparkSession, path: str, run_id: str) -> set[int]:
    """Parts whose models the run has kept at ``path``: at most as many numbers as there are parts."""
    try:
        kept = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()
    return {row[PART] for row in kept.where(F.col("run_id") == run_id).select(PART).distinct().collect()}


def fit_unfinished(
    series: DataFrame,
    keys: Sequence[str],
    fit: Callable[[DataFrame], DataFrame],
    path: str,
    run_id: str,
    scratch: str,
    parts: int = 64,
    at_once: int = 16,
    most: float = 1.0,
) -> bool:
    """Fit the series of the parts that a run hasn't finished; return whether all are finished now.

    ``fit`` turns series into model rows with the same keys. A restarted run
    must pass the same ``series``, ``parts`` and ``path``. The series are written to
    ``scratch``, a new folder, by part, so that each of the jobs reads
    only its own. A call stops after the share ``most`` of the unfinished parts,
    for runs that have a limited time.
    """
    spark, part = series.sparkSession, part_of(keys, parts)
    done = finished_parts(spark, path, run_id)
    left = series.withColumn(PART, part).where(~F.col(PART).isin(done))
    left.hint("rebalance", PART).write.partitionBy(PART).parquet(scratch)
    stored = spark.read.schema(left.schema).parquet(scratch)
    waiting = sorted(row[PART] for row in stored.select(PART).distinct().collect())
    now = waiting[: int(len(waiting) * most)]
    for start in range(0, len(now), at_once):
        some = stored.where(F.col(PART).isin(now[start : start + at_once])).drop(PART)
        models = fit(some).withColumn("run_id", F.lit(run_id)).withColumn(PART, part)
        models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", PART).parquet(path)
    return len(now) == len(waiting)
