"""A keyed table kept current by merging batches: the latest loaded line wins.

Parquet files cannot be updated in place, so a merge target is stored as a
log of batches: folder ``batch=<label>`` holds the winning line per key
within that batch. The current table is the winner per key across all
batches. This makes every merge

* idempotent: re-merging a batch rewrites its own folder (dynamic partition
  overwrite), so reruns and replays change nothing;
* atomic: the write commits through Spark's output committer, so a failed
  batch leaves no partial rows and a restart simply merges it again;
* order-free: the winner rule is a total order, so the result does not depend
  on how lines were batched or in which order batches arrived;
* proportional to the batch, not the table: a merge writes only the batch's
  own winners, and reads resolve winners with one aggregation keyed by the
  table's key (partial, so each batch's folder contributes one row per key
  before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def winner_order(order: Sequence[str]) -> Column:
    """The struct whose maximum is the winning line."""
    return F.struct(*[F.col(c) for c in order])


def resolve(rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    ``max_by`` over a struct is a partial aggregate, so a key holding a large
    share of rows is reduced on each task before the shuffle.
    """
    payload = [c for c in columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), winner_order(order)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*columns)


def merge_batch(
    batch: DataFrame,
    root: str,
    label: str | int,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Merge one batch into the table at ``root`` under ``label``."""
    winners = resolve(batch, key, order, columns).withColumn(BATCH_COLUMN, F.lit(str(label)))
    (
        winners.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(root)
    )


def current(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The table as of all merged batches."""
    return resolve(spark.read.parquet(root).drop(BATCH_COLUMN), key, order, columns)
