"""Helpers shared by the text operators: per-row Python passes and connected components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a folder of its own, because
    executors on other machines could not read it.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not (context.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tidecast-checkpoints-")
    context.setCheckpointDir(folder)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of this session, where operators may write files."""
    shared_checkpoints(spark)
    return spark.sparkContext.getCheckpointDir()


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a new Parquet table in the shared folder, read back.

    What reads the result starts from these files, also after the loss of an
    executor, and not from the steps that made them.
    """
    path = f"{shared_folder(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def per_row(frame: DataFrame, prepare: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One row for each row of ``frame``: its first column, an id, and what a function makes of the others.

    ``prepare`` runs once in each task and returns that function, which takes
    the values of the other columns and returns those that ``schema`` names.
    """
    key, *inputs = frame.schema.names
    made = StructType.fromDDL(schema)
    types = to_arrow_schema(made).types

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            rows = [function(*values) for values in zip(*(batch.column(i).to_pylist() for i in range(1, len(inputs) + 1)), strict=True)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *made.names])

    return frame.mapInArrow(apply, StructType([frame.schema.fields[0], *made.fields]))


def rewrite(frame: DataFrame, column: str, prepare: Callable[[], Callable[[object], list]]) -> DataFrame:
    """``frame`` with another value in ``column``, or without the row.

    ``prepare`` runs once in each task and returns a function that takes the
    column's value and returns a list of the new one, or an empty list.
    """
    at = frame.columns.index(column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            values = [function(value) for value in batch.column(at).to_pylist()]
            kept = batch.filter(pa.array([bool(value) for value in values], pa.bool_()))
            new = pa.array([value[0] for value in values if value], batch.schema.types[at])
            yield kept.set_column(at, batch.schema.field(at), new)

    return frame.mapInArrow(apply, frame.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    ``edges`` has the bigint columns ``a`` and ``b``. The result has one row per
    node of at least one edge between two different nodes: ``node, component``.

    Each round points the larger neighbours of a node, and then all its smaller
    neighbours, at its smallest one, so a component shrinks to a star in a
    number of rounds that grows with the logarithm of its size. The written
    result of a round is all that the next one reads, and the size of its files
    tells which side of a join is small enough to broadcast. A node with many
    neighbours is reduced by a partial minimum before its rows meet, and the
    join that hands the minimum back can be split by adaptive execution.
    """
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.union(least).distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
