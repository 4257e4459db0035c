"""Sources and sinks.

Tables are read and written with the DataFrame reader and writer only, so
filters and column selections reach the scan (``PushedFilters`` and a pruned
``ReadSchema``). Stores that hold one slice per run are partitioned by
``run_id``; reading one run prunes to its folder, and rewriting a run
replaces only that folder (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.operators.series import clean_lines, sort_by_time

# Keys of the ingest configuration mapping, as written in the YAML config.
CONFIG_KEYS = ("input_data_file_path", "input_file_type", "date_column", "value_column")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    Jobs that write intermediate or output tables put them under it, so on a
    cluster they land on shared storage that every executor can reach.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tidecast/{name}/{uuid.uuid4().hex}"


def scan_file(
    spark: SparkSession,
    path: str,
    file_type: str = "csv",
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a path in a named format; delimited text keeps every column as text.

    No schema inference is asked for, so a header-only text read costs one
    small job for the header and nothing else until an action runs.
    """
    reader = spark.read.format(file_type)
    if file_type in ("csv", "text"):
        reader = reader.option("header", header).option("sep", sep).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a frame as delimited text with a header row, keeping outer spaces."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read delimited text written by :func:`write_delimited`, all columns as text."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_run_partition(df: DataFrame, root: str, run_id: str) -> None:
    """Store ``df`` as run ``run_id`` of a store partitioned by ``run_id``.

    Dynamic partition overwrite replaces that run's folder only; other runs
    are untouched, so rewriting a run adds no duplicates.
    """
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )


def scan_run_partition(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Rows stored for one run; the filter prunes the scan to its partition."""
    return spark.read.parquet(root).where(F.col("run_id") == run_id).drop("run_id")


def sink_table(df: DataFrame, table_name: str, database: str = "default", path: str | None = None) -> str:
    """Publish ``df`` as a catalog table, replacing an existing one; return its name.

    The rows are written to a new folder under ``path``, or under the
    database's own. Only then is the table pointed at it, so a write that fails
    leaves the old table readable, and ``df`` may read the table that it
    replaces. Folders of earlier versions are left for their owner to clear.
    A table whose columns change is created anew, and one whose files belong to
    the catalog is kept under another name.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"{database}.{table_name}"
    root = path or f"{spark.catalog.getDatabase(database).locationUri}/{table_name}-versions"
    folder = f"{root}/version-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":  # dropping it would delete its files
        spark.sql(f"ALTER TABLE `{database}`.`{table_name}` RENAME TO `{database}`.`{table_name}_before_{uuid.uuid4().hex}`")
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE `{database}`.`{table_name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table_name}`")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return name


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (qualified) name."""
    return spark.table(name)


def load_series(spark: SparkSession, config: Mapping[str, str], sep: str = ",", schema: StructType | str | None = None,
                date_pattern: str = "M/d/yyyy", sort: bool = True) -> DataFrame:
    """Config-driven ingest: scan, rename, cast, parse and (optionally) sort.

    ``config`` holds the four keys of :data:`CONFIG_KEYS`. A configured column
    missing from the input raises at once, naming it. No row is dropped.
    """
    missing = [k for k in CONFIG_KEYS if k not in config]
    if missing:
        raise KeyError(f"config lacks {', '.join(missing)}")
    raw = scan_file(spark, config["input_data_file_path"], config["input_file_type"], sep=sep, schema=schema)
    cleaned = clean_lines(raw, config["date_column"], config["value_column"], date_pattern)
    return sort_by_time(cleaned, keys=[], date_col="date") if sort else cleaned
