"""Daily means kept current load by load, with a record of what each load changed.

Two tables are kept below one folder, both by load and month:

* ``lines``: the number, date and id of each export line, once. A line that is
  delivered again is the same line with the same date, so a load looks for its
  lines only in the months that it brings.
* ``revisions``: for each series, date and load day, how many lines came and the
  mean before and after them, beside the count and sum of all lines so far. A
  load reads these sums instead of the lines behind them, and the newest
  revision of a date has its current mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite
from tidecast.operators.evaluate import utc_date
from tidecast.operators.series import LINE_ID, clean_lines
from tidecast.sources.load_log import LOAD, read_loads, write_load

LINE_SCHEMA = "source_file string, line_no int, sensor_code string, ds date, load_date date, value double, month date"
REVISION_SCHEMA = (
    "sensor_code string, ds date, load_date date, n_lines bigint, y_before double, y_after double, n_all bigint, total double, month date"
)
PLACE = ("sensor_code", "ds")


def months_of(rows: DataFrame) -> list:
    """The months of ``rows``: one value for each month of the calendar at most, however many rows there are."""
    return [row.month for row in rows.select("month").distinct().collect()]


def matching(rows: DataFrame, others: DataFrame, columns: list[str] | tuple[str, ...], how: str = "left_semi") -> DataFrame:
    """``rows`` that agree with one of ``others`` in all columns (``left_anti``: with none); null agrees with null."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    return rows.alias("a").join(others.alias("b"), same, how)


def typed_lines(readings: DataFrame) -> DataFrame:
    """Export lines in the short form that is kept: date, number and the UTC day on which they were loaded."""
    return clean_lines(readings.select(*LINE_ID, "sensor_code", "obs_date", "obs_value", "ingested_at")).select(
        *LINE_ID, "sensor_code", F.col("date").alias("ds"), utc_date(F.col("ingested_at")).alias("load_date"),
        F.col("measurement").alias("value"), F.trunc("date", "month").alias("month"),
    )


def counting(lines: DataFrame) -> DataFrame:
    """Lines with a real date and a finite number."""
    return lines.where(F.col("ds").isNotNull() & is_finite(F.col("value")))


def add_load(readings: DataFrame, root: str, load: int) -> None:
    """Bring the kept tables up to date with the export lines of one load.

    A load may hold the lines of several days; they are applied in the order of
    the days. Only months that the load brings are read, and of these only the
    line ids and the sums. Lines that an earlier load brought change nothing,
    and neither does a repeated load.
    """
    spark = readings.sparkSession
    lines, revisions = f"{root}/lines", f"{root}/revisions"
    typed = typed_lines(readings)
    months = months_of(counting(typed))
    brought = counting(typed.dropDuplicates(list(LINE_ID)))
    known = read_loads(spark, lines, LINE_SCHEMA).where((F.col(LOAD) < load) & F.col("month").isin(months))
    write_load(matching(brought, known.select(*LINE_ID), LINE_ID, "left_anti"), lines, load, by="month")

    new = read_loads(spark, lines, LINE_SCHEMA).where(F.col(LOAD) == load)
    sums = new.groupBy(*PLACE, "month", "load_date").agg(F.count("*").alias("n_lines"), F.sum("value").alias("sum"))
    earlier = read_loads(spark, revisions, REVISION_SCHEMA).where((F.col(LOAD) < load) & F.col("month").isin(months))
    before = _newest(matching(earlier, sums, PLACE)).select(
        *PLACE, "month", F.lit(None).cast("date").alias("load_date"), F.col("n_all").alias("n_lines"), F.col("total").alias("sum"), F.lit(True).alias("kept")
    )
    in_order = Window.partitionBy(*PLACE).orderBy(F.col("kept").desc(), F.col("load_date").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = before.unionByName(sums.withColumn("kept", F.lit(False))).select(
        "*", F.sum("n_lines").over(so_far).alias("n_all"), F.sum("sum").over(so_far).alias("total")
    ).withColumn("y_after", F.col("total") / F.col("n_all")).withColumn("y_before", F.lag("y_after").over(in_order))
    write_load(running.where("not kept").drop("kept", "sum"), revisions, load, by="month")


def _newest(revisions: DataFrame) -> DataFrame:
    """The newest revision of each series and date, with the sums of all lines so far."""
    last = F.max_by(F.struct("month", "n_all", "total", "y_after"), F.struct(LOAD, "load_date"))
    return revisions.groupBy(*PLACE).agg(last.alias("_r")).select(*PLACE, "_r.*")


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each load day added or revised: ``sensor_code, ds, load_date, n_lines, y_before, y_after``, with ``load`` and ``month``."""
    return read_loads(spark, f"{root}/revisions", REVISION_SCHEMA).drop("n_all", "total")


def daily_means(spark: SparkSession, root: str, months: list | None = None) -> DataFrame:
    """The current daily series ``sensor_code, ds, y``, of some months or of all."""
    kept = read_loads(spark, f"{root}/revisions", REVISION_SCHEMA)
    kept = kept if months is None else kept.where(F.col("month").isin(months))
    return _newest(kept).select(*PLACE, F.col("y_after").alias("y"))
