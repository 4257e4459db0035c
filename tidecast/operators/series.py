"""Cleaning, shaping and describing daily series.

A *line* is one row of a raw export (``readings``). The *daily series* has one
row per series key and date: ``keys..., ds, y``, where ``y`` is the mean of the
finite measurements of the distinct lines for that key and date. Operators
take ``keys`` (the columns naming a series); a null key value is a series of
its own, which ``groupBy`` and ``Window.partitionBy`` already give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import (
    calendar_columns,
    is_finite,
    parse_decimal,
    parse_mdy_date,
)

DEFAULT_KEYS = ("sensor_code",)
LINE_ID = ("source_file", "line_no")
DATE_PATTERN = "M/d/yyyy"

#: Observed dates that a series needs for a model, twice the default horizon.
MIN_OBS = 60


def _keys(keys: Sequence[str] | None) -> list[str]:
    return list(DEFAULT_KEYS if keys is None else keys)


# ---------------------------------------------------------------- line cleaning


def rename_columns(
    df: DataFrame,
    date_column: str = "obs_date",
    value_column: str = "obs_value",
    date_name: str = "date",
    value_name: str = "measurement",
) -> DataFrame:
    """Rename the configured date and value columns, failing on a missing one.

    Spark silently ignores a rename of a column that does not exist, which
    would let a configuration typo fail much later; this raises at once and
    names the column. Names are matched exactly.
    """
    missing = [c for c in (date_column, value_column) if c not in df.columns]
    if missing:
        raise ValueError(f"configured column(s) not found: {', '.join(missing)}")
    return df.withColumnsRenamed({date_column: date_name, value_column: value_name})


def cast_measurement(df: DataFrame, column: str = "measurement", source: str | None = None) -> DataFrame:
    """Turn measurement text into a double, keeping rows whose text is no number."""
    return df.withColumn(column, parse_decimal(F.col(source or column)))


def parse_date(
    df: DataFrame, column: str = "date", pattern: str = DATE_PATTERN, source: str | None = None
) -> DataFrame:
    """Parse date text with ``pattern``; a null date where the text does not fit."""
    return df.withColumn(column, parse_mdy_date(F.col(source or column), pattern))


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Append ``day_of_year``, ``quarter``, ``month`` and ``year`` of ``date_col``."""
    return df.withColumns(calendar_columns(date_col))


def clean_lines(
    df: DataFrame,
    date_column: str = "obs_date",
    value_column: str = "obs_value",
    date_pattern: str = DATE_PATTERN,
) -> DataFrame:
    """Rename, type and parse raw lines; no row is dropped and none reordered."""
    out = rename_columns(df, date_column, value_column)
    out = cast_measurement(out)
    return parse_date(out, pattern=date_pattern)


def distinct_lines(readings: DataFrame, line_id: Sequence[str] = LINE_ID) -> DataFrame:
    """Keep one copy of lines delivered twice; copies share their line id."""
    return readings.dropDuplicates(list(line_id))


def sort_by_time(
    df: DataFrame, keys: Sequence[str] | None = None, date_col: str = "date", ties: Sequence[str] = ("source_file", "line_no")
) -> DataFrame:
    """Order rows by series keys then date, ascending with nulls first.

    Rows of one date are ordered by those columns of ``ties`` that exist, so
    that a date with very many rows can be split over several tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in [*_keys(keys), date_col, *(t for t in ties if t in df.columns)]]
    return df.orderBy(*order)


# ----------------------------------------------------------------- daily series


def mean_by_time(
    lines: DataFrame,
    keys: Sequence[str] | None = None,
    date_col: str = "date",
    value_col: str = "measurement",
) -> DataFrame:
    """One row per series and date: ``y`` is the mean of the finite values.

    Lines with a null date are dropped. NaN and infinite values are treated as
    missing, since a single NaN would make the mean NaN; a date with no finite
    value keeps a row with null ``y``. The aggregate is partial (map-side), so
    a sensor holding many lines per date costs one row per task before the
    shuffle.
    """
    k = _keys(keys)
    v = F.col(value_col)
    return (
        lines.where(F.col(date_col).isNotNull())
        .groupBy(*[F.col(c) for c in k], F.col(date_col).alias("ds"))
        .agg(F.avg(F.when(is_finite(v), v)).alias("y"))
    )


def daily_series(readings: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Raw export lines to the daily series ``keys..., ds, y``.

    Copies of a line are identical, so a line is known by a 64-bit hash of its
    id and text beside its series, date and number. Lines are shuffled once, in
    this short form, by series and date: copies meet there, and so do the lines
    of a mean. If all lines are one series, dates are too few to spread them
    evenly, so its lines go by their hash too.
    """
    k = _keys(keys)
    line = F.xxhash64(*LINE_ID, "obs_date", "obs_value").alias("_line")
    lines = clean_lines(readings.select(*k, "obs_date", "obs_value", line)).where(F.col("date").isNotNull())
    lines = lines.repartition(*k, "date", *([] if k else ["_line"])).distinct()
    return mean_by_time(lines, keys)


def observed(series: DataFrame) -> DataFrame:
    """Rows of a daily series that carry a value."""
    return series.where(F.col("y").isNotNull())


def _by_series(keys: Sequence[str] | None) -> Window:
    k = _keys(keys)
    return Window.partitionBy(*k) if k else Window.partitionBy(F.lit(0))


def trailing_range(
    series: DataFrame,
    keys: Sequence[str] | None = None,
    start_days: int = 545,
    end_days: int = 120,
) -> DataFrame:
    """Rows between ``start_days`` and ``end_days`` before each series' last date."""
    end = F.max("ds").over(_by_series(keys))
    return (
        series.withColumn("_end", end)
        .where(F.col("ds").between(F.date_sub("_end", start_days), F.date_sub("_end", end_days)))
        .drop("_end")
    )


def time_bounds(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """First and last observed date and the count of observed dates per series."""
    return (
        observed(series)
        .groupBy(*_keys(keys))
        .agg(F.min("ds").alias("ds_min"), F.max("ds").alias("ds_max"), F.count("ds").alias("n_obs"))
    )


def series_catalog(series: DataFrame, keys: Sequence[str] | None = None, min_obs: int = MIN_OBS) -> DataFrame:
    """One row per series: span, observed and null dates, and a status.

    ``status`` is ``too_short`` below ``min_obs`` observed dates (twice the
    default horizon), so short series get a label instead of a failed fit.
    """
    has_y = F.col("y").isNotNull()
    return (
        series.groupBy(*_keys(keys))
        .agg(
            F.min(F.when(has_y, F.col("ds"))).alias("ds_min"),
            F.max(F.when(has_y, F.col("ds"))).alias("ds_max"),
            F.count(F.when(has_y, 1)).alias("n_obs"),
            F.count(F.when(~has_y, 1)).alias("n_null"),
        )
        .withColumn("status", F.when(F.col("n_obs") < min_obs, "too_short").otherwise("ok"))
    )


def holdout_split(series: DataFrame, keys: Sequence[str] | None = None, horizon: int = 30) -> DataFrame:
    """Mark the last ``horizon`` observed rows (rows, not days) of each series as test."""
    k = _keys(keys)
    rn = F.row_number().over(_by_series(k).orderBy(F.col("ds").desc()))
    return observed(series).withColumn("is_test", rn <= horizon)


def drop_warmup(series: DataFrame, keys: Sequence[str] | None = None, d: int | Column = 1) -> DataFrame:
    """Drop the first ``d`` observed rows of each series.

    ``d`` is a number or a column (for example a model table's ``warmup``
    joined beside the series), the values a differenced model cannot fit.
    """
    k = _keys(keys)
    rn = F.row_number().over(_by_series(k).orderBy("ds"))
    d_col = d if isinstance(d, Column) else F.lit(d)
    return observed(series).withColumn("_rn", rn).where(F.col("_rn") > d_col).drop("_rn")


def series_head(series: DataFrame, keys: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each series; the filter becomes a per-task top-k."""
    rn = F.row_number().over(_by_series(keys).orderBy("ds"))
    return series.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


# --------------------------------------------------------------- future frames

_UNITS = {"hour", "day", "week", "month"}


def _step(last: Column, i: Column, unit: str) -> Column:
    if unit == "day":
        return F.date_add(last, i)
    if unit == "week":
        return F.date_add(last, i * 7)
    if unit == "month":
        return F.add_months(last, i)
    return F.timestamp_add("HOUR", i, last)


def future_frame(
    series: DataFrame,
    keys: Sequence[str] | None = None,
    periods: int = 30,
    unit: str = "day",
    time_col: str = "ds",
) -> DataFrame:
    """History times plus ``periods`` further steps of ``unit`` per series.

    Step ``i`` is ``last + i * unit``, always counted from the last time so
    month ends do not drift. ``unit`` is hour, day, week or month.
    """
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, got {unit!r}")
    if periods < 0:
        raise ValueError("periods must be >= 0")
    k = _keys(keys)
    history = series.select(*k, time_col).distinct().withColumn("is_future", F.lit(False))
    if periods == 0:
        return history
    last = series.groupBy(*k).agg(F.max(time_col).alias("_last"))
    future = last.select(
        *k, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"), "_last"
    ).select(*k, _step(F.col("_last"), F.col("_i"), unit).alias(time_col), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def monthly_series(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Monthly means of a daily series, ``month`` being the first day of the month."""
    return (
        observed(series)
        .groupBy(*_keys(keys), F.trunc("ds", "month").alias("month"))
        .agg(F.avg("y").alias("y"), F.count("ds").alias("n_days"))
    )


def monthly_climatology(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Level and range of daily values per series and calendar month, across years."""
    featured = calendar_features(observed(series), "ds")
    return featured.groupBy(*_keys(keys), "month").agg(
        F.avg("y").alias("mean_y"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.count("ds").alias("n_days"),
        F.countDistinct("year").alias("n_years"),
    )


# ------------------------------------------------------------------ gaps, grid


def gap_report(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Span, observed and missing days and the longest gap of each series."""
    k = _keys(keys)
    prev = F.lag("ds").over(_by_series(k).orderBy("ds"))
    with_gap = observed(series).withColumn("_gap", F.datediff("ds", prev) - 1)
    return (
        with_gap.groupBy(*k)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("ds").alias("observed_days"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
        )
        .withColumn("expected_days", (F.datediff("last_ds", "first_ds") + 1).cast("bigint"))
        .withColumn("missing_days", F.col("expected_days") - F.col("observed_days"))
        .select(*k, "first_ds", "last_ds", "expected_days", "observed_days", "missing_days", "longest_gap")
    )


def regular_grid_fill(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Every calendar day of each series' span, carrying the last value forward.

    Each observed row expands to itself plus the missing days up to the next
    observed date, so one ``lead`` window and a generator do the whole fill.
    """
    k = _keys(keys)
    nxt = F.lead("ds").over(_by_series(k).orderBy("ds"))
    rows = observed(series).withColumn("_next", nxt)
    until = F.coalesce(F.date_sub("_next", 1), F.col("ds"))
    return rows.select(
        *k, "ds", "y", F.explode(F.sequence(F.col("ds"), until)).alias("_day")
    ).select(*k, F.col("_day").alias("ds"), "y", (F.col("_day") != F.col("ds")).alias("is_filled"))


# ----------------------------------------------------------------- line reports


def duplicate_dates_report(lines: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Series dates that received two or more distinct lines, with their spread."""
    k = _keys(keys)
    m = F.col("measurement")
    fin = F.when(is_finite(m), m)
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy(*k, "date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct(fin).alias("n_values"),
            F.min(fin).alias("min_value"),
            F.max(fin).alias("max_value"),
            F.max(F.col("source_file").startswith("corrections/")).alias("has_correction"),
        )
        .where(F.col("n_lines") >= 2)
    )


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400)


def reading_quality_report(lines: DataFrame, keys: Sequence[str] | None = None, late_days: int = 2) -> DataFrame:
    """Per sensor: lines, unparsable dates and values, NaNs and late loads."""
    m = F.col("measurement")
    deadline = F.timestamp_seconds((F.unix_date("date").cast("bigint") + late_days) * 86400)
    late = F.col("date").isNotNull() & (F.col("ingested_at") > deadline)
    return lines.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_dates"),
        F.count(F.when(m.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan(m), 1)).alias("nan_values"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def input_example(lines: DataFrame, keys: Sequence[str] | None = None, n: int = 5, target: str = "measurement") -> DataFrame:
    """The last ``n`` input lines per series, date as a timestamp, target dropped.

    Ties on date go to the later load, then the larger file name and line.
    The ``row_number() <= n`` filter is planned as a per-task top-k before the
    shuffle, so a sensor holding a large share of lines costs ``n`` rows per
    task, not its whole history.
    """
    k = _keys(keys)
    w = _by_series(k).orderBy(
        F.col("date").desc(), F.col("ingested_at").desc(), F.col("source_file").desc(), F.col("line_no").desc()
    )
    kept = lines.where(F.col("date").isNotNull())
    for c in k:
        kept = kept.where(F.col(c).isNotNull())
    return (
        kept.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_rn", target)
        .withColumn("date", F.col("date").cast("timestamp_ntz"))
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", extra: Sequence[str] = ()
) -> DataFrame:
    """Equi-join on series keys where a null key matches a null key.

    ``extra`` columns are joined with plain equality. The result has the key
    columns once, then the other columns of ``left`` and of ``right``. Without
    any keys all rows are one series, so one side must be a single row.
    """
    k = list(keys)
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in k]
    cond += [F.col(f"_l.{c}") == F.col(f"_r.{c}") for c in extra]
    side = "_r" if how == "right" else "_l"
    key_cols = [
        (F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")) if how in ("full", "outer") else F.col(f"{side}.{c}")).alias(c)
        for c in k + list(extra)
    ]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in k and c not in extra]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in k and c not in extra]
    return l.join(r, on=cond or F.lit(True), how=how).select(*key_cols, *rest_l, *rest_r)
