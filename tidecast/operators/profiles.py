"""Forecasts from a level and a cycle, made of plain aggregates.

Such a model needs no solver: it is a few means per series, so it suits series
that are too many or too short for a model of their own kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import join_on_keys

#: Half the width of a 95% interval, in standard deviations.
WIDTH = 1.959964

WEEKS = 53


def interval(yhat: Column, spread: Column) -> list[Column]:
    """The forecast and its 95% bounds from a standard deviation."""
    return [yhat.alias("yhat"), (yhat - WIDTH * spread).alias("yhat_lower"), (yhat + WIDTH * spread).alias("yhat_upper")]


# ------------------------------------------------- hours of the day, per series


def fit_hours(hours: DataFrame, key: str, memory: float = 48.0, doubt: float = 2.0) -> DataFrame:
    """One model row per series of ``key, hour, y``: ``n, last, level, effects, spread``.

    ``effects`` maps an hour of the day to what its values are above the mean,
    drawn towards 0 where fewer than a few days (``doubt``) tell it. ``level`` is
    the mean of the values without these effects; one that is ``memory`` hours
    older counts less by the factor e.
    """
    last = F.max("hour").over(Window.partitionBy(key))
    age = (F.unix_seconds("last") - F.unix_seconds("hour")) / 3600
    rows = hours.withColumn("last", last).withColumn("w", F.exp(-age / memory)).withColumn("of_day", _hour_of_day(F.col("hour")))
    w, y = F.col("w"), F.col("y")
    sums = rows.groupBy(key, "last", "of_day").agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.sum(w).alias("w"), F.sum(w * y).alias("wy"), F.sum(w * y * y).alias("wyy")
    )
    series = Window.partitionBy(key)
    whole = F.sum(F.col("n") * F.col("mean")).over(series) / F.sum("n").over(series)
    sums = sums.withColumn("effect", (F.col("mean") - whole) * F.col("n") / (F.col("n") + doubt))
    sums = sums.withColumn("level", F.sum(F.col("wy") - w * F.col("effect")).over(series) / F.sum("w").over(series))
    expected = F.col("level") + F.col("effect")
    squares = F.sum(F.col("wyy") - 2 * expected * F.col("wy") + expected * expected * w) / F.sum("w")
    effects = F.map_from_entries(F.collect_list(F.struct("of_day", "effect")))  # 24 at most
    return sums.groupBy(key, "last", "level").agg(F.sum("n").alias("n"), effects.alias("effects"), F.sqrt(F.greatest(squares, F.lit(0.0))).alias("spread"))


def predict_hours(models: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    """``hours`` (``key, hour`` and more) with ``yhat, yhat_lower, yhat_upper``; null without a model."""
    found = join_on_keys(hours, models.select(key, "level", "effects", "spread"), [key], how="left")
    effect = F.coalesce(F.try_element_at("effects", _hour_of_day(F.col("hour"))), F.lit(0.0))
    return found.select(*hours.columns, *interval(F.col("level") + effect, F.col("spread")))


def _hour_of_day(ts: Column) -> Column:
    """The UTC hour of the day, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


# ---------------------------------------- weeks of the year, shared by all series


def _week(ds: Column) -> Column:
    return F.floor((F.dayofyear(ds) - 1) / 7).cast("int")


def borrowed_season(long: DataFrame, borrowers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each borrower and week of the year, how far other series are above their own means.

    ``long`` is ``keys..., ds, y`` of series that show a whole year. The result is
    ``keys..., week, above, spread``; a borrower that is one of the long series
    learns nothing from itself, and one without any other has no rows. A week that
    no other series has counts as 0.
    """
    k = list(keys)
    means = long.groupBy(*k).agg(F.avg("y").alias("mean"))
    above = join_on_keys(long, means, k).select(*k, _week(F.col("ds")).alias("week"), (F.col("y") - F.col("mean")).alias("d"))
    own = above.groupBy(*k, "week").agg(F.count("*").alias("n"), F.sum("d").alias("d"), F.sum(F.col("d") * F.col("d")).alias("dd"))
    names = ("n", "d", "dd")
    total = own.groupBy("week").agg(*[F.sum(c).alias(f"all_{c}") for c in names])
    weeks = borrowers.select(*k).distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    rows = join_on_keys(weeks.join(total, "week", "left"), own, k, how="left", extra=["week"])
    n, d, dd = (F.coalesce(F.col(f"all_{c}"), F.lit(0)) - F.coalesce(F.col(c), F.lit(0)) for c in names)
    rows = rows.select(*k, "week", n.alias("n"), F.when(n > 0, d / n).otherwise(0.0).alias("above"), dd.alias("dd"))
    everything = Window.partitionBy(*k)
    left = F.sum(F.col("dd") - F.col("n") * F.col("above") * F.col("above")).over(everything)
    others = F.sum("n").over(everything)
    rows = rows.withColumn("others", others).withColumn("spread", F.sqrt(F.greatest(left, F.lit(0.0)) / F.nullif(others, F.lit(0))))
    return rows.where("others > 0").select(*k, "week", "above", "spread")


def forecast_by_borrowed_season(known: DataFrame, ahead: DataFrame, long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecasts of short series: the level of their few known values, and the season of the long ones.

    ``known`` is ``keys..., ds, y``; ``ahead`` is ``keys..., ds`` and more, and
    keeps its columns beside ``n_known, yhat, yhat_lower, yhat_upper``. The
    forecast is null for a series without another long one.
    """
    k = list(keys)
    season = borrowed_season(long, known, k)
    seen = join_on_keys(known.withColumn("week", _week(F.col("ds"))), season, k, how="left", extra=["week"])
    levels = seen.groupBy(*k).agg(F.count("*").alias("n_known"), F.avg(F.col("y") - F.col("above")).alias("level"))
    rows = join_on_keys(join_on_keys(ahead, levels, k).withColumn("week", _week(F.col("ds"))), season, k, how="left", extra=["week"])
    spread = F.col("spread") * F.sqrt(1 + 1 / F.col("n_known"))
    return rows.select(*ahead.columns, "n_known", *interval(F.col("level") + F.col("above"), spread))
