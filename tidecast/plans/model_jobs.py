"""Jobs that fit, validate, tune, save and score models per sensor.

Every job starts from the daily series of the raw exports (one value per
sensor and day, duplicate dates averaged) and writes its intermediate and
output tables under the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models.seasonal_trend import MODES, Settings
from tidecast.operators import forecasting as fc
from tidecast.operators import series
from tidecast.operators.evaluate import METRICS, forecast_metrics, metric_summary
from tidecast.operators.registry import current_sensors
from tidecast.operators.series import join_on_keys
from tidecast.operators.trials import best_trial, search_space
from tidecast.operators.tuning import tune as tune_search
from tidecast.plans.common import KEYS, daily, distinct_clean_lines
from tidecast.sources.io import fresh_dir, scan_run_partition, sink_table, table, write_run_partition

HORIZON = 30
FOLDS = 20
PERIODS = (1, 7)


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.observed(daily(spark, tables_dir))


def _kept_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observed series, written once for jobs that read it for a fit and for its dates."""
    return _saved(_series(spark, tables_dir), f"{fresh_dir(spark, 'series')}/daily")


def _with_caps(spark: SparkSession, tables_dir: str, s: DataFrame) -> DataFrame:
    """The series with its sensor's saturation cap (``value_cap``) as ``cap``."""
    caps = current_sensors(table(spark, tables_dir, "sensors")).select("sensor_code", F.col("value_cap").alias("cap"))
    return s.join(caps, on="sensor_code", how="left")


def _saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _every_series(rows: DataFrame, models: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` beside their series' status; a series of ``catalog`` without rows has one with its status alone."""
    known = join_on_keys(catalog.select(*KEYS), models.select(*KEYS, "status", "message"), KEYS, how="left")
    known = known.withColumn("status", F.coalesce("status", F.lit("too_short")))
    return join_on_keys(known, rows, KEYS, how="left")


def _new_run() -> str:
    return uuid.uuid4().hex


def arima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA per sensor, orders and seasonal period (1 or 7) chosen automatically."""
    return fc.fit_arima(_series(spark, tables_dir), KEYS, PERIODS, HORIZON)


def seasonal_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kind of trend and both kinds of seasonality per sensor; a saturating trend where its cap is known."""
    s = _with_caps(spark, tables_dir, _kept_series(spark, tables_dir))
    kinds = search_space(s, KEYS, {"growth": ["linear", "flat"], "seasonality_mode": list(MODES)})
    saturating = search_space(s.where("cap is not null"), KEYS, {"growth": ["logistic"], "seasonality_mode": list(MODES)})
    return fc.fit_with_settings(s, kinds.union(saturating), KEYS, series.MIN_OBS)


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend and weekly pattern of the chamber sensors' fits and 30-day forecasts, under every kind of trend and season.

    A saturating trend is capped at twice a series' highest value.
    """
    chamber = series.mean_by_time(table(spark, tables_dir, "chamber_series"), KEYS, "ds", "y").where("y is not null")
    sizes = chamber.groupBy(*KEYS).agg(F.count("*").alias("n"), (2 * F.max("y")).alias("cap")).where(F.col("n") >= series.MIN_OBS)
    s = _saved(join_on_keys(chamber, sizes.drop("n"), KEYS), fresh_dir(spark, "chamber_series"))
    seasons = {"seasonality_mode": list(MODES), "weekly_seasonality": ["true"], "yearly_seasonality": ["false"], "daily_seasonality": ["false"]}
    kinds = search_space(s, KEYS, {"growth": ["linear", "flat"], **seasons})
    saturating = search_space(s.where("cap > 0"), KEYS, {"growth": ["logistic"], **seasons})
    models = fc.fit_with_settings(s, kinds.union(saturating), KEYS, series.MIN_OBS)
    parts = fc.components(models, series.future_frame(s, KEYS, HORIZON, "day"), KEYS)
    out = join_on_keys(parts, s.select(*KEYS, "ds", "y"), KEYS, how="left", extra=["ds"])
    return out.select(*KEYS, "growth", "seasonality_mode", "ds", "y", "trend", "weekly", "yhat")


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted values over history and 30 days of forecasts with 95% intervals."""
    s = _kept_series(spark, tables_dir)
    models = fc.fit_seasonal_trend(s, KEYS, Settings())
    frame = join_on_keys(series.future_frame(s, KEYS, HORIZON, "day"), s, KEYS, how="left", extra=["ds"])
    return fc.predict(models, frame.drop("is_future"), KEYS, include_history=True)


def backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold metrics of the seasonal-trend model over 20 folds at horizon 30."""
    preds = fc.backtest(_series(spark, tables_dir), KEYS, fc.SEASONAL_TREND, HORIZON, FOLDS)
    return fc.backtest_metrics(preds, KEYS)


def tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials of a seeded 20-trial search per sensor over the 360 settings."""
    s = _with_caps(spark, tables_dir, _series(spark, tables_dir))
    return tune_search(s, KEYS, fresh_dir(spark, "tune"), max_evals=20, horizon=HORIZON, seed=0)


def _best_periods(spark: SparkSession, s: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backtest ARIMA at periods 1 and 7; per sensor the period of lowest mean RMSE."""
    preds = fc.backtest(s, KEYS, fc.ARIMA, HORIZON, FOLDS, periods=PERIODS)
    metrics = fc.backtest_metrics(preds, KEYS).checkpoint()
    return fc.best_candidate(fc.backtest_summary(metrics, KEYS), KEYS), metrics


def _period_of_each(catalog: DataFrame, best: DataFrame) -> DataFrame:
    """The chosen seasonal period of every series; 1 where no fold could be laid out."""
    chosen = join_on_keys(catalog.select(*KEYS), best.select(*KEYS, "period"), KEYS, how="left")
    return chosen.withColumn("period", F.coalesce("period", F.lit(1)))


def arima_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, log, save, reload and forecast a baseline ARIMA per sensor.

    The seasonal period comes from a 20-fold backtest at horizon 30 (mean
    RMSE); the chosen orders are refitted on all history. The run logs each
    sensor's validation metrics and their run-level means (``val_<metric>``),
    saves the models with an input example under the run, reads them back and
    forecasts 30 days. A series too short for a model has its status in the
    result and no forecast.
    """
    run_id = _new_run()
    root = fresh_dir(spark, "arima_runs")
    every_day = _saved(daily(spark, tables_dir), f"{root}/daily")
    s, catalog = series.observed(every_day), series.series_catalog(every_day, KEYS)
    best, metrics = _best_periods(spark, s)
    write_run_partition(best, f"{root}/series_metrics", run_id)
    chosen = join_on_keys(metrics, best.select(*KEYS, "period"), KEYS, extra=["period"]).where(F.col("status") == "ok")
    run_means = metric_summary(chosen, by=[], names=METRICS)
    write_run_partition(run_means, f"{root}/metrics", run_id)
    models = fc.fit_arima_periods(s, KEYS, _period_of_each(catalog, best), HORIZON, series.MIN_OBS).drop("val_rmse")
    write_run_partition(models, f"{root}/models", run_id)
    example = series.input_example(distinct_clean_lines(spark, tables_dir), KEYS, 5)
    write_run_partition(example.select("sensor_code", "date"), f"{root}/input_example", run_id)
    loaded = scan_run_partition(spark, f"{root}/models", run_id)
    frame = series.future_frame(s, KEYS, HORIZON, "day").where(F.col("is_future")).drop("is_future")
    out = fc.predict(loaded, frame, KEYS, include_history=False)
    return _every_series(out, loaded, catalog).withColumn("run_id", F.lit(run_id))


def seasonal_trend_tuning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune, refit the best settings on the training rows, score, save and forecast 60 days.

    The search uses the last 30 observed rows per sensor as the holdout. The
    best trial's settings are refitted on the training rows and scored on
    the holdout (the run's final score), the model is saved under the run,
    read back, and forecasts the 60 days after the end of its training data.
    A series without a successful trial has its status in the result and no
    forecast.
    """
    run_id = _new_run()
    root = fresh_dir(spark, "tuning_runs")
    every_day = _saved(daily(spark, tables_dir), f"{root}/daily")
    catalog = series.series_catalog(every_day, KEYS)
    s = _with_caps(spark, tables_dir, series.observed(every_day))
    trials = tune_search(s, KEYS, f"{root}/search", max_evals=20, horizon=HORIZON, seed=0)
    best = best_trial(trials.withColumn("parent_run_id", F.lit(run_id)), by=KEYS, order="trial_no")
    split = series.holdout_split(s, KEYS, HORIZON)
    train = split.where(~F.col("is_test"))
    models = fc.fit_with_settings(train, best, KEYS)
    write_run_partition(models, f"{root}/models", run_id)
    loaded = scan_run_partition(spark, f"{root}/models", run_id)
    frame = series.future_frame(train.select(*KEYS, "ds"), KEYS, 2 * HORIZON, "day").where(F.col("is_future"))
    frame = join_on_keys(frame.drop("is_future"), s.select(*KEYS, "ds", "y"), KEYS, how="left", extra=["ds"])
    write_run_partition(fc.predict(loaded, frame, KEYS, include_history=False), f"{root}/forecasts", run_id)
    out = scan_run_partition(spark, f"{root}/forecasts", run_id)
    scored = out.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    write_run_partition(forecast_metrics(scored, by=KEYS), f"{root}/holdout_metrics", run_id)
    return _every_series(out, loaded, catalog).withColumn("run_id", F.lit(run_id))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each sensor's model under a run with an input example, load it, score 30 days."""
    s = _kept_series(spark, tables_dir)
    run_id = _new_run()
    root = fresh_dir(spark, "model_store")
    models = fc.fit_seasonal_trend(s, KEYS, Settings())
    write_run_partition(models, f"{root}/models", run_id)
    example = series.input_example(distinct_clean_lines(spark, tables_dir), KEYS, 5)
    write_run_partition(example.select("sensor_code", "date"), f"{root}/input_example", run_id)
    loaded = scan_run_partition(spark, f"{root}/models", run_id)
    frame = series.future_frame(s, KEYS, HORIZON, "day").where(F.col("is_future")).drop("is_future")
    return fc.predict(loaded, frame, KEYS, include_history=False).withColumn("run_id", F.lit(run_id))


def scheduled_forecast_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each sensor's saved model and write history fit and 30-day forecast to a table."""
    s = _kept_series(spark, tables_dir)
    run_id = _new_run()
    root = fresh_dir(spark, "scoring")
    write_run_partition(fc.fit_seasonal_trend(s, KEYS, Settings()), f"{root}/models", run_id)
    loaded = scan_run_partition(spark, f"{root}/models", run_id)
    frame = join_on_keys(series.future_frame(s, KEYS, HORIZON, "day").drop("is_future"), s, KEYS, how="left", extra=["ds"])
    scored = fc.predict(loaded, frame, KEYS, include_history=True).withColumn("run_id", F.lit(run_id))
    name = sink_table(scored, "scheduled_forecasts", "default", path=f"{root}/forecast_table")
    return spark.table(name)


def fold_metrics(s: DataFrame, path: str) -> DataFrame:
    """Accuracy of both families per series and fold, over 20 folds at horizon 30, written to ``path``."""
    preds = fc.backtest(s, KEYS, fc.ARIMA, HORIZON, FOLDS, periods=PERIODS).unionByName(
        fc.backtest(s, KEYS, fc.SEASONAL_TREND, HORIZON, FOLDS)
    )
    return _saved(fc.backtest_metrics(preds, KEYS), path)


def choose_models(spark: SparkSession, tables_dir: str, root: str, run_id: str) -> tuple[DataFrame, DataFrame, str]:
    """Keep the better family's model of each series under the run, and write its 30-day forecast table.

    Both families are compared on the folds that both completed; ARIMA (the
    baseline) wins ties. The winner is refitted on all history and saved, and
    the saved models make the forecasts. Returns the observed daily series, the
    catalog of all series and the forecast table's name.
    """
    every_day = _saved(daily(spark, tables_dir), f"{root}/daily")
    s, catalog = series.observed(every_day), series.series_catalog(every_day, KEYS)
    scores = fc.family_summary(fold_metrics(s, f"{root}/fold_metrics"), KEYS)
    winner = _saved(fc.best_candidate(scores, KEYS), f"{root}/winners")
    trend = winner.where(F.col("family") == fc.SEASONAL_TREND).select(*KEYS)
    others = join_on_keys(catalog.select(*KEYS), trend.withColumn("_trend", F.lit(True)), KEYS, how="left")
    periods = _period_of_each(others.where(F.col("_trend").isNull()), winner)
    arima_models = fc.fit_arima_periods(s, KEYS, periods, HORIZON, series.MIN_OBS).drop("period", "val_rmse")
    trend_models = fc.fit_seasonal_trend(join_on_keys(s, trend, KEYS), KEYS, Settings())
    write_run_partition(arima_models.unionByName(trend_models), f"{root}/models", run_id)
    models = scan_run_partition(spark, f"{root}/models", run_id)
    frame = series.future_frame(s, KEYS, HORIZON, "day").where(F.col("is_future")).drop("is_future")
    out = _every_series(fc.predict(models, frame, KEYS, include_history=False).drop("y"), models, catalog)
    return s, catalog, sink_table(out, "auto_forecast", "default", path=f"{root}/forecast_table")


def auto_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of ARIMA and seasonal-trend per sensor by backtest RMSE, refitted, 30-day forecast table.

    ``default.auto_forecast`` has every series' status, also of those too short for a model.
    """
    return spark.table(choose_models(spark, tables_dir, fresh_dir(spark, "auto_forecast"), _new_run())[2])
