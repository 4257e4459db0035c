"""Jobs that compare, tune, refit and reload the models of each sensor.

They keep scores, models and forecasts under a run in the shared work folder,
and answer with one row for every series, also for those too short for a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidecast.functions.cleaning import is_finite
from tidecast.models.seasonal_trend import Settings
from tidecast.operators import evaluate, series, trials
from tidecast.operators import forecasting as fc
from tidecast.operators.series import MIN_OBS, join_on_keys
from tidecast.operators.tuning import tune
from tidecast.plans.common import KEYS, daily
from tidecast.plans.model_jobs import HORIZON, PERIODS, _new_run, _saved, _with_caps, choose_models, fold_metrics
from tidecast.sources.io import fresh_dir, scan_run_partition, sink_table, table, write_run_partition

BUDGET = 20


def _holdout_sizes(catalog: DataFrame) -> DataFrame:
    """Each series' status with the sizes of its training part and of its holdout."""
    test = F.least("n_obs", F.lit(HORIZON))
    return catalog.select(*KEYS, "status", (F.col("n_obs") - test).cast("bigint").alias("train_rows"), test.cast("bigint").alias("test_rows"))


def _long_enough(s: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_on_keys(s, catalog.where(F.col("status") == "ok").select(*KEYS), KEYS)


def _holdout_rmse(models: DataFrame, test: DataFrame, name: str) -> DataFrame:
    scored = fc.predict(models, test.select(*KEYS, "ds", "y"), KEYS, include_history=False)
    return evaluate.rmse(scored, KEYS).select(*KEYS, F.col("rmse").alias(name))


def backtest_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold metrics per sensor and family, and which family they choose for the forecast.

    Only folds that both families completed are averaged. The one-call forecast
    picks each sensor's family by the same scores.
    """
    root = fresh_dir(spark, "validation")
    every_day = _saved(daily(spark, tables_dir), f"{root}/daily")
    metrics = fold_metrics(series.observed(every_day), f"{root}/fold_metrics")
    scores = _saved(fc.family_summary(metrics, KEYS), f"{root}/scores")
    n_families = F.count("family").over(Window.partitionBy(*KEYS))
    scores = scores.withColumn("scored_folds", F.when(n_families == len(fc.FAMILIES), F.col("folds")).otherwise(0)).drop("folds")
    best = fc.best_candidate(scores.where("scored_folds > 0 and val_rmse is not null"), KEYS).select(*KEYS, F.col("family").alias("_best"))
    laid_out = metrics.groupBy(*KEYS).agg(F.countDistinct("fold").alias("folds"))
    rows = series.series_catalog(every_day, KEYS).select(*KEYS, F.explode(F.array(*map(F.lit, fc.FAMILIES))).alias("family"))
    rows = join_on_keys(join_on_keys(rows, laid_out, KEYS, how="left"), best, KEYS, how="left")
    rows = join_on_keys(rows, scores, [*KEYS, "family"], how="left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("folds", "scored_folds")]
    means = [F.when(F.col("scored_folds") > 0, F.col(f"val_{m}")).alias(m) for m in evaluate.METRICS]
    return rows.select(*KEYS, "family", *counts, *means, F.coalesce(F.col("family") == F.col("_best"), F.lit(False)).alias("chosen"))


def best_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the model that the one-call forecast kept for each series; its history and the next 30 days."""
    root, run_id = fresh_dir(spark, "auto_forecast"), _new_run()
    s, catalog, _ = choose_models(spark, tables_dir, root, run_id)
    models = scan_run_partition(spark, f"{root}/models", run_id)
    frame = join_on_keys(series.future_frame(s, KEYS, HORIZON, "day").drop("is_future"), s, KEYS, how="left", extra=["ds"])
    out = join_on_keys(fc.predict(models, frame, KEYS), catalog.select(*KEYS, "status"), KEYS)
    return out.select(*KEYS, "ds", F.col("y").isNull().alias("is_future"), "status", "family", "y", "yhat", "yhat_lower", "yhat_upper")


def beat_baseline_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train an ARIMA and a tuned trend-seasonality model on the same rows; the better one on the holdout is kept.

    The run keeps both scores with the best settings, each winner refitted on all
    rows, and ``default.beat_baseline_forecast``, the 30 days that the saved
    models forecast. The baseline wins ties.
    """
    root, run_id = fresh_dir(spark, "beat_baseline"), _new_run()
    every_day = _saved(daily(spark, tables_dir), f"{root}/daily")
    catalog = series.series_catalog(every_day, KEYS)
    s = _saved(_with_caps(spark, tables_dir, _long_enough(series.observed(every_day), catalog)), f"{root}/series")
    split = series.holdout_split(s, KEYS, HORIZON)
    baseline = fc.fit_arima(split.where("not is_test"), KEYS, PERIODS, HORIZON, MIN_OBS - HORIZON)
    tried = tune(s, KEYS, f"{root}/search", max_evals=BUDGET, horizon=HORIZON, seed=0)
    best = trials.best_trial(tried, by=KEYS).select(*KEYS, F.col("loss").alias("tuned_rmse"), *trials.PARAMETERS)
    scores = join_on_keys(_holdout_sizes(catalog), _holdout_rmse(baseline, split.where("is_test"), "baseline_rmse"), KEYS, how="left")
    scores = join_on_keys(scores, best, KEYS, how="left")
    better = F.coalesce(F.col("tuned_rmse") < F.col("baseline_rmse"), F.lit(False))
    winner = F.when(F.col("status") == "ok", F.when(better, fc.SEASONAL_TREND).otherwise(fc.ARIMA))
    write_run_partition(scores.withColumn("winner", winner), f"{root}/scores", run_id)
    scores = scan_run_partition(spark, f"{root}/scores", run_id)
    by_arima = join_on_keys(s, scores.where(F.col("winner") == fc.ARIMA).select(*KEYS), KEYS)
    tuned = scores.where(F.col("winner") == fc.SEASONAL_TREND).select(*KEYS, *trials.PARAMETERS)
    models = fc.fit_arima(by_arima, KEYS, PERIODS, HORIZON).unionByName(fc.fit_with_settings(join_on_keys(s, tuned.select(*KEYS), KEYS), tuned, KEYS))
    write_run_partition(models, f"{root}/models", run_id)
    ahead = series.future_frame(s, KEYS, HORIZON, "day").where("is_future").drop("is_future")
    forecast = fc.predict(scan_run_partition(spark, f"{root}/models", run_id), ahead, KEYS, include_history=False)
    sink_table(forecast.drop("y"), "beat_baseline_forecast", "default", path=f"{root}/forecast_table")
    return scores.select(*KEYS, "status", "train_rows", "test_rows", "baseline_rmse", "tuned_rmse", "winner")


def refit_best_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit each tuned series with the best settings of its latest tuning run, score it on the holdout and save it."""
    root, run_id = fresh_dir(spark, "refits"), _new_run()
    done = trials.finished(trials.distinct_trials(table(spark, tables_dir, "tuning_trials"))).where(is_finite(F.col("loss")))
    latest = done.groupBy(*KEYS).agg(F.max(F.struct("finished_at", "parent_run_id")).alias("_r")).select(*KEYS, "_r.parent_run_id")
    best = trials.best_trial(join_on_keys(done, latest, [*KEYS, "parent_run_id"]), by=KEYS).select(*KEYS, "parent_run_id", "trial_no", *trials.PARAMETERS)
    best = _saved(best, f"{root}/settings")
    every_day = _saved(join_on_keys(daily(spark, tables_dir), best.select(*KEYS), KEYS), f"{root}/daily")
    catalog = series.series_catalog(every_day, KEYS)
    split = series.holdout_split(_with_caps(spark, tables_dir, _long_enough(series.observed(every_day), catalog)), KEYS, HORIZON)
    write_run_partition(fc.fit_with_settings(split.where("not is_test"), best, KEYS), f"{root}/models", run_id)
    scores = _holdout_rmse(scan_run_partition(spark, f"{root}/models", run_id), split.where("is_test"), "rmse")
    rows = join_on_keys(join_on_keys(best, _holdout_sizes(catalog), KEYS, how="left"), scores, KEYS, how="left")
    scored = F.coalesce(is_finite(F.col("rmse")), F.lit(False))
    status = F.when(F.coalesce("status", F.lit("too_short")) == "too_short", "too_short").when(scored, "ok").otherwise("failed")
    sizes = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_rows", "test_rows")]
    rows = rows.select(*KEYS, "parent_run_id", "trial_no", *trials.PARAMETERS, *sizes, status.alias("status"), F.when(scored, F.col("rmse")).alias("rmse"))
    write_run_partition(rows, f"{root}/scores", run_id)
    return scan_run_partition(spark, f"{root}/scores", run_id)


def weekday_share(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, the share of the variance of ``y`` that its weekday means explain; null if ``y`` never varies."""
    of_day = F.avg("y").over(Window.partitionBy(*keys, F.dayofweek("ds")))
    share = F.when(F.min("y") < F.max("y"), F.var_pop("_of_day") / F.var_pop("y"))
    return rows.withColumn("_of_day", of_day).groupBy(*keys).agg(share.alias("weekday_share"))


def tune_planted_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the chamber sensors and show beside each weekly pattern whether the search prefers weekly seasonality.

    The trials table stays in the work folder.
    """
    root = fresh_dir(spark, "chamber_tuning")
    s = _saved(series.observed(series.mean_by_time(table(spark, tables_dir, "chamber_series"), KEYS, "ds", "y")), f"{root}/series")
    catalog = series.series_catalog(s, KEYS)
    tried = tune(_long_enough(s, catalog), KEYS, f"{root}/search", max_evals=BUDGET, horizon=HORIZON, seed=0)
    flat = F.when(F.col("weekly_seasonality") == "false", F.col("loss"))
    counts = tried.groupBy(*KEYS).agg(F.count("*").alias("trials"), F.min(flat).alias("loss_without_weekly"))
    best = trials.best_trial(tried, by=KEYS).select(*KEYS, "growth", "weekly_seasonality", "loss")
    rows = _holdout_sizes(catalog).drop("status")
    for more in (weekday_share(series.holdout_split(s, KEYS, HORIZON).where("not is_test"), KEYS), counts, best):
        rows = join_on_keys(rows, more, KEYS, how="left")
    return rows.select(*KEYS, "train_rows", "test_rows", "weekday_share", F.coalesce("trials", F.lit(0)).cast("bigint").alias("trials"), "growth", "weekly_seasonality", "loss", "loss_without_weekly")


def forecast_one_series(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fitted history and 30 further days of export lines that are one series, or one per value of ``keys``."""
    k = list(keys)
    s = series.observed(series.daily_series(lines, k))
    frame = join_on_keys(series.future_frame(s, k, HORIZON, "day").drop("is_future"), s, k, how="left", extra=["ds"])
    out = fc.predict(fc.fit_seasonal_trend(s, k), frame, k)
    return out.select(*k, "ds", F.col("y").isNull().alias("is_future"), "y", "yhat", "yhat_lower", "yhat_upper")


def series_with_numbers(lines: DataFrame) -> DataFrame:
    """The series for which export lines bring a dated number; tasks reduce their lines to series before the shuffle."""
    counts = F.col("date").isNotNull() & is_finite(F.col("measurement"))
    return series.clean_lines(lines.select(*KEYS, "obs_date", "obs_value")).where(counts).select(*KEYS).distinct()


def refit_changed(lines: DataFrame, new: DataFrame, models_path: str, load: str) -> None:
    """Fit the series that a load of export lines changed and keep their models as that load's.

    ``lines`` are all lines so far and ``new`` those of the load. Only series to
    which it brought a dated number are fitted; the saved models of the others
    stay as they are. Loads are named in ascending order, and repeating one
    writes its own models again.
    """
    every_day = _saved(series.daily_series(lines, KEYS), f"{fresh_dir(lines.sparkSession, 'refit_series')}/daily")
    changed = join_on_keys(_long_enough(series.observed(every_day), series.series_catalog(every_day, KEYS)), series_with_numbers(new), KEYS)
    write_run_partition(fc.fit_seasonal_trend(changed, KEYS, Settings()), models_path, load)


def kept_models(lines: DataFrame, models_path: str, load: str) -> DataFrame:
    """Every series with its model's version after ``load``, whether that load refitted it, and its next day's forecast."""
    schema = StructType([*(lines.schema[k] for k in KEYS), *fc.MODEL_FIELDS, StructField("run_id", StringType())])
    stored = lines.sparkSession.read.schema(schema).parquet(models_path).where(F.col("run_id") <= load)
    latest = stored.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("model_version"), F.max(F.col("run_id") == load).alias("refitted"), F.max_by(F.struct(*fc.MODEL_COLUMNS), "run_id").alias("_m")
    )
    catalog = series.series_catalog(series.daily_series(lines, KEYS), KEYS).select(*KEYS, "n_obs", F.col("ds_max").alias("last_ds"))
    catalog = _saved(catalog, f"{fresh_dir(lines.sparkSession, 'kept_models')}/catalog")
    next_day = catalog.where("last_ds is not null").select(*KEYS, F.date_add("last_ds", 1).alias("ds"))
    ahead = fc.predict(latest.select(*KEYS, "_m.*"), next_day, KEYS).select(*KEYS, F.col("yhat").alias("next_yhat"))
    rows = join_on_keys(join_on_keys(catalog, latest.drop("_m"), KEYS, how="left"), ahead, KEYS, how="left")
    return rows.select(*KEYS, "n_obs", "last_ds", F.coalesce("refitted", F.lit(False)).alias("refitted"), F.coalesce("model_version", F.lit(0)).alias("model_version"), "next_yhat")
