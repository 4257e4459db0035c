"""Jobs over tracking events and tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import runs, trials
from tidecast.sources.io import fresh_dir, table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "run_events")


def _trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials.distinct_trials(table(spark, tables_dir, "tuning_trials"))


def log_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold events into run records and store them partitioned by run."""
    root = fresh_dir(spark, "runs")
    records = runs.log_run(_events(spark, tables_dir))
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )
    stored = spark.read.parquet(root)
    return stored.select(*records.columns)


def register_versions(events: DataFrame, path: str) -> DataFrame:
    """Append the versions that the registry at ``path`` lacks, and read it; an absent registry starts empty."""
    spark = events.sparkSession
    schema = "model_name string, version int, run_id string, registered_at timestamp"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    runs.new_versions(events, spark.read.schema(schema).parquet(path)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all model names, registered in a new registry."""
    return register_versions(_events(spark, tables_dir), fresh_dir(spark, "model_registry"))


def register_champions(events: DataFrame, path: str) -> DataFrame:
    """Append new versions with their champion to the registry at ``path``, and read it; an absent one starts empty."""
    spark = events.sparkSession
    schema = "model_name string, version int, run_id string, val_rmse double, champion_version int, promoted boolean"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    runs.new_champions(events, spark.read.schema(schema).parquet(path)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def champion_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each registration the best version of its model name so far, in a new registry."""
    return register_champions(_events(spark, tables_dir), fresh_dir(spark, "champions"))


def latest_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.latest_model_version(_events(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.model_leaderboard(_events(spark, tables_dir), table(spark, tables_dir, "experiments"))


def forecast_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.forecast_run_audit(_events(spark, tables_dir), table(spark, tables_dir, "forecast_log"))


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = trials.best_trial(_trials(spark, tables_dir))
    return best.select("parent_run_id", "sensor_code", "trial_no", *trials.PARAMETERS, "loss")


def trial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials.trial_summary(_trials(spark, tables_dir))


def tpe_choice_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials.choice_scores(_trials(spark, tables_dir))


# Equivalent statements in DuckDB SQL over the same tables, used by the tests.

TRIAL_SUMMARY_SQL = """
SELECT parent_run_id, sensor_code, count(DISTINCT trial_no) AS trials,
       count(DISTINCT CASE WHEN status = 'fail' THEN trial_no END) AS failed,
       min(loss) AS best_loss, min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM (SELECT DISTINCT * FROM tuning_trials)
GROUP BY parent_run_id, sensor_code
"""

BEST_TRIAL_SQL = """
SELECT parent_run_id, sensor_code, trial_no, seasonality_mode, growth, yearly_seasonality, weekly_seasonality,
       daily_seasonality, loss
FROM (SELECT *, row_number() OVER (PARTITION BY parent_run_id, sensor_code ORDER BY loss, trial_no) AS rn
      FROM (SELECT DISTINCT * FROM tuning_trials) WHERE status = 'ok' AND loss IS NOT NULL)
WHERE rn = 1
"""

DISTINCT_EVENTS_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts) AS _c FROM run_events) WHERE _c = 1"

MODEL_VERSIONS_SQL = f"""
WITH firsts AS (
  SELECT value AS model_name, run_id, min(event_ts) AS registered_at
  FROM ({DISTINCT_EVENTS_SQL}) WHERE kind = 'register' AND key = 'model_name' GROUP BY value, run_id)
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY registered_at, run_id) AS INTEGER) AS version,
       run_id, registered_at
FROM firsts
"""

VALIDATION_RMSE_SQL = f"""
SELECT run_id, value_num AS val_rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC NULLS LAST, event_ts DESC, event_id DESC) AS rn
  FROM ({DISTINCT_EVENTS_SQL}) WHERE kind = 'metric' AND key = 'val_rmse' AND isfinite(value_num))
WHERE rn = 1
"""

CHAMPION_VERSIONS_SQL = f"""
WITH v AS (SELECT model_name, version, run_id, val_rmse FROM ({MODEL_VERSIONS_SQL}) LEFT JOIN ({VALIDATION_RMSE_SQL}) USING (run_id)
           WHERE model_name IS NOT NULL),
c AS (SELECT *, (SELECT o.version FROM v o WHERE o.model_name = v.model_name AND o.version <= v.version AND o.val_rmse IS NOT NULL
                 ORDER BY o.val_rmse, o.version LIMIT 1) AS champion_version FROM v)
SELECT *, coalesce(champion_version = version, false) AS promoted FROM c
"""

LATEST_MODEL_VERSION_SQL = f"""
SELECT model_name, version, run_id, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rn FROM ({MODEL_VERSIONS_SQL}))
WHERE rn = 1
"""

FORECAST_RUN_AUDIT_SQL = f"""
WITH ev AS ({DISTINCT_EVENTS_SQL}),
weekly AS (SELECT run_id FROM ev WHERE kind = 'start' GROUP BY run_id HAVING ends_with(arg_min(value, event_ts), '_weekly')),
status AS (SELECT run_id, arg_max(value, event_ts) AS status FROM ev WHERE kind = 'end' GROUP BY run_id),
written AS (SELECT run_id, count(*) AS rows, count(DISTINCT sensor_code) AS sensors FROM forecast_log GROUP BY run_id),
distinct_written AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM forecast_log) GROUP BY run_id)
SELECT w.run_id, s.status, coalesce(r.rows, 0) AS rows, coalesce(d.distinct_rows, 0) AS distinct_rows,
       coalesce(r.sensors, 0) AS sensors, coalesce(r.rows, 0) > coalesce(d.distinct_rows, 0) AS written_twice
FROM weekly w LEFT JOIN status s USING (run_id) LEFT JOIN written r USING (run_id) LEFT JOIN distinct_written d USING (run_id)
"""

MODEL_LEADERBOARD_SQL = f"""
WITH ev AS ({DISTINCT_EVENTS_SQL}),
finished AS (SELECT run_id, arg_max(value, event_ts) AS status, any_value(experiment_id) AS experiment_id
             FROM ev WHERE kind = 'end' GROUP BY run_id),
metric AS (SELECT run_id, value_num AS val_rmse FROM (
             SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC, event_ts DESC, event_id DESC) AS rn
             FROM ev WHERE kind = 'metric' AND key = 'val_rmse') WHERE rn = 1 AND value_num IS NOT NULL),
counted AS (SELECT e.experiment_path, f.run_id, m.val_rmse
            FROM finished f JOIN metric m USING (run_id) JOIN experiments e ON e.experiment_id = f.experiment_id
            WHERE f.status = 'FINISHED' AND e.lifecycle <> 'deleted')
SELECT experiment_path, run_id, val_rmse,
       CAST(rank() OVER (PARTITION BY experiment_path ORDER BY val_rmse) AS INTEGER) AS rank
FROM counted
"""

TPE_CHOICE_SCORES_SQL = """
WITH fin AS (SELECT * FROM (SELECT DISTINCT * FROM tuning_trials) WHERE status = 'ok' AND loss IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id, sensor_code ORDER BY loss, trial_no) AS rn,
                  count(*) OVER (PARTITION BY parent_run_id, sensor_code) AS n FROM fin),
labelled AS (SELECT *, rn <= ceil(n / 4) AS good FROM ranked),
groups AS (SELECT parent_run_id, sensor_code, ceil(max(n) / 4) AS g, max(n) - ceil(max(n) / 4) AS o
           FROM ranked GROUP BY parent_run_id, sensor_code),
choices(parameter, choice) AS (VALUES
  ('seasonality_mode', 'multiplicative'), ('seasonality_mode', 'additive'),
  ('growth', 'linear'), ('growth', 'logistic'), ('growth', 'flat'),
  ('yearly_seasonality', 'false'), ('yearly_seasonality', 'true'), ('yearly_seasonality', '6'),
  ('yearly_seasonality', '8'), ('yearly_seasonality', '10'), ('yearly_seasonality', '12'),
  ('weekly_seasonality', 'false'), ('weekly_seasonality', 'true'), ('weekly_seasonality', '1'),
  ('weekly_seasonality', '3'), ('weekly_seasonality', '7'),
  ('daily_seasonality', 'false'), ('daily_seasonality', 'true')),
k AS (SELECT parameter, count(*) AS k FROM choices GROUP BY parameter),
long AS (SELECT parent_run_id, sensor_code, good, parameter, choice FROM (
           UNPIVOT labelled ON seasonality_mode, growth, yearly_seasonality, weekly_seasonality, daily_seasonality
           INTO NAME parameter VALUE choice)),
counts AS (
  SELECT gr.parent_run_id, gr.sensor_code, c.parameter, c.choice, gr.g, gr.o, k.k,
         count(l.good) FILTER (WHERE l.good) AS good_count, count(l.good) FILTER (WHERE NOT l.good) AS other_count
  FROM groups gr CROSS JOIN choices c JOIN k USING (parameter)
  LEFT JOIN long l ON l.parent_run_id IS NOT DISTINCT FROM gr.parent_run_id
                  AND l.sensor_code IS NOT DISTINCT FROM gr.sensor_code
                  AND l.parameter = c.parameter AND l.choice = c.choice
  GROUP BY ALL)
SELECT parent_run_id, sensor_code, parameter, choice, good_count, other_count,
       ln((good_count + 1) / (g + k)) - ln((other_count + 1) / (o + k)) AS score
FROM counts
"""
