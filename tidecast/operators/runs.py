"""Run records, model registry and leaderboards folded from tracking events.

Tracking clients send one event per call (``start``, ``tag``, ``param``,
``metric``, ``model``, ``register``, ``end``). Retries repeat an event with
its ``event_id``, so every operator here first keeps one copy per id. All
folds are ordinary aggregations keyed by run; picking "the latest" value uses
``max_by`` over a struct of the ordering columns, which aggregates partially
before the shuffle instead of ranking whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite
from tidecast.operators.series import join_on_keys


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with client retries kept once; copies share their ``event_id``."""
    return events.dropDuplicates(["event_id"])


def _latest(value: Column, *order: Column) -> Column:
    return F.max_by(value, F.struct(*order))


def _latest_map(kind: str, value_col: str) -> Column:
    """Map of key to its latest value among one kind of event, null if none."""
    return F.map_from_entries(
        F.filter(
            F.collect_list(F.when(F.col("kind") == kind, F.struct(F.col("key"), F.col(value_col)))),
            lambda e: e["key"].isNotNull(),
        )
    )


def log_run(events: DataFrame) -> DataFrame:
    """One record per run: name, status, times, tags, parameters and final metrics.

    A repeated tag or parameter key keeps its latest value (``event_ts``, then
    ``event_id``); a metric keeps the value at its highest step, then latest
    time, then larger id. Keys are first reduced to one row per run and key,
    so the maps are built from small groups.
    """
    ev = distinct_events(events)
    keyed = ev.where(F.col("kind").isin("tag", "param", "metric") & F.col("key").isNotNull())
    last_kv = keyed.groupBy("run_id", "kind", "key").agg(
        _latest(F.col("value"), F.col("event_ts"), F.col("event_id")).alias("value"),
        _latest(
            F.col("value_num"), F.coalesce(F.col("step"), F.lit(-(2**62))), F.col("event_ts"), F.col("event_id")
        ).alias("value_num"),
    )
    maps = last_kv.groupBy("run_id").agg(
        _latest_map("tag", "value").alias("tags"),
        _latest_map("param", "value").alias("params"),
        _latest_map("metric", "value_num").alias("metrics"),
    )
    is_start = F.col("kind") == "start"
    is_end = F.col("kind") == "end"
    head = ev.groupBy("run_id").agg(
        F.min("experiment_id").alias("experiment_id"),
        F.min_by(F.when(is_start, F.col("value")), F.when(is_start, F.struct("event_ts", "event_id"))).alias("run_name"),
        F.min(F.when(is_start, F.col("event_ts"))).alias("start_time"),
        F.max_by(F.when(is_end, F.col("value")), F.when(is_end, F.struct("event_ts", "event_id"))).alias("status"),
        F.max(F.when(is_end, F.col("event_ts"))).alias("end_time"),
    )
    empty_s = F.create_map().cast("map<string,string>")
    empty_d = F.create_map().cast("map<string,double>")
    return head.join(maps, on="run_id", how="left").select(
        "run_id",
        "experiment_id",
        "run_name",
        "status",
        "start_time",
        "end_time",
        F.coalesce("tags", empty_s).alias("tags"),
        F.coalesce("params", empty_s).alias("params"),
        F.coalesce("metrics", empty_d).alias("metrics"),
    )


def registrations(events: DataFrame) -> DataFrame:
    """Each run's earliest registration of each model name."""
    reg = distinct_events(events).where((F.col("kind") == "register") & (F.col("key") == "model_name"))
    return reg.groupBy(F.col("value").alias("model_name"), "run_id").agg(
        F.min("event_ts").alias("registered_at")
    )


def model_versions(events: DataFrame) -> DataFrame:
    """Versions 1, 2, ... of each model name in registration order (ties: smaller run).

    One row per name and run. A name's first registration creates it. The
    window runs over one name's registrations, which are few per name.
    """
    w = Window.partitionBy("model_name").orderBy("registered_at", "run_id")
    return registrations(events).select(
        "model_name", F.row_number().over(w).cast("int").alias("version"), "run_id", "registered_at"
    )


def new_versions(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Registrations that ``registry`` lacks, numbered on from each name's highest version in it.

    Appending the result to the registry keeps all earlier numbers, also when a
    registration arrives late, and adds nothing for events seen before.
    """
    seen, found = registry.alias("seen"), registrations(events).alias("found")
    fresh = found.join(seen, [F.col(f"found.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in ("model_name", "run_id")], "left_anti")
    highest = registry.groupBy("model_name").agg(F.max("version").alias("_last"))
    w = Window.partitionBy("model_name").orderBy("registered_at", "run_id")
    number = (F.coalesce("_last", F.lit(0)) + F.row_number().over(w)).cast("int")
    return join_on_keys(fresh, highest, ["model_name"], how="left").select("model_name", number.alias("version"), "run_id", "registered_at")


def latest_model_version(events: DataFrame) -> DataFrame:
    """The highest version of each model name with the run that produced it."""
    v = model_versions(events)
    return v.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "registered_at"), F.col("version")).alias("_v")
    ).select("model_name", "_v.version", "_v.run_id", "_v.registered_at")


def run_status(events: DataFrame) -> DataFrame:
    """Per run: the value of its latest ``end`` event, null if it never ended."""
    is_end = F.col("kind") == "end"
    return events.groupBy("run_id").agg(
        F.max_by(F.when(is_end, F.col("value")), F.when(is_end, F.struct("event_ts", "event_id"))).alias("status")
    )


def final_metric(events: DataFrame, key: str) -> DataFrame:
    """Per run, the value of metric ``key`` at its highest step, then latest time and id."""
    m = events.where((F.col("kind") == "metric") & (F.col("key") == key))
    return m.groupBy("run_id").agg(
        _latest(
            F.col("value_num"), F.coalesce(F.col("step"), F.lit(-(2**62))), F.col("event_ts"), F.col("event_id")
        ).alias("value")
    )


def validation_rmse(events: DataFrame) -> DataFrame:
    """The last finite validation error that each run logged: ``run_id, val_rmse``."""
    finite = distinct_events(events).where(is_finite(F.col("value_num")))
    return final_metric(finite, "val_rmse").withColumnRenamed("value", "val_rmse")


def new_champions(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Versions that ``registry`` lacks, each with the best version of its name up to it.

    ``registry`` has the columns of the result. The version with the lowest
    validation error is the champion, the older one on ties; there is none while
    no version has an error. Rows already in the registry never change.
    """
    named = events.where((F.col("kind") != "register") | F.col("value").isNotNull())
    fresh = new_versions(named, registry).join(validation_rmse(events), "run_id", "left")
    known = ["model_name", "version", "run_id", "val_rmse"]
    every = registry.select(*known, F.lit(False).alias("_new")).union(fresh.select(*known, F.lit(True)))
    scored = F.when(F.col("val_rmse").isNotNull(), F.struct("val_rmse", "version"))
    best = F.min(scored).over(Window.partitionBy("model_name").orderBy("version"))
    rows = every.withColumn("champion_version", best["version"]).where("_new")
    return rows.select(*known, "champion_version", F.coalesce(F.col("champion_version") == F.col("version"), F.lit(False)).alias("promoted"))


def model_leaderboard(events: DataFrame, experiments: DataFrame, metric: str = "val_rmse") -> DataFrame:
    """Finished runs of live experiments ranked within experiment by a logged metric.

    ``rank`` is one plus the number of runs with a smaller value (ties share
    a rank).
    """
    ev = distinct_events(events)
    finished = run_status(ev).where(F.col("status") == "FINISHED").select("run_id")
    exp_of_run = ev.groupBy("run_id").agg(F.min("experiment_id").alias("experiment_id"))
    val = final_metric(ev, metric).where(F.col("value").isNotNull())
    live = experiments.where(F.col("lifecycle") != "deleted").select("experiment_id", "experiment_path")
    runs = (
        val.join(finished, "run_id")
        .join(exp_of_run, "run_id")
        .join(live, "experiment_id")
        .select("experiment_id", "experiment_path", "run_id", F.col("value").alias(metric))
    )
    w = Window.partitionBy("experiment_id").orderBy(F.col(metric))
    return runs.select("experiment_path", "run_id", metric, F.rank().over(w).cast("int").alias("rank"))


def forecast_run_audit(events: DataFrame, forecast_log: DataFrame, run_suffix: str = "_weekly") -> DataFrame:
    """Each scheduled forecast run's status beside what it wrote.

    Runs are those whose earliest ``start`` event names them ``*<suffix>``.
    ``rows`` counts written rows, ``distinct_rows`` rows with identical
    repeats once, ``sensors`` distinct sensors; all zero when it wrote nothing.
    """
    ev = distinct_events(events)
    is_start = F.col("kind") == "start"
    runs = ev.groupBy("run_id").agg(
        F.min_by(F.when(is_start, F.col("value")), F.when(is_start, F.struct("event_ts", "event_id"))).alias("run_name"),
        F.max_by(
            F.when(F.col("kind") == "end", F.col("value")), F.when(F.col("kind") == "end", F.struct("event_ts", "event_id"))
        ).alias("status"),
    ).where(F.col("run_name").endswith(run_suffix))
    per_row = forecast_log.groupBy(*forecast_log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    written = per_row.groupBy("run_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("sensor_code").alias("sensors"),
    )
    zero = F.lit(0).cast("bigint")
    out = runs.join(written, "run_id", "left")
    return out.select(
        "run_id",
        "status",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("distinct_rows"), zero).alias("distinct_rows"),
        F.coalesce(F.col("sensors"), zero).alias("sensors"),
        (F.coalesce(F.col("rows").cast("bigint"), zero) > F.coalesce(F.col("distinct_rows"), zero)).alias("written_twice"),
    )
