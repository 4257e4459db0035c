"""Structured Streaming pipelines over the raw exports and the telemetry feed.

Each pipeline takes a streaming DataFrame, a target folder and a checkpoint
folder, runs to the end of the available input (``availableNow``) and
returns the target as a batch DataFrame. Progress lives in the checkpoint,
so a stopped or failed query restarts where it left off.

Two kinds of sink are used:

* a file sink in append mode, which commits every micro-batch exactly once
  through its metadata log (clean lines);
* a batch log written by ``foreachBatch``: batch ``b`` writes only folder
  ``batch=b`` with dynamic partition overwrite, so a batch replayed after a
  restart rewrites the same folder with the same rows and nothing is counted
  twice. The current table is resolved from the log when read.

De-duplication keeps what it has seen in the streaming state store
(partitioned by id, checkpointed with the query): the line ids for clean
lines, those of alerts for alerts, and the earliest arrival and value per
message id for telemetry. It never re-reads the target, so each batch costs
in proportion to the batch. Only running accuracy drops copies from its log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_finite
from tidecast.operators.feed import first_arrivals, utc_hour
from tidecast.operators.series import LINE_ID, clean_lines, join_on_keys

BATCH = "batch"
LATENESS_HOURS = 48


def run_available(writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a stream writer over all available input, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as folder ``batch=<id>`` of a batch log (idempotent)."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(root)
    )


def read_log(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """A batch log; with a schema, one that has no batch yet is empty."""
    if schema is None:
        return spark.read.parquet(root)
    spark.createDataFrame([], schema).write.mode("append").parquet(root)
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(root)


def latest_per_key(log: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key from the highest batch that wrote it."""
    payload = [c for c in columns if c not in key]
    best = log.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col(BATCH)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


# ------------------------------------------------------------ export lines

CLEAN_COLUMNS = ["source_file", "line_no", "sensor_code", "date", "measurement", "remarks", "ingested_at"]


def ingest_lines(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append cleaned export lines to ``target``, each line once.

    Copies of a line share ``source_file, line_no`` and every other field, so
    keeping whichever copy the state store sees first is exact.
    """
    cleaned = clean_lines(lines.dropDuplicates(list(LINE_ID))).select(*CLEAN_COLUMNS)
    run_available(cleaned.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return lines.sparkSession.read.parquet(target)


def upsert_lines(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the daily table keyed by sensor and date current; the latest loaded line wins."""
    from tidecast.plans.table_jobs import clean_series_table, merge_clean_lines

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_clean_lines(clean_lines(batch), target, batch_id)

    run_available(lines.writeStream.foreachBatch(merge), checkpoint)
    return clean_series_table(lines.sparkSession, target)


def forecast_accuracy(lines: DataFrame, forecasts: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Running accuracy per sensor and family as actuals stream in.

    Each batch adds its lines to a log, then recomputes the accuracy of the
    sensors it touched (their daily means joined to the stored forecasts) and
    logs it; the current accuracy of a sensor and family is the one from the
    latest batch that touched it. Copies of a line are dropped when the log is
    read, so no state is kept. ``forecasts`` is a static ``sensor_code, family,
    ds, yhat`` table.
    """
    spark = lines.sparkSession
    lines_root, acc_root = f"{target}/lines", f"{target}/accuracy"
    usable = F.col("date").isNotNull() & is_finite(F.col("measurement"))
    values = clean_lines(lines).where(usable).select(*LINE_ID, "sensor_code", F.col("date").alias("ds"), F.col("measurement").alias("y"))
    schema = ", ".join(f"{name} {kind}" for name, kind in values.dtypes)

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, lines_root, batch_id)
        known = read_log(spark, lines_root, schema).where(F.col(BATCH) <= batch_id)
        if batch_id:  # the first batch has all lines so far
            touched = read_log(spark, lines_root, schema).where(F.col(BATCH) == batch_id).select("sensor_code").distinct()
            known = known.join(touched, known["sensor_code"].eqNullSafe(touched["sensor_code"]), "left_semi")
        daily = known.drop(BATCH).distinct().groupBy("sensor_code", "ds").agg(F.avg("y").alias("y")).where(is_finite(F.col("y")))
        e = F.col("y") - F.col("yhat")
        acc = (
            forecasts.join(daily, on=["sensor_code", "ds"])
            .groupBy("sensor_code", "family")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sqrt(F.avg(e * e)).alias("rmse"),
                F.avg(F.abs(e)).alias("mae"),
                F.max("ds").alias("last_ds"),
            )
        )
        write_batch(acc, acc_root, batch_id)

    run_available(values.writeStream.foreachBatch(update), checkpoint)
    return latest_per_key(read_log(spark, acc_root), ["sensor_code", "family"], ["n", "rmse", "mae", "last_ds"])


def forecasts_in_force(forecasts: DataFrame) -> DataFrame:
    """Usable forecasts with the time ``until`` which none newer replaces them, null for the newest.

    A forecast replaces those of the same series, family and date that were made
    before it, or at the same time by a run of smaller name. One that is replaced
    at once is never in force.
    """
    usable = is_finite(F.col("yhat")) & is_finite(F.col("yhat_lower")) & is_finite(F.col("yhat_upper")) & F.col("made_at").isNotNull()
    newer = Window.partitionBy("sensor_code", "ds", "family").orderBy("made_at", "run_id")
    return forecasts.where(usable).withColumn("until", F.lead("made_at").over(newer)).where("until is null or until > made_at")


def reading_alerts(lines: DataFrame, in_force: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append to ``target`` each line whose value lies outside the interval of the forecast in force when it arrived.

    ``in_force`` is a static table made by :func:`forecasts_in_force`. A line is
    matched by series, date and time of arrival, one forecast per family, so its
    alerts don't depend on what else is in its batch. Copies of a line raise equal
    alerts, of which the first is kept: the state holds the alerts, not all lines.
    """
    fresh = clean_lines(lines).where(F.col("date").isNotNull() & is_finite(F.col("measurement")))
    fresh = fresh.select(*LINE_ID, F.col("sensor_code").alias("_sensor"), "date", F.col("measurement").alias("y"), "ingested_at")
    at = F.col("ingested_at")
    same = (F.col("_sensor") == F.col("sensor_code")) & (F.col("date") == F.col("ds"))
    current = (F.col("made_at") <= at) & (F.col("until").isNull() | (at < F.col("until")))
    alerts = fresh.join(in_force, same & current).where("y < yhat_lower or y > yhat_upper").select(
        *LINE_ID, "family", "sensor_code", "ds", "y", "ingested_at", "run_id", "yhat", "yhat_lower", "yhat_upper"
    ).dropDuplicates([*LINE_ID, "family"])
    run_available(alerts.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return lines.sparkSession.read.schema(alerts.schema).parquet(target)


# -------------------------------------------------------------- telemetry

MESSAGE_COLUMNS = ["message_id", "sensor_id", "seq", "event_ts", "value", "arrived_at"]
MESSAGE_SCHEMA = "message_id bigint, sensor_id bigint, seq bigint, event_ts timestamp, value double, arrived_at timestamp"
HOUR_SCHEMA = "sensor_id bigint, hour timestamp, n bigint, y double"


def dedupe_messages(feed: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Each message once, with its earliest arrival.

    A streaming aggregate by ``message_id`` keeps the earliest arrival seen
    so far in its state; each batch logs the messages it changed, and the
    table holds the latest logged row per message, so a copy arriving later
    changes nothing.
    """
    run_available(_message_updates(feed, target), checkpoint)
    current = latest_per_key(read_log(feed.sparkSession, target), ["message_id"], MESSAGE_COLUMNS)
    return current.select(*MESSAGE_COLUMNS)


def _message_updates(feed: DataFrame, target: str):
    """Stream writer logging, per batch, the messages whose aggregate changed."""
    agg = first_arrivals(feed)

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return agg.writeStream.outputMode("update").foreachBatch(log)


def counts_within_lateness(hours: int = LATENESS_HOURS) -> Column:
    """A copy counts if it arrived at most ``hours`` after its hour ended."""
    closes = F.timestamp_add("HOUR", F.lit(hours + 1), utc_hour(F.col("event_ts")))
    return F.col("arrived_at") <= closes


def hourly_series(feed: DataFrame, target: str, checkpoint: str, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Hourly count and mean value per sensor from messages within the lateness limit.

    Copies arriving after the limit are dropped first; a message counts if
    any copy is left, which is exactly when its earliest arrival is within
    the limit. The remaining copies are folded per message as in
    :func:`dedupe_messages`. When all available input is read,
    :func:`append_hours` adds the hours that it changed to the hourly table,
    which is all that readers of the table need.
    """
    messages, hours = f"{target}/messages", f"{target}/hours"
    run_available(_message_updates(feed.where(counts_within_lateness(lateness_hours)), messages), checkpoint)
    append_hours(feed.sparkSession, messages, hours)
    table = latest_per_key(read_log(feed.sparkSession, hours, HOUR_SCHEMA), ["sensor_id", "hour"], ["n", "y"])
    return table.where("n > 0")


def append_hours(spark: SparkSession, messages: str, hours: str) -> None:
    """Append to the hourly table the hours that messages logged since the last call belong to.

    An hour counts as changed if a new or changed message lies in it, or lay in
    it before. It is computed from all its messages and logged under the newest
    batch of messages, so a call that was cut short is simply repeated, and one
    without new messages appends nothing. An hour that lost its last message is
    logged with ``n`` 0.
    """
    log = read_log(spark, messages, MESSAGE_SCHEMA).withColumn("hour", utc_hour(F.col("event_ts")))
    newest = log.agg(F.max(BATCH)).first()[0]
    last = read_log(spark, hours, HOUR_SCHEMA).agg(F.max(BATCH)).first()[0]
    if newest is None or newest == last:
        return
    fresh = log.where(F.col(BATCH) > (-1 if last is None else last)).select("message_id").distinct()

    def only(rows: DataFrame, of: DataFrame, keys: list[str]) -> DataFrame:
        return rows.alias("a").join(of.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys], "left_semi")

    place = ["sensor_id", "hour"]
    touched = only(log, fresh, ["message_id"]).select(*place).distinct()
    members = only(log, touched, place).select("message_id").distinct()
    current = latest_per_key(only(log, members, ["message_id"]), ["message_id"], [*MESSAGE_COLUMNS, "hour"])
    value = F.col("value")
    changed = join_on_keys(touched, current.withColumn("counts", F.lit(1)), place, how="left").groupBy(*place).agg(
        F.count("counts").alias("n"), F.avg(F.when(is_finite(value), value)).alias("y")
    )
    write_batch(changed, hours, newest)


def stream_of(spark: SparkSession, path: str, schema, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """A file stream of the Parquet files at ``path`` with a declared schema.

    ``path`` is a folder or a glob; ``base`` is the folder a glob is
    resolved in (the file source needs a folder as its base path, so a
    single-file table is streamed as a glob that matches it).
    """
    reader = spark.readStream.schema(schema)
    if base is not None:
        reader = reader.option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


StreamJob = Callable[[DataFrame, str, str], DataFrame]
