"""Streams read in several files and restarted part-way give the one-run result."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from table_checks import assert_frames_match, duck, spark_rows
from tidecast.plans.common import forecasts
from tidecast.plans.stream_jobs import (
    STREAM_FEED_DEDUPE_SQL,
    STREAM_FORECAST_ACCURACY_SQL,
    STREAM_HOURLY_SERIES_SQL,
    STREAM_INGEST_READINGS_SQL,
    STREAM_READING_ALERTS_SQL,
    STREAM_UPSERT_CLEAN_SERIES_SQL,
)
from tidecast.streaming import pipelines


def _split(src: str, dst: str, parts: int) -> list[str]:
    """Write the rows of ``src`` into ``parts`` files in reverse-shuffled order."""
    table = pq.read_table(src)
    n = table.num_rows
    order = list(range(n - 1, -1, -1))
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i * n // parts:(i + 1) * n // parts])
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _run_twice(spark, tmp_path, src, run):
    """Stream half of the files, stop, then restart on the same checkpoint.

    Before the restart the other files arrive, together with a second
    delivery of the first file under another name.
    """
    staged = str(tmp_path / "staged")
    live = str(tmp_path / "live")
    os.makedirs(live)
    files = _split(src, staged, 4)
    schema = spark.read.parquet(src).schema
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    arrivals = [
        [(f, os.path.basename(f)) for f in files[:2]],
        [(f, os.path.basename(f)) for f in files[2:]] + [(files[0], "again-" + os.path.basename(files[0]))],
    ]
    for batch in arrivals:
        for f, name in batch:
            os.link(f, os.path.join(live, name))
        result = run(pipelines.stream_of(spark, live, schema, max_files=1), target, checkpoint)
    return result


@pytest.mark.parametrize(
    "name, run, sql",
    [
        ("ingest", pipelines.ingest_lines, STREAM_INGEST_READINGS_SQL),
        ("upsert", pipelines.upsert_lines, STREAM_UPSERT_CLEAN_SERIES_SQL),
    ],
)
def test_export_line_streams_survive_restart_and_redelivery(spark, tmp_path, odd_dir, name, run, sql):
    src = os.path.join(odd_dir, "readings.parquet")
    result = _run_twice(spark, tmp_path, src, run)
    assert_frames_match(spark_rows(result), duck(sql, odd_dir))


@pytest.mark.parametrize(
    "name, run, sql",
    [
        ("dedupe", pipelines.dedupe_messages, STREAM_FEED_DEDUPE_SQL),
        ("hourly", pipelines.hourly_series, STREAM_HOURLY_SERIES_SQL),
    ],
)
def test_feed_streams_survive_restart_and_redelivery(spark, tmp_path, odd_dir, name, run, sql):
    src = os.path.join(odd_dir, "sensor_feed.parquet")
    result = _run_twice(spark, tmp_path, src, run)
    assert_frames_match(spark_rows(result), duck(sql, odd_dir))


def test_accuracy_stream_survives_restart(spark, tmp_path, small_dir):
    stored = forecasts(spark, small_dir).select("sensor_code", "family", "ds", "yhat")
    src = os.path.join(small_dir, "readings.parquet")
    result = _run_twice(spark, tmp_path, src, lambda s, t, c: pipelines.forecast_accuracy(s, stored, t, c))
    expected = duck(STREAM_FORECAST_ACCURACY_SQL, small_dir)
    assert len(expected) > 0
    assert_frames_match(spark_rows(result), expected)


def test_alerts_survive_restart_and_redelivery(spark, tmp_path, odd_dir):
    in_force = pipelines.forecasts_in_force(spark.read.parquet(os.path.join(odd_dir, "forecast_log.parquet")))
    src = os.path.join(odd_dir, "readings.parquet")
    result = _run_twice(spark, tmp_path, src, lambda s, t, c: pipelines.reading_alerts(s, in_force, t, c))
    expected = duck(STREAM_READING_ALERTS_SQL, odd_dir)
    assert len(expected) > 0
    assert_frames_match(spark_rows(result), expected)


def test_the_newest_forecast_before_a_line_arrives_is_in_force(spark, tmp_path):
    def at(hour):
        return dt.datetime(2024, 5, 1, hour)

    day = dt.date(2024, 5, 1)
    made = [("a", 2, 0.0, 1.0), ("b", 4, 0.0, 9.0), ("c", 4, 0.0, 2.0), ("d", 6, 0.0, float("inf"))]  # c replaces b; d is unusable
    stored = spark.createDataFrame([(run, "s", "f", at(h), day, (lo + 1.0), lo, up) for run, h, lo, up in made],
                                   "run_id string, sensor_code string, family string, made_at timestamp, ds date, yhat double, yhat_lower double, yhat_upper double")
    lines = [("x", n, "s", "5/1/2024", value, None, at(h)) for n, (value, h) in enumerate([("5", 1), ("5", 2), ("1", 3), ("5", 4), ("2", 7), ("-1", 7)])]
    live, schema = str(tmp_path / "live"), "source_file string, line_no int, sensor_code string, obs_date string, obs_value string, remarks string, ingested_at timestamp"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(live)
    alerts = pipelines.reading_alerts(pipelines.stream_of(spark, live, schema), pipelines.forecasts_in_force(stored), str(tmp_path / "t"), str(tmp_path / "c"))
    assert sorted((r.line_no, r.run_id) for r in alerts.collect()) == [(1, "a"), (3, "c"), (5, "c")]


def test_line_ids_are_not_kept_in_state_for_alerts_and_accuracy(spark, tmp_path):
    day, made = dt.date(2024, 5, 1), dt.datetime(2024, 4, 30)
    stored = spark.createDataFrame([("r", "s", "f", made, day, 1.0, 0.0, 2.0)],
                                   "run_id string, sensor_code string, family string, made_at timestamp, ds date, yhat double, yhat_lower double, yhat_upper double")
    lines = [("x", n, "s", "5/1/2024", value, None, dt.datetime(2024, 5, 1)) for n, value in [(1, "1"), (2, "1.5"), (3, "5"), (3, "5")]]
    live, schema = str(tmp_path / "live"), "source_file string, line_no int, sensor_code string, obs_date string, obs_value string, remarks string, ingested_at timestamp"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(live)
    alerts = pipelines.reading_alerts(pipelines.stream_of(spark, live, schema), pipelines.forecasts_in_force(stored), str(tmp_path / "t1"), str(tmp_path / "c1"))
    assert [r.line_no for r in alerts.collect()] == [3]
    assert spark.read.format("statestore").load(str(tmp_path / "c1")).count() == 1
    accuracy = pipelines.forecast_accuracy(pipelines.stream_of(spark, live, schema), stored.select("sensor_code", "family", "ds", "yhat"), str(tmp_path / "t2"), str(tmp_path / "c2"))
    assert [(r.n, r.mae) for r in accuracy.collect()] == [(1, pytest.approx(1.5))]
    assert not os.path.exists(tmp_path / "c2" / "state")


def test_the_hourly_table_grows_by_the_hours_that_changed(spark, tmp_path):
    def message(number, minute, value, arrived):
        return number, 1, number, dt.datetime(2024, 5, 1, minute // 60, minute % 60), value, dt.datetime(2024, 5, 1, 8, arrived)

    live, schema = str(tmp_path / "live"), pipelines.MESSAGE_SCHEMA
    loads = [[message(1, 5, 2.0, 9), message(2, 70, 4.0, 1)], [], [message(1, 130, None, 3), message(3, 135, 8.0, 4)]]
    expected = [{0: (1, 2.0), 1: (1, 4.0)}] * 2 + [{1: (1, 4.0), 2: (2, 5.0)}]  # an earlier copy moves the first message to hour 2
    for load, hours in zip(loads, expected, strict=True):
        spark.createDataFrame(load, schema).coalesce(1).write.mode("append").parquet(live)
        table = pipelines.hourly_series(pipelines.stream_of(spark, live, schema), str(tmp_path / "target"), str(tmp_path / "checkpoint"))
        assert {r.hour.hour: (r.n, r.y) for r in table.collect()} == hours
    log = spark.read.parquet(str(tmp_path / "target" / "hours"))
    assert log.groupBy("hour").count().where("hour(hour) = 1").first()["count"] == 1
