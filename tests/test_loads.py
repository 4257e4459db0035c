"""Tables kept load by load equal a full recomputation, and stopped runs fit nothing twice."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import assert_frames_match, spark_rows
from tidecast.operators import daily_state, live_scores, resumable
from tidecast.operators.evaluate import align_actuals, monitor_performance
from tidecast.operators.series import daily_series, observed
from tidecast.plans.load_jobs import forecast_run
from tidecast.sources.load_log import LOAD

LINES = "source_file string, line_no int, sensor_code string, obs_date string, obs_value string, ingested_at timestamp"


def _lines(spark, rows):
    """Export lines made up for the test: ``(file, number, sensor, date, value, day of arrival)``."""
    return spark.createDataFrame([(*r[:5], dt.datetime(2024, 3, r[5], 12)) for r in rows], LINES)


FIRST = [("a", 1, "s", "1/30/2024", "1", 1), ("a", 2, "s", "1/30/2024", "3", 1), ("a", 3, None, "1/31/2024", "5", 2), ("a", 4, "t", "2/1/2024", "?7", 2)]
LATE = [("b", 1, "s", "1/30/2024", "8", 3), ("b", 2, "t", "2/1/2024", "7", 4), ("b", 3, "t", "13/1/2024", "7", 4), ("b", 4, "t", "2/2/2024", "NaN", 4)]


def test_late_and_repeated_lines_give_the_means_of_all_lines(spark, tmp_path):
    root, loads = str(tmp_path / "state"), [_lines(spark, FIRST), _lines(spark, [*LATE, *FIRST[:2], LATE[0]])]
    for number in (0, 1, 1, 0):
        daily_state.add_load(loads[number], root, number + 1)
    kept, whole = daily_state.daily_means(spark, root), observed(daily_series(_lines(spark, FIRST + LATE), ["sensor_code"]))
    assert_frames_match(spark_rows(kept), spark_rows(whole))
    late = daily_state.revisions(spark, root).where(f"{LOAD} = 2").orderBy("sensor_code")
    assert [(r.sensor_code, r.n_lines, r.y_before, r.y_after) for r in late.collect()] == [("s", 1, 2.0, 4.0), ("t", 1, None, 7.0)]


def test_a_load_without_lines_keeps_the_table(spark, tmp_path):
    root = str(tmp_path / "state")
    daily_state.add_load(_lines(spark, []), root, 1)
    assert daily_state.daily_means(spark, root).count() == 0
    daily_state.add_load(_lines(spark, FIRST), root, 2)
    daily_state.add_load(_lines(spark, []), root, 3)
    assert daily_state.daily_means(spark, root).count() == 2


def test_means_of_one_month_read_its_folders_only(spark, tmp_path):
    root = str(tmp_path / "state")
    daily_state.add_load(_lines(spark, FIRST + LATE), root, 1)
    plan = daily_state.daily_means(spark, root, [dt.date(2024, 2, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "PushedFilters: []" in plan
    assert [tuple(r) for r in daily_state.daily_means(spark, root, [dt.date(2024, 2, 1)]).collect()] == [("t", dt.date(2024, 2, 1), 7.0)]


def test_scores_change_only_where_a_load_brought_something(spark, tmp_path):
    root, day = str(tmp_path / "scores"), dt.date
    schema = "run_id string, sensor_code string, family string, ds date, yhat double, yhat_lower double, yhat_upper double"
    first = [("r1", "s", "f", day(2024, 1, 30), 2.5, 0.0, 9.0), ("r1", "u", "f", day(2024, 1, 30), 1.0, None, None), ("r1", "t", "f", day(2024, 2, 1), 6.0, 0.0, 9.0)]
    later = [("r2", "s", "g", day(2024, 1, 30), 4.0, 0.0, 9.0), ("r2", "s", "g", day(2024, 1, 31), float("nan"), 0.0, 9.0), first[0]]
    u = ("c", 1, "u", "1/30/2024", "4", 1)
    live_scores.add_load(_lines(spark, [*FIRST, u]), spark.createDataFrame(first, schema), root, 1)
    for _ in range(2):
        live_scores.add_load(_lines(spark, [*LATE, u]), spark.createDataFrame(later, schema), root, 2)
    found = live_scores.scores(spark, root, 2)
    whole = align_actuals(spark.createDataFrame(first + later[:1], schema), daily_series(_lines(spark, [*FIRST, *LATE, u]), ["sensor_code"]))
    wanted = monitor_performance(whole).select("sensor_code", "family", "month", "n", "rmse", "mae")
    assert_frames_match(spark_rows(found.select(wanted.columns)), spark_rows(wanted))
    marks = {(r.sensor_code, r.family): (r.previous_rmse, r.rescored) for r in found.collect()}
    assert marks == {("s", "f"): (0.5, True), ("s", "g"): (None, True), ("t", "f"): (None, True), ("u", "f"): (3.0, False)}


def test_a_failed_run_goes_on_with_the_parts_it_has_not_finished(spark, tmp_path):
    s = spark.range(40).select(F.col("id").cast("string").alias("k"), F.lit(1.0).alias("y"))
    path, calls = str(tmp_path / "models"), []

    def fit(rows):
        calls.append({r.k for r in rows.collect()})
        if len(calls) == 3:
            raise RuntimeError("stopped by the test")
        return rows

    with pytest.raises(RuntimeError):
        resumable.fit_unfinished(s, ["k"], fit, path, "run", str(tmp_path / "one"), parts=8, at_once=2)
    assert resumable.fit_unfinished(s, ["k"], fit, path, "run", str(tmp_path / "two"), parts=8, at_once=2)
    finished = calls[:2] + calls[3:]
    assert sum(map(len, finished)) == 40 and set().union(*finished) == {str(i) for i in range(40)}
    assert spark.read.parquet(path).count() == 40
    assert resumable.fit_unfinished(s, ["k"], fit, path, "run", str(tmp_path / "three"), parts=8, at_once=2) and len(calls) == 5


def test_a_stopped_forecast_run_publishes_nothing_and_then_equals_a_whole_run(spark, tmp_path):
    days = pd.date_range("2024-01-01", periods=70)
    rows = [(f"f{k}", n, f"s{k}", f"{d.month}/{d.day}/{d.year}", str(k + n % 7), 1) for k in range(6) for n, d in enumerate(days) if k or n < 50]
    lines = _lines(spark, rows)
    assert not forecast_run(lines, str(tmp_path / "stopped"), "r", "stopped_run", most=0.5)
    assert not spark.catalog.tableExists("default.stopped_run")
    assert forecast_run(lines, str(tmp_path / "stopped"), "r", "stopped_run")
    assert forecast_run(lines, str(tmp_path / "whole"), "r", "whole_run")
    found = spark_rows(spark.table("default.stopped_run"))
    assert_frames_match(found, spark_rows(spark.table("default.whole_run")))
    assert found.groupby("sensor_code").size().to_dict() == {f"s{k}": 30 for k in range(1, 6)}
