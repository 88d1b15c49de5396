"""Episodes, regular series, corrected windows and expiring state on small inputs."""

from __future__ import annotations

import random
import re

from compare import assert_same_rows, spark_rows
from thermoflow.operators import keyed_state, lateness, ordered, series, windows
from thermoflow.sources import read_readings, valid_readings

SCHEMA = "seq long, id string, ts long, temp double"


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_episodes_end_at_the_threshold(spark):
    rows = spark.createDataFrame([(1, "a", 10, 31.0), (2, "a", 5, 35.0), (3, "a", 12, 30.0), (4, "a", 90, 40.0)], SCHEMA)
    for width in (1, 1000):
        assert collect(series.high_episodes(rows, width=width)) == [(2, "a", 5, 12, 2, 35.0), (4, "a", 90, None, 1, 40.0)]


def test_episodes_over_hours_with_repeated_times_and_readings(spark):
    # Made-up readings: many share a time, some come twice.
    rnd = random.Random(5)
    rows = [(seq, rnd.choice("ab"), rnd.randint(0, 60) * 300, rnd.choice([20.0, 30.0, 31.0, 35.5])) for seq in range(300)]
    rows += rows[:20]
    want = []
    for key in "ab":
        open_run = None
        for seq, _, ts, temp in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if temp > 30.0:
                open_run = open_run or [seq, key, ts, None, 0, temp]
                open_run[4:] = [open_run[4] + 1, max(open_run[5], temp)]
            elif open_run:
                want.append((*open_run[:3], ts, *open_run[4:]))
                open_run = None
        want += [tuple(open_run)] if open_run else []
    for width in (2, 1000):
        assert collect(series.high_episodes(spark.createDataFrame(rows, SCHEMA), width=width)) == sorted(want)


def test_episodes_are_grouped_once(spark):
    rows = spark.createDataFrame([(1, "a", 10, 31.0)], SCHEMA)
    plan = series.high_episodes(rows)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+, (?!_b0|_hour|\d)", plan)) == 1


def test_series_carries_readings_over_midnight_until_stale(spark):
    day = series.DAY
    rows = spark.createDataFrame([(1, "a", day - 61, 1.0), (2, "a", day + 60, 2.0), (3, "a", day + 60, 3.0),
                                  (4, "b", day + 2000, 9.0)], SCHEMA)
    got = [r for r in collect(series.regular_series(rows)) if r[0] == "a"]
    assert got == ([("a", day - 60, 1.0, 1), ("a", day, 1.0, 61)]
                   + [("a", day + 60 + 60 * k, 3.0, 60 * k) for k in range(10)])


def test_series_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 10)
    rows = spark.range(500).selectExpr("id AS seq", "string(id % 7) AS id", "id * 30 AS ts", "1D AS temp")
    assert series.regular_series(rows).rdd.getNumPartitions() == 50


def test_corrections_complete_the_published_windows(spark, sf0001):
    readings = valid_readings(read_readings(spark, sf0001))
    published = windows.count_avg(lateness.drop_closed_windows(readings, 10, 2), 10).drop("window_start")
    fixed = lateness.corrected_windows(published, lateness.missed_by_windows(readings, 10, 2))
    assert_same_rows(spark_rows(fixed), spark_rows(windows.count_avg(readings, 10).drop("window_start")))


def test_idle_sensors_are_forgotten(spark):
    rows = spark.createDataFrame([(1, "a", 0, 1.0), (2, "b", 0, 1.0), (3, "a", 600, 2.0), (4, "a", 100, 3.0)], SCHEMA)
    assert collect(keyed_state.unforgotten(rows)) == [("a", 2, 3.0)]
