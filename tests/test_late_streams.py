"""Streams that carry exact values between micro-batches agree with the batch jobs, also after a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from test_streaming import place, split_readings

from thermoflow.operators.routing import route_by_threshold
from thermoflow.plans import lateness, state
from thermoflow.sinks.outputs import read_output, write_outputs
from thermoflow.sources import read_readings, valid_readings
from thermoflow.streaming import jobs, late


def rows(df):
    return sorted(map(repr, df.collect()))


def run_twice(spark, data_dir, start, only_valid=True):
    """Run a job over two files, stop, and run it again with a third one."""
    _, paths = split_readings(spark, data_dir, [1500, 3200])
    folder, out = tempfile.mkdtemp(prefix="tf-src-"), tempfile.mkdtemp(prefix="tf-late-")
    for upto in (2, 3):
        place(paths, folder, upto)
        stream = jobs.readings_stream(spark, folder, files_per_trigger=1)
        query, run = start(valid_readings(stream) if only_valid else stream, out)
        query.awaitTermination()
    return run


def test_windows_with_lateness_equal_batch(spark, sf0001):
    run = run_twice(spark, sf0001, late.windows_with_lateness)
    assert rows(late.final_windows(spark, run)) == rows(lateness.late_aware_window_min(spark, sf0001))
    too_late = late.late_readings(spark, run)
    assert not too_late.isEmpty()
    assert rows(too_late) == rows(lateness.late_side_output(spark, sf0001))
    every = late.windowed_readings(spark, run).union(too_late).select("seq")
    assert rows(every) == rows(valid_readings(read_readings(spark, sf0001)).select("seq"))


def test_a_late_reading_publishes_its_window_again(spark):
    # Made-up readings: the second file has a lower one for a window that the first has published.
    source, out = tempfile.mkdtemp(prefix="tf-src-"), tempfile.mkdtemp(prefix="tf-late-")
    for i, batch in enumerate([[(1, "a", 100, 20.0), (2, "a", 130, 21.0)], [(3, "a", 101, 19.0), (4, "a", 102, 25.0)],
                               [(5, "a", 900, 20.0), (6, "a", 103, 1.0)]]):
        (spark.createDataFrame(batch, "seq long, id string, ts long, temp double").coalesce(1)
         .write.parquet(f"{source}/sensor_readings_{i}.parquet"))
        query, run = late.windows_with_lateness(jobs.readings_stream(spark, source), out)
        query.awaitTermination()
    updates = late.window_updates(spark, run).where(F.unix_timestamp("window_start") == 90)
    assert [(r.batch_id, r.seq) for r in updates.orderBy("batch_id").collect()] == [(0, 1), (1, 3)]
    assert [r.seq for r in late.late_readings(spark, run).collect()] == [6]


def test_numbers_run_on_after_a_restart(spark, sf0001):
    run = run_twice(spark, sf0001, late.number_readings, only_valid=False)
    assert rows(late.numbered_readings(spark, run)) == rows(state.running_count(spark, sf0001))


def test_outputs_of_one_pass(spark):
    readings = spark.createDataFrame([(1, 30.0), (2, 30.5), (3, -1.0)], "seq long, temp double")
    folder = tempfile.mkdtemp(prefix="tf-routes-") + "/out"
    for _ in range(2):  # a repeated write replaces the first
        write_outputs(route_by_threshold(readings), "route", folder)
    found = {name: rows(read_output(spark, folder, "route", name, "seq long, temp double").select("seq"))
             for name in ("high", "low", "none")}
    assert found == {"high": ["Row(seq=2)"], "low": ["Row(seq=1)", "Row(seq=3)"], "none": []}
