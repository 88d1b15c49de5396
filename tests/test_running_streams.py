"""Running results per key, kept by streams that stop and go on, agree with the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from thermoflow.operators.changelog import apply_changelog
from thermoflow.plans import messages, tables
from thermoflow.sources import valid_readings
from thermoflow.sources.tables import MESSAGE_SCHEMA, READING_SCHEMA
from thermoflow.streaming import jobs, running


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    """Three micro-batches then cover a snapshot, changes since it, and the next snapshot."""
    monkeypatch.setattr(running, "SNAPSHOT", 2)


def same(got, want):
    assert_same_rows(got.toPandas(), want.select(got.columns).toPandas())


def run_in_parts(spark, data_dir, table, order, schema, start):
    """Run a job, stop it and start it again as each third of a table arrives."""
    source, out = tempfile.mkdtemp(prefix="tf-src-"), tempfile.mkdtemp(prefix="tf-run-")
    rows = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
    low, high = rows.approxQuantile(order, [0.33, 0.7], 0.01)
    third = F.when(F.col(order) <= low, 0).when(F.col(order) <= high, 1).otherwise(2)
    for i in range(3):
        rows.where(third == i).coalesce(1).write.parquet(f"{source}/{table}_{i}.parquet")
        query, job = start(jobs.stream_table_files(spark, source, table, schema), out)
        query.awaitTermination()
    return job


def test_changes_leave_the_grouped_result(spark, sf0001):
    job = run_in_parts(spark, sf0001, "sensor_readings", "seq", READING_SCHEMA,
                       lambda rows, out: running.count_avg_changes(valid_readings(rows), out))
    log = running.emitted(spark, job, running.CHANGES)
    same(log, tables.group_count_avg_changelog(spark, sf0001))
    same(apply_changelog(log), tables.group_count_avg(spark, sf0001))
    # What is withdrawn was added before, with exactly the same values.
    added, withdrawn = (log.where(F.col("is_add") == x).select("id", "cnt", "avg_temp") for x in (True, False))
    assert withdrawn.exceptAll(added).isEmpty()


def test_topic_averages(spark, sf0001):
    job = run_in_parts(spark, sf0001, "sensor_messages", "msg_offset", MESSAGE_SCHEMA, running.topic_averages)
    same(running.current_averages(spark, job), messages.topic_count_avg(spark, sf0001))


def test_a_repeated_batch_changes_nothing(spark):
    job = running.RunningJob(tempfile.mkdtemp(prefix="tf-run-"))
    first, second = (spark.createDataFrame(rows, "id string, temp double")
                     for rows in ([("a", 1.0), ("b", 5.0)], [("a", 2.0), ("a", 6.0)]))
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:
        running.add_readings(job, batch, batch_id)
    assert sorted(map(tuple, running.current_averages(spark, job).collect())) == [("a", 3, 3.0), ("b", 1, 5.0)]
