"""Texts that end in line breaks or separators, and messages that arrive late.

All texts and messages here are made up for the tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from thermoflow.functions.udfs import register_split_parts
from thermoflow.operators import keyed_state, parsing, windows
from thermoflow.sinks.files import read_csv, write_csv
from thermoflow.sources.tables import MESSAGE_SCHEMA
from thermoflow.streaming import jobs


def test_csv_keeps_empty_texts_and_line_breaks(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType())])
    rows = [("", 1.0), (None, None), ("a\nb", 2.0), ('q"x', 3.0), ("back\\", 4.0)]
    folder = tempfile.mkdtemp(prefix="tf-csv-")
    write_csv(spark.createDataFrame(rows, schema), folder, schema)
    assert sorted(map(tuple, read_csv(spark, folder, schema).collect()), key=str) == sorted(rows, key=str)


def test_values_are_parsed_once(spark):
    values = ["s,1,2.5", "s,1\n,2", None, "a,b"]
    messages = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                     "topic_partition int, msg_offset long, value string")
    good, bad = parsing.parse_readings(messages), parsing.quarantine(messages)
    assert [tuple(r) for r in good.collect()] == [(0, 0, "s", 1, 2.5)]
    assert {r.msg_offset: r.reason for r in bad.collect()} == {1: "bad_ts", 2: "null_value", 3: "too_few_fields"}
    for rows in (good, bad):
        assert rows._jdf.queryExecution().executedPlan().toString().count("split(") == 1


def test_late_partitions_and_copies_are_taken_once(spark):
    source, out = tempfile.mkdtemp(prefix="tf-topic-"), tempfile.mkdtemp(prefix="tf-ingested-")

    def deliver(rows):
        frame = spark.createDataFrame([(o, p, o, f"2026-03-02 {h:02}:00:00", f"s{p},{o},1.5") for p, o, h in rows],
                                      "msg_id long, topic_partition int, msg_offset long, at string, value string")
        frame = frame.withColumn("arrival_ts", F.to_timestamp("at")).select(
            *[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
        frame.write.mode("append").parquet(f"{source}/sensor_messages.parquet")
        return jobs.ingest_topic_files(spark, source, out)

    deliver([(0, 0, 20), (0, 1, 20), (0, 1, 20)])
    deliver([(1, 0, 3), (1, 1, 4), (0, 1, 20), (0, 2, 21)])
    run = deliver([(0, 0, 20), (1, 1, 4), (1, 2, 5)])
    got = sorted((r.topic_partition, r.msg_offset) for r in jobs.read_ingested(spark, run).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)]


def test_latest_lowest_and_recent_readings(spark):
    rows = [(s, "a", s // 2, float(t)) for s, t in enumerate([5, 3, 3, 9, 1, 1])]
    readings = spark.createDataFrame(rows, "seq long, id string, ts long, temp double")
    assert tuple(keyed_state.latest(readings).first()) == ("a", 5, 2, 1.0)
    assert keyed_state.recent(readings, 4).first().temps == [3.0, 9.0, 1.0, 1.0]
    low = {r.window_start.second: (r.seq, r.ts, r.temp) for r in windows.lowest_reading(readings, 2).collect()}
    assert low == {0: (1, 0, 3.0), 2: (4, 2, 1.0)}
