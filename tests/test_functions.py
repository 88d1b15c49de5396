"""Column functions: Java string semantics, strict parsing, double printing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermoflow.functions.numbers import double_to_text
from thermoflow.functions.records import reading_text
from thermoflow.operators import parsing


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("x,expected", [
    (23.0, "23.0"), (-4.5, "-4.5"), (1.0e7, "1.0E7"), (0.001, "0.001"), (9.0e-4, "9.0E-4"),
    (37.1, "37.1"), (-0.0, "-0.0"), (1234567.0, "1234567.0")])
def test_double_to_text(spark, x, expected):
    assert one(spark, double_to_text(F.col("x")), x, "x double") == expected


def test_reading_text(spark):
    df = spark.createDataFrame([("sensor_7", 1772409601, 23.4)], "id string, ts long, temp double")
    assert df.select(reading_text()).first()[0] == \
        "SensorReading{id='sensor_7', timestamp=1772409601, temperature=23.4}"


# Made-up raw messages for the parser, one per rule.
MESSAGES = [
    ("a,1,2.0,x", None), ("a,1", "too_few_fields"), ("a,,2.0", "bad_ts"), (None, "null_value"),
    ("", "too_few_fields"), ("a,1,", "too_few_fields"), (",1,2", "empty_id"), ("a,+5,2", None),
    ("a,-5,.5", None), ("a,1x,2", "bad_ts"), ("a, 1,2", "bad_ts"), ("a,1, 2.5 ", None),
    ("a,1,n/a", "bad_temp"), ("a,1,NaN", "bad_temp"), ("a,1,Infinity", "bad_temp"),
    ("a,1,5.", None), ("a,1,2e1", None), ("a,1,1e400", "bad_temp"),
    ("a,99999999999999999999,2", "bad_ts"), ("a,1,2,,", None), ("a,1,,x", "bad_temp"),
    ("ünï,1,2\r", None), (",,", "too_few_fields"), ("junk without commas", "too_few_fields"),
]


def test_parse_rules(spark):
    rows = [(i, 0, i, v) for i, (v, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "msg_id long, topic_partition int, msg_offset long, value string")
    got = {r["msg_offset"]: r["reason"] for r in parsing.with_parsed_reading(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(MESSAGES)}
    parsed = {r["msg_offset"]: (r["id"], r["ts"], r["temp"]) for r in parsing.parse_readings(df).collect()}
    assert parsed[7] == ("a", 5, 2.0)
    assert parsed[8] == ("a", -5, 0.5)
    assert parsed[11] == ("a", 1, 2.5)
    assert parsed[21] == ("ünï", 1, 2.0)


def test_parse_and_quarantine_partition_the_input(spark, sf001):
    from thermoflow.sources import read_messages
    m = read_messages(spark, sf001)
    n_ok = parsing.parse_readings(m).count()
    n_bad = parsing.quarantine(m).count()
    assert n_ok + n_bad == m.count()
