"""Sinks: declared-schema checks, CSV round trips, idempotent client writes."""

from __future__ import annotations

import sqlite3
import tempfile

import pytest
from pyspark.sql import types as T

from thermoflow.plans import sinks as sink_jobs
from thermoflow.sinks import clients, files
from thermoflow.sources import read_readings, read_sensor_temp


def test_csv_refuses_mismatched_schema(spark):
    df = spark.createDataFrame([("a", 1, 2.0)], "id string, cnt long, temp double")
    with pytest.raises(files.SinkSchemaError):
        files.write_csv(df, tempfile.mkdtemp() + "/x", sink_jobs.SENSOR_CSV_SCHEMA)
    with pytest.raises(files.SinkSchemaError):
        files.write_csv(df.select("id", "cnt"), tempfile.mkdtemp() + "/x", sink_jobs.SENSOR_CSV_SCHEMA)


def test_csv_round_trip_keeps_values(spark):
    # Made-up ids with a trailing space, a comma and a quote.
    rows = [("sensor_1 ", 1.5), ("a,b", None), ('q"x', float("nan")), (" lead", -0.25)]
    df = spark.createDataFrame(rows, "id string, temperature double")
    path = tempfile.mkdtemp() + "/csv"
    files.write_csv(df, path, sink_jobs.SENSOR_CSV_SCHEMA)
    back = files.read_csv(spark, path, sink_jobs.SENSOR_CSV_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def _ship_this_module():
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeHashStore:
    """In-test stand-in for a key-value client: appends HSET calls to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(f"{name}\t{field}\t{value}\n")

    def execute(self):
        pass


def test_csv_files_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "FILE_ROWS", 10)
    schema = T.StructType([T.StructField("n", T.LongType())])
    files.write_csv(spark.range(0, 100, 1, 1), str(tmp_path / "csv"), schema)
    assert len(list((tmp_path / "csv").glob("part-*"))) == 10
    assert files.read_csv(spark, str(tmp_path / "csv"), schema).distinct().count() == 100


def test_hash_set_holds_latest_values_and_replays_identically(spark, sf001):
    _ship_this_module()
    log = tempfile.mkdtemp() + "/hset.log"
    fields = sink_jobs.latest_temp_hash(spark, sf001)
    for _ in range(2):
        clients.hash_set(fields, lambda: FakeHashStore(log), "sensor_temp")
    state = {}
    with open(log, encoding="utf-8") as f:
        for line in f:
            name, field, value = line.rstrip("\n").split("\t")
            state[field] = value
    assert state == {r["field"]: r["value"] for r in fields.collect()}


def test_upsert_into_database_matches_merge_and_is_idempotent(spark, sf001):
    db = tempfile.mkdtemp() + "/sensor.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE sensor_temp (id TEXT PRIMARY KEY, temp REAL)")
    con.executemany("INSERT INTO sensor_temp VALUES (?, ?)",
                    [tuple(r) for r in read_sensor_temp(spark, sf001).collect()])
    con.commit()
    con.close()
    from thermoflow.operators import keyed_state
    from thermoflow.sources import valid_readings
    latest = keyed_state.latest(valid_readings(read_readings(spark, sf001))).select("id", "temp")
    stmt = ("INSERT INTO sensor_temp (id, temp) VALUES (?, ?) "
            "ON CONFLICT(id) DO UPDATE SET temp = excluded.temp")
    for _ in range(2):
        clients.upsert_rows(latest, lambda: sqlite3.connect(db), stmt)
    con = sqlite3.connect(db)
    got = dict(con.execute("SELECT id, temp FROM sensor_temp").fetchall())
    want = {r["id"]: r["temp"] for r in sink_jobs.upsert_latest_temp(spark, sf001).collect()}
    assert got == want


def test_custom_sink_delivers_every_row_once(spark, sf001):
    import glob
    import json
    folder = tempfile.mkdtemp() + "/sink"
    receipts = sink_jobs.custom_sink_delivery(spark, sf001, out_dir=folder).collect()
    delivered = []
    for path in glob.glob(folder + "/*.jsonl"):
        with open(path, encoding="utf-8") as f:
            delivered += [json.loads(x)["seq"] for x in f if x.strip()]
    assert sum(r["rows"] for r in receipts) == len(delivered) == len(set(delivered))
    from thermoflow.sources import valid_readings
    assert len(delivered) == valid_readings(read_readings(spark, sf001)).count()


def test_custom_source_reads_the_table(spark, sf001):
    got = sink_jobs.custom_source_readings(spark, sf001)
    want = read_readings(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_declared_schemas_are_the_contract_columns():
    assert [f.name for f in sink_jobs.CHANGELOG_CSV_SCHEMA.fields] == ["seq", "is_add", "id", "cnt", "avg_temp"]
    assert isinstance(sink_jobs.SENSOR_CSV_SCHEMA.fields[1].dataType, T.DoubleType)
