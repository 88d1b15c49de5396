"""Jobs that deliver readings to other systems, and the user-extension jobs
(custom source, custom sink, row functions).

Each job returns the rows it delivers (or, for file sinks, reads back what it
wrote), so its result can be checked; the writers themselves are in
``thermoflow.sinks``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.functions.numbers import double_to_text
from thermoflow.functions.records import reading_text
from thermoflow.operators import changelog, keyed_state, rowfuncs
from thermoflow.session import new_run_dir
from thermoflow.sinks import custom, files
from thermoflow.sources import custom as custom_source
from thermoflow.sources import read_readings, read_sensor_temp, valid_readings
from thermoflow.sources.tables import table_path

# Declared schema of the one-sensor CSV export.
SENSOR_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
])

# Declared schema of the count-and-mean changelog CSV export.
CHANGELOG_CSV_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("is_add", T.BooleanType()),
    T.StructField("id", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("avg_temp", T.DoubleType()),
])


def ingest_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings topic into a typed readings table once per message
    (the quarantine gets the rest) and return the readings table:
    topic_partition, msg_offset, arrival_ts, id, ts, temp."""
    from thermoflow.streaming import jobs
    run = jobs.ingest_topic_files(spark, data_dir, new_run_dir(spark, "ingest"))
    return jobs.read_ingested(spark, run)


def publish_formatted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading as its plain-text record, one message each (no
    key): seq, value. Write with ``thermoflow.sinks.topics.write_topic``."""
    v = valid_readings(read_readings(spark, data_dir))
    return v.select("seq", reading_text().alias("value"))


def latest_temp_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of hash ``sensor_temp``: each sensor's latest temperature as text
    (field, value). Write with ``thermoflow.sinks.clients.hash_set``."""
    latest = keyed_state.latest(valid_readings(read_readings(spark, data_dir)))
    return latest.select(F.col("id").alias("field"), double_to_text(F.col("temp")).alias("value"))


def index_reading_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per valid reading, id'd by seq, all fields text:
    doc_id, id, temp, ts. Write with ``thermoflow.sinks.clients.index_documents``
    into index ``sensor``."""
    v = valid_readings(read_readings(spark, data_dir))
    return v.select(F.col("seq").alias("doc_id"), "id", double_to_text(F.col("temp")).alias("temp"),
                    F.col("ts").cast("string").alias("ts"))


def merge_latest_temp(target: DataFrame, readings: DataFrame) -> DataFrame:
    """``target`` (id, temp) after merging each sensor's latest valid reading:
    ids with readings take their latest temp, others keep theirs, new ids are
    inserted, nothing is deleted. Merging the same readings twice changes
    nothing more."""
    latest = keyed_state.latest(valid_readings(readings)).select("id", F.col("temp").alias("_new"))
    merged = target.join(latest, "id", "full_outer")
    return merged.select("id", F.when(F.col("_new").isNotNull(), F.col("_new"))
                         .otherwise(F.col("temp")).alias("temp"))


def upsert_latest_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sensor_temp`` table after the latest-temperature merge: id, temp.
    Against a database, send ``latest`` rows through
    ``thermoflow.sinks.clients.upsert_rows``."""
    return merge_latest_temp(read_sensor_temp(spark, data_dir), read_readings(spark, data_dir))


def export_sensor_csv(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1",
                      out_dir: str | None = None) -> DataFrame:
    """Write one sensor's (id, temperature) rows to a headerless CSV folder
    after checking the declared schema; returns the folder read back."""
    rows = read_readings(spark, data_dir).where(F.col("id") == sensor_id).select("id", "temp")
    path = out_dir or new_run_dir(spark, "sensor-csv")
    files.write_csv(rows, path, SENSOR_CSV_SCHEMA)
    return files.read_csv(spark, path, SENSOR_CSV_SCHEMA)


def export_count_avg_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-sensor count-and-mean changelog to a headerless CSV folder
    after checking the declared schema; returns the folder read back:
    seq, is_add, id, cnt, avg_temp."""
    log = changelog.count_avg_changelog(valid_readings(read_readings(spark, data_dir)))
    path = out_dir or new_run_dir(spark, "changelog-csv")
    files.write_csv(log, path, CHANGELOG_CSV_SCHEMA)
    return files.read_csv(spark, path, CHANGELOG_CSV_SCHEMA)


def custom_sink_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver every valid reading through a user sink (one connection per
    task); returns one receipt per task: partition, rows."""
    folder = out_dir or new_run_dir(spark, "custom-sink")
    v = valid_readings(read_readings(spark, data_dir))
    return custom.deliver(v, lambda: custom.JsonLinesSink(folder))


def _fahrenheit_rows(pdf: pd.DataFrame, scale) -> pd.DataFrame:
    """User logic: drop invalid readings (filter), convert to Fahrenheit (map)
    and emit one extra row per reading above 30 degrees (flat-map)."""
    ok = pdf["id"].notna() & pdf["ts"].notna() & pdf["temp"].notna() & ~pdf["temp"].isna()
    pdf = pdf[ok]
    base = pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "kind": "fahrenheit",
                         "value": pdf["temp"] * scale[0] + scale[1]})
    hot = pdf[pdf["temp"] > 30.0]
    flag = pd.DataFrame({"seq": hot["seq"], "id": hot["id"], "kind": "hot", "value": hot["temp"]})
    return pd.concat([base, flag], ignore_index=True)


def row_function_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """User map, flat-map and filter logic applied per Arrow batch with set-up
    and tear-down per task: seq, id, kind, value."""
    return rowfuncs.map_rows(read_readings(spark, data_dir), _fahrenheit_rows,
                             "seq long, id string, kind string, value double",
                             setup=lambda: (1.8, 32.0))


def custom_source_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings through the user-pluggable Python source (one partition per
    Parquet row group): seq, id, ts, temp."""
    name = custom_source.register(spark)
    return spark.read.format(name).load(table_path(data_dir, "sensor_readings"))
