"""Streams agree with batch, and a restarted stream neither loses nor repeats."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from thermoflow.operators import parsing
from thermoflow.operators.alerts import jump_alerts
from thermoflow.sources import read_messages, read_readings, valid_readings
from thermoflow.streaming import jobs, stateful


@pytest.fixture(scope="module")
def stream_spark(spark):
    for k, v in stateful.STATE_STORE_CONF.items():
        spark.conf.set(k, v)
    return spark


def split_readings(spark, data_dir, cuts):
    """Write the readings as ordered files, one per seq range, with increasing
    modification times so a file stream takes them in seq order."""
    full = read_readings(spark, data_dir)
    tmp = tempfile.mkdtemp(prefix="tf-parts-")
    bounds = [0] + cuts + [10 ** 12]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = f"{tmp}/p{i}"
        full.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        paths.append(os.path.join(part, src))
    return full, paths


def place(paths, folder, upto):
    for i, p in enumerate(paths[:upto]):
        dst = f"{folder}/sensor_readings_{i}.parquet"
        if not os.path.exists(dst):
            shutil.copy(p, dst)
            os.utime(dst, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))


def run_jump(spark, folder, out):
    stream = valid_readings(jobs.readings_stream(spark, folder, files_per_trigger=1))
    q = (stateful.jump_alert_stream(stream).writeStream.format("parquet").option("path", f"{out}/alerts")
         .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start())
    q.awaitTermination()


def test_jump_stream_restart_matches_batch(stream_spark, sf0001):
    spark = stream_spark
    full, paths = split_readings(spark, sf0001, [1500, 3200])
    folder, out = tempfile.mkdtemp(prefix="tf-src-"), tempfile.mkdtemp(prefix="tf-out-")
    place(paths, folder, 2)
    run_jump(spark, folder, out)
    place(paths, folder, 3)
    run_jump(spark, folder, out)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/alerts").collect())
    want = sorted(tuple(r) for r in jump_alerts(valid_readings(full)).collect())
    assert got == want


def test_ingest_is_once_per_message_across_restarts(stream_spark, sf0001):
    spark = stream_spark
    out = tempfile.mkdtemp(prefix="tf-ingest-")
    run1 = jobs.ingest_topic_files(spark, sf0001, out)
    run2 = jobs.ingest_topic_files(spark, sf0001, out)
    assert run1 == run2
    got = jobs.read_ingested(spark, run2)
    want = parsing.parse_readings(parsing.dedupe_messages(read_messages(spark, sf0001)),
                                  keep=("topic_partition", "msg_offset", "arrival_ts"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    quarantined = spark.read.parquet(run2.quarantine_path)
    n_msgs = read_messages(spark, sf0001).dropDuplicates(["topic_partition", "msg_offset"]).count()
    assert got.count() + quarantined.count() == n_msgs
