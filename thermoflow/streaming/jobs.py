"""Streaming jobs over the readings topic and readings.

Sources are replayable (files, or a topic through ``thermoflow.sinks.topics``)
and every job has a checkpoint folder, so a stopped job restarts where it left
off. Sinks are idempotent per micro-batch: ``foreachBatch`` writers overwrite
the folder of their batch id, so a replayed batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import parsing
from thermoflow.sources.tables import MESSAGE_SCHEMA, READING_SCHEMA

READING_COLUMNS = ("topic_partition", "msg_offset", "arrival_ts", "id", "ts", "temp")
QUARANTINE_COLUMNS = ("topic_partition", "msg_offset", "value", "reason")


def stream_table_files(spark: SparkSession, folder: str, table: str, schema,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table from ``folder`` with a declared schema: all that is named
    ``<table>*.parquet``, be it a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """Take each (topic_partition, msg_offset) once, however late a copy or a
    lagging partition arrives. The state holds the keys of all messages."""
    return messages.dropDuplicates(["topic_partition", "msg_offset"])


@dataclass(frozen=True)
class IngestRun:
    readings_path: str
    quarantine_path: str
    checkpoint_path: str


def _written_before(spark: SparkSession, run: IngestRun, batch_id: int, ranges: DataFrame) -> DataFrame:
    """Keys that earlier batches wrote, within the offset ranges of this one."""
    keys = [spark.read.schema("topic_partition int, msg_offset long, batch_id long").parquet(path)
            for path in (run.readings_path, run.quarantine_path)]
    return (keys[0].union(keys[1]).where(F.col("batch_id") < batch_id)
            .join(F.broadcast(ranges), "topic_partition")
            .where(F.col("msg_offset").between(F.col("low"), F.col("high")))
            .select("topic_partition", "msg_offset"))


def ingest_messages(messages: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the ingest of a message stream: each message is taken once and
    parsed; valid readings go to ``<out_dir>/readings``, invalid ones with their
    reason to ``<out_dir>/quarantine``. Returns (query, IngestRun).

    No message is too late: copies are recognised by what was written before,
    not by time."""
    run = IngestRun(f"{out_dir}/readings", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = parsing.dedupe_messages(batch)
        if batch_id:
            # One row per partition of the topic.
            ranges = batch.groupBy("topic_partition").agg(F.min("msg_offset").alias("low"),
                                                          F.max("msg_offset").alias("high"))
            written = _written_before(batch.sparkSession, run, batch_id, ranges)
            fresh = fresh.join(written, ["topic_partition", "msg_offset"], "left_anti")
        parsed = parsing.with_parsed_reading(fresh).persist()
        try:
            (parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)
             .write.mode("overwrite").parquet(f"{run.readings_path}/batch_id={batch_id}"))
            (parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
             .write.mode("overwrite").parquet(f"{run.quarantine_path}/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start(), run


def ingest_topic_files(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_trigger: int | None = None) -> IngestRun:
    """Run the ingest over the ``sensor_messages`` files in ``source_dir``
    until all available input is processed."""
    messages = stream_table_files(spark, source_dir, "sensor_messages", MESSAGE_SCHEMA, files_per_trigger)
    query, run = ingest_messages(messages, out_dir)
    query.awaitTermination()
    return run


def read_ingested(spark: SparkSession, run: IngestRun) -> DataFrame:
    """The readings table written by an ingest run."""
    return spark.read.parquet(run.readings_path).select(*READING_COLUMNS)


def readings_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream sensor readings files with the declared reading schema."""
    return stream_table_files(spark, folder, "sensor_readings", READING_SCHEMA, files_per_trigger)


def windowed_count_avg(readings: DataFrame, length: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Event-time window count and mean per sensor on a stream; readings whose
    window has closed under the watermark are dropped. Output in append mode:
    id, window_end, cnt, avg_temp."""
    timed = readings.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    return (timed.groupBy("id", F.window("rt", length).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))
            .select("id", F.col("w.end").alias("window_end"), "cnt", "avg_temp"))


def processing_time_counts(readings: DataFrame, length: str = "15 seconds") -> DataFrame:
    """Readings per sensor in windows of the wall clock at arrival (the
    processing time of the micro-batch). Output in update mode:
    id, window_start, window_end, cnt."""
    arrived = readings.withColumn("pt", F.current_timestamp())
    return (arrived.groupBy("id", F.window("pt", length).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def topic_count_avg_stream(messages: DataFrame) -> DataFrame:
    """Per-sensor count and mean over distinct valid messages, kept current:
    run in update or complete mode. Output: id, cnt, avg_temp."""
    parsed = parsing.parse_readings(dedupe_stream(messages), keep=("topic_partition", "msg_offset"))
    return parsed.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))
