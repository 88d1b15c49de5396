"""Streams that keep running results per key, across micro-batches and restarts.

Each micro-batch stores the new totals of the keys that it changes, in a folder of its
own, and starts from what the micro-batches before it have stored. So a repeated
micro-batch changes nothing, and a restarted job runs on from the last one. Every
``SNAPSHOT``-th micro-batch stores the totals of all keys; older ones are not read again.
Input must arrive in the order of ``line_id`` or ``seq`` where the results depend on it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import changelog, parsing, words
from thermoflow.streaming.jobs import dedupe_stream

#: Micro-batches from one full table of totals to the next.
SNAPSHOT = 50

WORD_TOTALS = "word string, cnt long"
SENSOR_TOTALS = "id string, cnt long, total double"
WORD_ROWS = "line_id long, pos int, word string, running_cnt long"
CHANGES = "seq long, is_add boolean, id string, cnt long, avg_temp double"


@dataclass(frozen=True)
class RunningJob:
    """Folders of one job: the rows it emits, the totals it keeps, and its checkpoint."""

    folder: str

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def totals(self) -> str:
        return f"{self.folder}/totals"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"


def current_totals(spark: SparkSession, job: RunningJob, schema: str, before: int | None = None) -> DataFrame:
    """The latest totals of every key, the first column of ``schema``; with ``before``,
    those that held when that micro-batch began."""
    if before == 0:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, batch_id long").parquet(job.totals)
    if before is None:
        before = stored.agg(F.max("batch_id")).first()[0] + 1
    stored = stored.where(F.col("batch_id").between((before - 1) // SNAPSHOT * SNAPSHOT, before - 1))
    key, *values = [c for c in stored.columns if c != "batch_id"]
    return stored.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("last")).select(key, "last.*")


def _store(changed: DataFrame, earlier: DataFrame, job: RunningJob, batch_id: int) -> None:
    """Store new totals; a snapshot also takes those that did not change."""
    if batch_id % SNAPSHOT == 0:
        changed = changed.unionByName(earlier.join(changed, changed.columns[0], "left_anti"))
    changed.write.mode("overwrite").parquet(f"{job.totals}/batch_id={batch_id}")


def _start(rows: DataFrame, job: RunningJob, step: Callable, trigger: dict | None):
    writer = rows.writeStream.foreachBatch(partial(step, job)).option("checkpointLocation", job.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(), job


def count_words(job: RunningJob, lines: DataFrame, batch_id: int) -> None:
    """One micro-batch of ``running_word_counts``."""
    earlier = current_totals(lines.sparkSession, job, WORD_TOTALS, batch_id)
    counted = words.running_word_count(lines).join(earlier, "word", "left")
    (counted.select("line_id", "pos", "word", (F.col("running_cnt") + F.coalesce("cnt", F.lit(0))).alias("running_cnt"))
     .write.mode("overwrite").parquet(f"{job.rows}/batch_id={batch_id}"))
    fresh = words.word_count(lines)
    changed = (fresh.join(earlier.withColumnRenamed("cnt", "had"), "word", "left")
               .select("word", (F.col("cnt") + F.coalesce("had", F.lit(0))).alias("cnt")))
    _store(changed, earlier, job, batch_id)


def running_word_counts(lines: DataFrame, folder: str, trigger: dict | None = None):
    """Start a job that emits, for every token of ``line`` as it arrives, its word's new total.

    Returns (query, RunningJob). ``emitted(spark, job, WORD_ROWS)`` has the tokens with their
    totals, ``current_totals(spark, job, WORD_TOTALS)`` the count of each word so far.
    """
    return _start(lines.select("line_id", "line"), RunningJob(folder), count_words, trigger)


def log_changes(job: RunningJob, readings: DataFrame, batch_id: int) -> None:
    """One micro-batch of ``count_avg_changes``."""
    earlier = current_totals(readings.sparkSession, job, SENSOR_TOTALS, batch_id)
    running = changelog.running_count_sum(readings, earlier=earlier).persist()
    try:
        changelog.changes(running).write.mode("overwrite").parquet(f"{job.rows}/batch_id={batch_id}")
        last = running.groupBy("id").agg(F.max_by(F.struct("_cnt", "_sum"), "seq").alias("last"))
        _store(last.select("id", F.col("last._cnt").alias("cnt"), F.col("last._sum").alias("total")),
               earlier, job, batch_id)
    finally:
        running.unpersist()


def count_avg_changes(readings: DataFrame, folder: str, trigger: dict | None = None):
    """Start a job that logs how each sensor's count and mean change with every valid reading.

    A reading withdraws the result that its sensor had, be it from an earlier micro-batch,
    and adds the new one. Returns (query, RunningJob); read the log with
    ``emitted(spark, job, CHANGES)``.
    """
    return _start(readings.select("seq", "id", "temp"), RunningJob(folder), log_changes, trigger)


def add_readings(job: RunningJob, readings: DataFrame, batch_id: int) -> None:
    """One micro-batch of ``topic_averages``."""
    earlier = current_totals(readings.sparkSession, job, SENSOR_TOTALS, batch_id)
    fresh = readings.groupBy("id").agg(F.count("*").alias("n"), F.sum("temp").alias("sum"))
    changed = fresh.join(earlier, "id", "left").select(
        "id", (F.col("n") + F.coalesce("cnt", F.lit(0))).alias("cnt"),
        (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("total"))
    _store(changed, earlier, job, batch_id)


def topic_averages(messages: DataFrame, folder: str, trigger: dict | None = None):
    """Start a job that keeps each sensor's count and mean over the topic current.

    A message counts once, however often it is delivered; values that don't parse are left
    out. Returns (query, RunningJob); read the table with ``current_averages``.
    """
    parsed = parsing.parse_readings(dedupe_stream(messages.select("topic_partition", "msg_offset", "value")))
    return _start(parsed.select("id", "temp"), RunningJob(folder), add_readings, trigger)


def current_averages(spark: SparkSession, job: RunningJob) -> DataFrame:
    """The table that ``topic_averages`` keeps: id, cnt, avg_temp."""
    return current_totals(spark, job, SENSOR_TOTALS).select(
        "id", "cnt", (F.col("total") / F.col("cnt")).alias("avg_temp"))


def emitted(spark: SparkSession, job: RunningJob, schema: str) -> DataFrame:
    """All rows that a job has emitted so far."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(job.rows).drop("batch_id")
