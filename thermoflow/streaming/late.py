"""Streams over readings in arrival order that carry exact values between micro-batches.

The latest event time and the number of readings so far are stored with every
micro-batch, so the next one, also after a restart, continues from there. That makes
the watermark exact for each reading, as if all readings were in one table. Each
micro-batch writes folders of its own and replaces them when it is repeated.
Micro-batches must follow the order of ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import keyed_state, lateness, windows
from thermoflow.sinks.outputs import read_output, write_outputs

TAGGED = "seq long, id string, ts long, temp double, window_end long, wm_before long, tag string"
WINDOWS = "id string, window_start timestamp, window_end timestamp, seq long, ts long, temp double"
WINDOWED, LATE = "windowed", "late"


@dataclass(frozen=True)
class LateRun:
    """Folders of one job: its readings by output, its window results, and what it carries."""

    folder: str

    @property
    def readings(self) -> str:
        return f"{self.folder}/readings"

    @property
    def windows(self) -> str:
        return f"{self.folder}/windows"

    @property
    def carried(self) -> str:
        return f"{self.folder}/carried"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"


def _carried(spark: SparkSession, folder: str, batch_id: int) -> tuple[int | None, int]:
    """Latest event time and number of readings before micro-batch ``batch_id``."""
    if not batch_id:
        return None, 0
    row = spark.read.schema("latest long, n long").parquet(f"{folder}/batch_id={batch_id - 1}").first()
    return row.latest, row.n


def _carry(batch: DataFrame, folder: str, batch_id: int, latest: int | None, n: int) -> None:
    (batch.agg(F.greatest(F.max("ts"), F.lit(latest).cast("long")).alias("latest"), (F.count("*") + n).alias("n"))
     .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))


def windows_with_lateness(readings: DataFrame, folder: str, length: int = 15, delay: int = 2, allowed: int = 60,
                          trigger: dict | None = None):
    """Start a job that keeps the lowest reading per sensor and window while late ones may come.

    A window's result is published again by each micro-batch that brings readings for it,
    until the watermark is ``allowed`` seconds past its end. Readings that come later go to
    an output of their own. Returns (query, LateRun); see ``late_readings``,
    ``window_updates`` and ``final_windows`` for the results.
    """
    run = LateRun(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("seq", "id", "ts", "temp").persist()
        try:
            latest, n = _carried(spark, run.carried, batch_id)
            tagged = lateness.tag_late_rows(batch, length, delay, allowed, earlier=latest)
            output = F.when(F.col("tag") == lateness.LATE, LATE).otherwise(WINDOWED)
            written = f"{run.readings}/batch_id={batch_id}"
            write_outputs(tagged.withColumn("output", output), "output", written)
            fresh = read_output(spark, written, "output", WINDOWED, TAGGED).select("seq", "id", "ts", "temp")
            if batch_id:
                fresh = fresh.unionByName(_published(spark, run, batch_id, fresh, length, latest, delay + allowed))
            (windows.lowest_reading(fresh, length)
             .write.mode("overwrite").parquet(f"{run.windows}/batch_id={batch_id}"))
            _carry(batch, run.carried, batch_id, latest, n)
        finally:
            batch.unpersist()

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(), run


def _published(spark: SparkSession, run: LateRun, batch_id: int, fresh: DataFrame, length: int, latest: int | None,
               kept: int) -> DataFrame:
    """Lowest readings published before for the windows of ``fresh``. Discarded windows are not read."""
    before = window_updates(spark, run).where(F.col("batch_id") < batch_id)
    if latest is not None:
        before = before.where(F.col("window_end") > F.timestamp_seconds(F.lit(latest - kept)))
    touched = fresh.select("id", F.timestamp_seconds(lateness.window_start("ts", length)).alias("window_start")).distinct()
    return before.join(touched, ["id", "window_start"], "left_semi").select("seq", "id", "ts", "temp")


def late_readings(spark: SparkSession, run: LateRun) -> DataFrame:
    """Readings that came after their window was discarded: seq, id, ts, temp, window_end, wm_before."""
    return read_output(spark, run.readings, "output", LATE, f"{TAGGED}, batch_id long").drop("tag", "batch_id")


def windowed_readings(spark: SparkSession, run: LateRun) -> DataFrame:
    """All other readings, with the same columns."""
    return read_output(spark, run.readings, "output", WINDOWED, f"{TAGGED}, batch_id long").drop("tag", "batch_id")


def window_updates(spark: SparkSession, run: LateRun) -> DataFrame:
    """Every published result of every window, with the micro-batch that published it."""
    return spark.read.schema(f"{WINDOWS}, batch_id long").parquet(run.windows)


def final_windows(spark: SparkSession, run: LateRun) -> DataFrame:
    """The last published result of each window: id, window_start, window_end, seq, ts, temp."""
    last = F.max_by(F.struct("seq", "ts", "temp"), "batch_id").alias("last")
    return (window_updates(spark, run).groupBy("id", "window_start", "window_end").agg(last)
            .select("id", "window_start", "window_end", "last.*"))


def number_readings(readings: DataFrame, folder: str, trigger: dict | None = None):
    """Start a job that numbers readings 1, 2, 3... in arrival order across micro-batches and
    restarts: seq, n. Returns (query, LateRun); read the result with ``numbered_readings``."""
    run = LateRun(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest, n = _carried(batch.sparkSession, run.carried, batch_id)
        numbered = keyed_state.number_all(batch).withColumn("n", F.col("n") + n)
        numbered.write.mode("overwrite").parquet(f"{run.readings}/batch_id={batch_id}")
        _carry(batch, run.carried, batch_id, latest, n)

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(), run


def numbered_readings(spark: SparkSession, run: LateRun) -> DataFrame:
    """The numbers given so far: seq, n."""
    return spark.read.schema("seq long, n long").parquet(run.readings).select("seq", "n")
