"""Jobs about event time: watermarks, late readings and windows that close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import lateness, windows
from thermoflow.session import new_run_dir
from thermoflow.sources import read_readings, valid_readings

WINDOW, DELAY, LATENESS = 15, 2, 60


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(read_readings(spark, data_dir))


def watermark_per_arrival(spark: SparkSession, data_dir: str, delay: int = DELAY) -> DataFrame:
    """Watermark in force before each valid reading arrives: seq, wm_before."""
    v = _valid(spark, data_dir).select("seq", "ts")
    return lateness.with_watermark_before(v, delay).select("seq", "wm_before")


def late_row_tags(spark: SparkSession, data_dir: str, length: int = WINDOW, delay: int = DELAY,
                  allowed: int = LATENESS) -> DataFrame:
    """Each valid reading tagged on_time, refire or late:
    seq, id, ts, window_end, wm_before, tag."""
    tagged = lateness.tag_late_rows(_valid(spark, data_dir).select("seq", "id", "ts"), length, delay, allowed)
    return tagged.select("seq", "id", "ts", "window_end", "wm_before", "tag")


def late_aware_window_min(spark: SparkSession, data_dir: str, length: int = WINDOW, delay: int = DELAY,
                          allowed: int = LATENESS) -> DataFrame:
    """Final lowest reading per sensor and window once late readings are
    excluded: id, window_start, window_end, seq, ts, temp."""
    tagged = lateness.tag_late_rows(_valid(spark, data_dir), length, delay, allowed)
    kept = tagged.where(F.col("tag") != lateness.LATE).select("seq", "id", "ts", "temp")
    return windows.lowest_reading(kept, length)


def late_side_output(spark: SparkSession, data_dir: str, length: int = WINDOW, delay: int = DELAY,
                     allowed: int = LATENESS) -> DataFrame:
    """Valid readings whose window was already discarded when they arrived:
    seq, id, ts, temp, window_end, wm_before."""
    tagged = lateness.tag_late_rows(_valid(spark, data_dir), length, delay, allowed)
    return (tagged.where(F.col("tag") == lateness.LATE)
            .select("seq", "id", "ts", "temp", "window_end", "wm_before"))


def late_data_report(spark: SparkSession, data_dir: str, length: int = WINDOW, delay: int = DELAY,
                     allowed: int = LATENESS) -> DataFrame:
    """Per sensor, readings on time, refiring a window, and late:
    id, n_on_time, n_refire, n_late."""
    tagged = lateness.tag_late_rows(_valid(spark, data_dir).select("seq", "id", "ts"), length, delay, allowed)

    def n(tag: str):
        return F.count(F.when(F.col("tag") == tag, 1))

    return tagged.groupBy("id").agg(n(lateness.ON_TIME).alias("n_on_time"),
                                    n(lateness.REFIRE).alias("n_refire"),
                                    n(lateness.LATE).alias("n_late"))


def streaming_tumble_count_avg(spark: SparkSession, data_dir: str, length: int = 10,
                               delay: int = DELAY) -> DataFrame:
    """10-second window count and mean per sensor, dropping readings whose
    window had closed under a 2-second watermark: id, window_end, cnt,
    avg_temp. Batch replay of the stream job in ``thermoflow.streaming``."""
    kept = lateness.drop_closed_windows(_valid(spark, data_dir), length, delay)
    return windows.count_avg(kept, length).select("id", "window_end", "cnt", "avg_temp")


def ascending_watermark_count(spark: SparkSession, data_dir: str, length: int = WINDOW) -> DataFrame:
    """15-second window counts for input assumed in time order: a reading
    behind the latest time seen drops when its window has closed:
    id, window_start, window_end, cnt."""
    kept = lateness.drop_closed_windows(_valid(spark, data_dir), length, 0)
    return windows.tumbling(kept, length, F.count(F.lit(1)).alias("cnt"))


def correct_published_windows(spark: SparkSession, data_dir: str, length: int = 10, delay: int = DELAY) -> DataFrame:
    """Windows published without their late readings, and their complete values:
    id, window_end, published_cnt, published_avg, complete_cnt, complete_avg.

    Writes the published window table with these values put in to a new folder
    (``windows``), and the corrections beside it."""
    folder = new_run_dir(spark, "corrected-windows")
    lateness.missed_by_windows(_valid(spark, data_dir), length, delay).write.parquet(f"{folder}/corrections")
    missed = spark.read.parquet(f"{folder}/corrections")
    published = streaming_tumble_count_avg(spark, data_dir, length, delay)
    lateness.corrected_windows(published, missed).write.parquet(f"{folder}/windows")
    return missed
