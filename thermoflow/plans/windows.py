"""Windowed aggregate jobs over sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import windows
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(read_readings(spark, data_dir))


def over_rows_avg(spark: SparkSession, data_dir: str, preceding: int = 2, width: int = WIDTH) -> DataFrame:
    """Count and mean of each reading and the two before it (event-time order):
    seq, id, ts, cnt, avg_temp."""
    return windows.over_rows(_valid(spark, data_dir), preceding, width)


def count_window_avg(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2, width: int = WIDTH) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten:
    id, n, avg_temp."""
    return windows.count_window_avg(_valid(spark, data_dir), size, slide, width)


def tumble_count_avg(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Count and mean per sensor and 10-second window: id, window_end, cnt,
    avg_temp."""
    return windows.count_avg(_valid(spark, data_dir), length).select("id", "window_end", "cnt", "avg_temp")


def window_count(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Readings per sensor and 15-second window: id, window_start,
    window_end, cnt."""
    return windows.tumbling(_valid(spark, data_dir), length, F.count(F.lit(1)).alias("cnt"))


def window_apply_count(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Each sensor's complete 15-second window handed to one function that
    returns its count and temperatures: id, window_start, window_end, cnt,
    temps."""
    return windows.window_apply(_valid(spark, data_dir), length, windows.count_and_temps)


def window_min_by(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Lowest reading per sensor and 15-second window: id, window_start,
    window_end, seq, ts, temp."""
    return windows.lowest_reading(_valid(spark, data_dir), length)


def session_windows(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Sessions of readings at most a minute apart: id, session_start,
    session_end, cnt."""
    return windows.session_counts(_valid(spark, data_dir), gap)


def hourly_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean per sensor and hour: id, window_start, cnt,
    min_temp, max_temp, avg_temp."""
    return windows.hourly_stats(_valid(spark, data_dir))


def approx_temp_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor and hour:
    id, window_start, cnt, p50, p95."""
    return windows.hourly_quantiles(_valid(spark, data_dir))
