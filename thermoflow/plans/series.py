"""Jobs that turn readings into episodes and regular series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import series
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings


def high_temp_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0, width: int = WIDTH) -> DataFrame:
    """When each sensor was above ``threshold``, for how many readings, and its
    peak: first_seq, id, started_at, ended_at, cnt, max_temp."""
    return series.high_episodes(valid_readings(read_readings(spark, data_dir)), threshold, width)


def minute_temp_series(spark: SparkSession, data_dir: str, step: int = 60, max_age: int = 600) -> DataFrame:
    """Each sensor's temperature at every full minute, from its latest reading of
    the last ten minutes: id, minute_ts, temp, age_s."""
    return series.regular_series(valid_readings(read_readings(spark, data_dir)), step, max_age)
