"""Jobs keeping per-sensor state in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import keyed_state
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading numbered 1, 2, 3... in seq order: seq, n."""
    return keyed_state.number_all(read_readings(spark, data_dir))


def running_count_by_key(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Each sensor's readings numbered in seq order: seq, id, n."""
    r = read_readings(spark, data_dir).where(F.col("id").isNotNull())
    return keyed_state.number_per_key(r, width)


def keyed_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid temperatures per sensor in seq order: id, temps."""
    return keyed_state.history(valid_readings(read_readings(spark, data_dir)))


def recent_temps_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten valid temperatures of each sensor, oldest first: id, temps."""
    return keyed_state.recent(valid_readings(read_readings(spark, data_dir)))


def keyed_map_last_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, event hour to the latest-arriving temperature:
    id, last_by_hour."""
    return keyed_state.last_by_hour(valid_readings(read_readings(spark, data_dir)))


def keyed_reduce_running_max(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Running maximum temperature per sensor, per reading: seq, id, max_temp."""
    return keyed_state.running_max(valid_readings(read_readings(spark, data_dir)), width)


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid reading of each sensor by arrival: id, seq, ts, temp."""
    return keyed_state.latest(valid_readings(read_readings(spark, data_dir)))


def keyed_state_ttl(spark: SparkSession, data_dir: str, idle: int = 600, width: int = WIDTH) -> DataFrame:
    """Count and last temperature of the sensors not yet forgotten at the end of
    input; ``idle`` seconds without a reading forget a sensor: id, cnt, last_temp."""
    return keyed_state.unforgotten(valid_readings(read_readings(spark, data_dir)), idle, width)
