"""Alert jobs over sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import alerts
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings


def jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0, width: int = WIDTH) -> DataFrame:
    """Sensors whose temperature changed by at least ``threshold`` between two
    consecutive valid readings (arrival order): seq, id, previous, current."""
    return alerts.jump_alerts(valid_readings(read_readings(spark, data_dir)), threshold, width)


def rising_alert(spark: SparkSession, data_dir: str, interval: int = 10, width: int = WIDTH) -> DataFrame:
    """Sensors whose temperature rose with no fall within ``interval`` seconds
    of event time: armed_seq, id, armed_at, fired_at."""
    return alerts.rising_alerts(valid_readings(read_readings(spark, data_dir)), interval, width=width)


def event_time_timer_fires(spark: SparkSession, data_dir: str, offset: int = 10) -> DataFrame:
    """Event-time timers registered at ts + ``offset`` by every valid reading;
    registrations for the same sensor and time are one timer, and all fire by
    the end of input: id, fire_at, registrations."""
    v = valid_readings(read_readings(spark, data_dir))
    return (v.groupBy("id", (F.col("ts") + offset).alias("fire_at"))
            .agg(F.count(F.lit(1)).alias("registrations")))


def jump_alert_hourly_counts(spark: SparkSession, data_dir: str, threshold: float = 10.0, width: int = WIDTH) -> DataFrame:
    """Jump alerts per sensor and UTC hour of the alerting reading's event
    time: id, window_start, n_alerts."""
    v = valid_readings(read_readings(spark, data_dir))
    with_ts = alerts.jump_alerts(v, threshold, width, extra=("ts",))
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    return (with_ts.groupBy("id", F.timestamp_seconds(hour).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_alerts")))
