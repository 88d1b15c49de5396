"""Jobs over the raw readings topic (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.numbers import double_to_text
from thermoflow.operators import parsing
from thermoflow.sources import read_messages


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from every message value that parses, copies included:
    topic_partition, msg_offset, id, ts, temp."""
    return parsing.parse_readings(read_messages(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that does not parse, with the first failing check:
    topic_partition, msg_offset, value, reason."""
    return parsing.quarantine(read_messages(spark, data_dir))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic_partition, msg_offset), all columns as stored."""
    return parsing.dedupe_messages(read_messages(spark, data_dir))


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated field of every non-null value:
    topic_partition, msg_offset, field_no, field."""
    return parsing.value_fields(read_messages(spark, data_dir))


def lines_with_prefix(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Messages whose value starts with ``prefix`` (case-sensitive)."""
    return parsing.with_prefix(read_messages(spark, data_dir), prefix)


def csv_text(id_col: str, temp_col: str):
    """``id,temperature`` CSV text: the id quoted (inner quotes doubled) when it
    holds a double quote, the temperature in Java's shortest form."""
    idc = F.col(id_col)
    quoted = F.when(idc.contains('"'), F.concat(F.lit('"'), F.regexp_replace(idc, '"', '""'), F.lit('"')))\
        .otherwise(idc)
    return F.concat(quoted, F.lit(","), double_to_text(F.col(temp_col)))


def sensor_topic_rows(messages: DataFrame, sensor_id: str) -> DataFrame:
    """Distinct valid messages of one sensor as id,temperature CSV values."""
    # Copies of a message parse alike, so only short typed rows are compared.
    parsed = parsing.parse_readings(messages).where(F.col("id") == sensor_id)
    return (parsing.dedupe_messages(parsed)
            .select("topic_partition", "msg_offset", csv_text("id", "temp").alias("value")))


def topic_filter_to_topic(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """One sensor's distinct valid messages as id,temperature CSV message
    values for another topic: topic_partition, msg_offset, value."""
    return sensor_topic_rows(read_messages(spark, data_dir), sensor_id)


def topic_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, count and mean temperature of its distinct valid messages."""
    parsed = parsing.dedupe_messages(parsing.parse_readings(read_messages(spark, data_dir)))
    return parsed.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the topic: offsets, messages, copies, gaps, and how many
    values parse."""
    return parsing.audit_delivery(read_messages(spark, data_dir))
