"""Typed access to the tables the jobs read.

Every reader declares its schema instead of inferring it, selects only the
columns a job asks for (so Parquet reads prune columns) and leaves filters to
the caller, where Catalyst pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sensor reading as it arrives: arrival number, sensor id, event time in
# epoch seconds and temperature in degrees.
READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType(), True),
    T.StructField("ts", T.LongType(), True),
    T.StructField("temp", T.DoubleType(), True),
])

# One raw message of the readings topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

# One line of a text file.
WORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

# Current temperature per sensor: the target of the latest-temperature upsert.
SENSOR_TEMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("temp", T.DoubleType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings", READING_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages", MESSAGE_SCHEMA)


def read_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines", WORD_LINE_SCHEMA)


def read_sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_temp", SENSOR_TEMP_SCHEMA)


def is_valid_reading(id_col: str = "id", ts_col: str = "ts",
                     temp_col: str = "temp") -> Column:
    """A reading is usable when id, time and temperature are present and the
    temperature is a number (not NaN)."""
    return (F.col(id_col).isNotNull() & F.col(ts_col).isNotNull()
            & F.col(temp_col).isNotNull() & ~F.isnan(F.col(temp_col)))


def valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a missing id, time or temperature, or a NaN one.

    Ids are kept exactly as stored: ``Sensor_1`` and ``sensor_1 `` are keys of
    their own.
    """
    return readings.where(is_valid_reading())
