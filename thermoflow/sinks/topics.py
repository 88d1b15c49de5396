"""Message topics: key-less text messages.

Writing needs Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); the payload columns are built here so they can be
checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The message frame a topic writer takes: a string ``value`` and no key."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Write each row's ``value_col`` as one message of ``topic`` (batch)."""
    (topic_payload(df, value_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_topic(spark, bootstrap_servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Read a topic's messages as (topic_partition, msg_offset, arrival_ts,
    value) with the value as text."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))
