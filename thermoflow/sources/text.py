"""Text files and sockets as lines, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``: file_name, line.
    Streams pick up new files as they appear (a replayable source)."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as a stream, for development only: the socket
    source is not replayable, so a restarted query cannot recover lost input."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))
