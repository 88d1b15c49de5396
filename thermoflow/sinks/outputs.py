"""Several outputs written in one pass over their input and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_outputs(routed: DataFrame, route: str, folder: str) -> None:
    """Write each row of ``routed`` to the output that its column ``route`` names.

    One job reads the input once and writes all outputs; they appear together when it
    commits, and a repeated write replaces all of them. The outputs are subfolders of
    ``folder``, so reading one doesn't touch the others.
    """
    routed.write.mode("overwrite").partitionBy(route).parquet(folder)


def read_output(spark: SparkSession, folder: str, route: str, name: str, schema: str) -> DataFrame:
    """The rows of one output; none if no row was routed there. ``schema`` has its columns
    without ``route``, and those of subfolders above it, if any."""
    rows = spark.read.schema(f"{schema}, {route} string").parquet(folder)
    return rows.where(rows[route] == name).drop(route)
