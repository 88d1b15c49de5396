"""Routing one input to several outputs (side outputs) and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_threshold(readings: DataFrame, threshold: float = 30.0, out: str = "route") -> DataFrame:
    """Tag each reading 'high' when temp > threshold, else 'low' (exactly the
    threshold is low)."""
    return readings.withColumn(out, F.when(F.col("temp") > threshold, "high").otherwise("low"))


def split_routes(df: DataFrame, route: Column | str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """One DataFrame per route name, all reading the same (tagged) input. To
    write them all while reading the input once, use ``thermoflow.sinks.outputs``."""
    route = F.col(route) if isinstance(route, str) else route
    return {name: df.where(route == name) for name in names}
