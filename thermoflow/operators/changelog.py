"""Retraction changelogs of running per-key aggregates.

An updating result (count and mean per sensor) is written as messages: every
reading after a key's first withdraws the key's previous row (is_add false) and
adds the new one (is_add true). Replaying the log in order, withdrawal first,
leaves the plain grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.ordered import WIDTH, Running, with_running

CHANGELOG_COLUMNS = ("seq", "is_add", "id", "cnt", "avg_temp")


def running_count_sum(readings: DataFrame, width: int = WIDTH, earlier: DataFrame | None = None) -> DataFrame:
    """Each reading with its sensor's count and sum up to it, and the sum before it: seq, id,
    _cnt, _sum, _psum. ``earlier`` (id, cnt, total) has what the sensors start from."""
    running = with_running(readings.select("seq", "id", "temp"), "id", ["seq"],
                           [Running("_cnt", "count"), Running("_sum", "sum", "temp"),
                            Running("_psum", "sum", "temp", inclusive=False)], width=width)
    if earlier is None:
        return running
    total = F.coalesce("total", F.lit(0.0))
    return running.join(earlier, "id", "left").select(
        "seq", "id", (F.col("_cnt") + F.coalesce("cnt", F.lit(0))).alias("_cnt"), (F.col("_sum") + total).alias("_sum"),
        (F.coalesce("_psum", F.lit(0.0)) + total).alias("_psum"))


def changes(running: DataFrame) -> DataFrame:
    """The changelog of ``running_count_sum``: seq, is_add, id, cnt, avg_temp."""
    add = F.struct(F.lit(True).alias("is_add"), F.col("_cnt").alias("cnt"),
                   (F.col("_sum") / F.col("_cnt")).alias("avg_temp"))
    withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("_cnt") - 1).alias("cnt"),
                        (F.col("_psum") / (F.col("_cnt") - 1)).alias("avg_temp"))
    msgs = F.when(F.col("_cnt") > 1, F.array(withdraw, add)).otherwise(F.array(add))
    return (running.select("seq", "id", F.explode(msgs).alias("m"))
            .select("seq", "m.is_add", "id", F.col("m.cnt").cast("bigint").alias("cnt"), "m.avg_temp"))


def count_avg_changelog(readings: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per-sensor (cnt, avg_temp) changelog in seq order. Output: seq, is_add,
    id, cnt, avg_temp; a key with n readings gives 2n - 1 rows."""
    return changes(running_count_sum(readings, width))


def apply_changelog(log: DataFrame, key: str = "id") -> DataFrame:
    """The result a changelog leaves: per key, the last added row unless a later
    withdrawal removed it. Used to check a log against the grouped result."""
    order = F.struct("seq", F.col("is_add").cast("int"))
    last = log.groupBy(key).agg(F.max_by(F.struct(*[c for c in log.columns if c != key]), order).alias("m"))
    return last.where(F.col("m.is_add")).select(key, "m.*").drop("seq", "is_add")
