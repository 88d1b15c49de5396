"""Windowed aggregates over readings: tumbling event-time windows, sessions,
row frames and count windows.

Tumbling windows are computed from integer event time (epoch seconds) with a
hash aggregate keyed by (id, window start), so partial aggregation happens
map-side and a busy sensor's window is combined from many partial results.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.lateness import window_start
from thermoflow.operators.ordered import (
    WIDTH,
    Running,
    task_count,
    time_then_seq_buckets,
    with_previous,
    with_running,
)


def _ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def tumbling(readings: DataFrame, length: int, *aggs: Column, key: str = "id") -> DataFrame:
    """Aggregate per key and epoch-aligned window [k*L, (k+1)*L) of ``ts``.

    Output: key, window_start, window_end (timestamps, end exclusive), then the
    aggregates."""
    start = window_start("ts", length)
    grouped = readings.withColumn("_ws", start).groupBy(key, "_ws").agg(*aggs)
    return (grouped.withColumn("window_start", _ts(F.col("_ws")))
            .withColumn("window_end", _ts(F.col("_ws") + length))
            .select(key, "window_start", "window_end", *[c for c in grouped.columns if c not in (key, "_ws")]))


def count_avg(readings: DataFrame, length: int) -> DataFrame:
    """Reading count and mean temperature per sensor and window."""
    return tumbling(readings, length, F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))


def lowest_reading(readings: DataFrame, length: int) -> DataFrame:
    """The whole reading with the lowest temperature per sensor and window;
    among equal temperatures the first to arrive (smallest seq) wins."""
    # Plain columns keep both steps hash aggregates: first one row per temperature,
    # then the lowest of these.
    start = window_start("ts", length)
    firsts = (readings.groupBy("id", start.alias("_start"), "temp")
              .agg(F.min_by("ts", "seq").alias("_ts"), F.min("seq").alias("seq")))
    lowest = firsts.groupBy("id", "_start").agg(
        F.min_by("seq", "temp").alias("seq"), F.min_by("_ts", "temp").alias("ts"), F.min("temp").alias("temp"))
    return lowest.select("id", _ts(F.col("_start")).alias("window_start"),
                         _ts(F.col("_start") + length).alias("window_end"), "seq", "ts", "temp")


def window_apply(readings: DataFrame, length: int,
                 fn: Callable[[Column], list[Column]]) -> DataFrame:
    """Hand each sensor's complete window to ``fn`` at once.

    ``fn`` receives the window's readings as an array of structs
    (seq, ts, temp) sorted by seq and returns output columns; it runs as JVM
    array expressions. For logic that needs Python, see
    ``window_apply_pandas``."""
    rows = F.sort_array(F.collect_list(F.struct("seq", "ts", "temp"))).alias("_rows")
    out = tumbling(readings, length, rows)
    return out.select("id", "window_start", "window_end", *fn(F.col("_rows")))


def count_and_temps(rows: Column) -> list[Column]:
    """Window function for ``window_apply``: count and the temperatures by seq."""
    return [F.size(rows).cast("bigint").alias("cnt"),
            F.transform(rows, lambda r: r["temp"]).alias("temps")]


def window_apply_pandas(readings: DataFrame, length: int, fn, schema: str) -> DataFrame:
    """Hand each sensor's complete window, as a pandas DataFrame sorted by seq,
    to the Python function ``fn(key, pdf)`` via ``applyInPandas``; groups are
    (id, window start)."""
    keyed = readings.withColumn("window_start", _ts(window_start("ts", length)))
    return keyed.groupBy("id", "window_start").applyInPandas(fn, schema)


def session_counts(readings: DataFrame, gap: int) -> DataFrame:
    """Sessions per sensor: consecutive readings (by ts) at most ``gap`` seconds
    apart belong together. Output: id, session_start (first ts), session_end
    (last ts + gap, exclusive), cnt.

    Sessions depend only on each sensor's distinct times, so rows are first
    counted per (id, ts); the session merge then sees at most one row per sensor
    and second, however many readings share a second. Few do, so rows are dealt out
    by sensor and hour before they are counted: no task holds more than its share.
    """
    tasks = task_count(readings)
    hour = F.floor(F.col("ts") / 3600)
    per_second = (readings.select("id", "ts", hour.alias("_hour")).repartition(tasks, "id", "_hour")
                  .groupBy("id", "_hour", "ts").agg(F.count(F.lit(1)).alias("_n")))
    sessions = (per_second.repartition(tasks, "id")
                .groupBy("id", F.session_window(_ts(F.col("ts")), f"{gap} seconds").alias("s"))
                .agg(F.sum("_n").alias("cnt")))
    return sessions.select("id", F.col("s.start").alias("session_start"),
                           F.col("s.end").alias("session_end"), "cnt")


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Count, min, max and mean temperature per sensor and UTC clock hour."""
    out = tumbling(readings, 3600, F.count(F.lit(1)).alias("cnt"), F.min("temp").alias("min_temp"),
                   F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))
    return out.drop("window_end")


def hourly_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and hour, with a
    mergeable quantile summary (rank error at most n / accuracy)."""
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy).alias("_q")
    out = tumbling(readings, 3600, F.count(F.lit(1)).alias("cnt"), q)
    return out.select("id", "window_start", "cnt", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def over_rows(readings: DataFrame, preceding: int = 2, width: int = WIDTH) -> DataFrame:
    """For each reading: count and mean temperature of it and up to
    ``preceding`` readings directly before it of the same sensor, in (ts, seq)
    order. Output: seq, id, ts, cnt, avg_temp."""
    framed = with_previous(readings.select("seq", "id", "ts", "temp"), "id", ["ts", "seq"], "temp",
                           preceding, out="_prev", bucket_fn=time_then_seq_buckets("ts", "seq"),
                           width=width)
    cnt = F.size("_prev") + 1
    total = F.aggregate("_prev", F.lit(0.0), lambda acc, x: acc + x) + F.col("temp")
    return framed.select("seq", "id", "ts", cnt.cast("bigint").alias("cnt"), (total / cnt).alias("avg_temp"))


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2, width: int = WIDTH) -> DataFrame:
    """Sliding count window per sensor: on every ``slide``-th reading (by seq),
    the mean temperature of its last ``size`` readings (fewer at the start).
    Output: id, n, avg_temp."""
    base = readings.select("seq", "id", "temp")
    numbered = with_running(base, "id", ["seq"], [Running("n", "count")], width=width)
    framed = with_previous(numbered, "id", ["seq"], "temp", size - 1, out="_prev", width=width)
    cnt = F.size("_prev") + 1
    total = F.aggregate("_prev", F.lit(0.0), lambda acc, x: acc + x) + F.col("temp")
    return (framed.where(F.col("n") % slide == 0)
            .select("id", F.col("n").cast("bigint").alias("n"), (total / cnt).alias("avg_temp")))
