"""Event-time watermarks, late-data tags and watermark-driven window drops.

The watermark in force before a reading arrives is the largest event time among
all earlier arrivals (all sensors) minus a fixed delay. Advancing it per reading
in ``seq`` order makes every result deterministic, so a batch replay of a topic
gives the same tags as any run.

The watermark is a running maximum over the whole input; it is computed in
``seq`` ranges (``with_global_running``), so no task sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.ordered import Running, with_global_running

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def window_start(ts: Column | str, length: int) -> Column:
    """Start of the epoch-aligned window [k*L, (k+1)*L) holding ``ts``, in
    epoch seconds (exact integer arithmetic, negative times included)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.pmod(ts, F.lit(length))


def with_watermark_before(readings: DataFrame, delay: int, seq_col: str = "seq",
                          ts_col: str = "ts", out: str = "wm_before",
                          range_width: int = 1_000_000, earlier: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``ts_col`` among rows with a smaller ``seq_col``,
    minus ``delay`` seconds; null for the first row. Never decreases along seq.
    ``earlier`` is the largest ``ts_col`` of rows that arrived before all of these."""
    running = with_global_running(
        readings, seq_col, [Running("_max_before", "max", ts_col, inclusive=False)], range_width)
    latest = F.greatest(F.col("_max_before"), F.lit(earlier).cast("long"))  # skips nulls
    return running.withColumn(out, latest - F.lit(delay)).drop("_max_before")


def tag_late_rows(readings: DataFrame, length: int = 15, delay: int = 2, lateness: int = 60,
                  range_width: int = 1_000_000, earlier: int | None = None) -> DataFrame:
    """Tag each valid reading for windows of ``length`` seconds under a watermark
    ``delay`` behind and ``lateness`` seconds of allowed lateness.

    'late' when wm_before >= window_end + lateness (the window has been
    discarded), 'refire' when window_end <= wm_before < window_end + lateness
    (the window fired and fires again with this reading), else 'on_time'
    (including the first reading). Adds window_end, wm_before and tag.
    ``earlier`` is the latest event time that arrived before these readings.
    """
    wm = with_watermark_before(readings, delay, range_width=range_width, earlier=earlier)
    end = window_start("ts", length) + F.lit(length)
    tag = (F.when(F.col("wm_before") >= F.col("window_end") + lateness, F.lit(LATE))
           .when(F.col("wm_before") >= F.col("window_end"), F.lit(REFIRE))
           .otherwise(F.lit(ON_TIME)))
    return wm.withColumn("window_end", end).withColumn("tag", tag)


def drop_closed_windows(readings: DataFrame, length: int, delay: int,
                        range_width: int = 1_000_000) -> DataFrame:
    """Keep readings whose window is still open when they arrive: the window
    end (k+1)*L is above the watermark in force (or there is none yet). This is
    what a streaming windowed aggregate with that watermark drops, made exact
    per arrival. Adds window_start and wm_before."""
    wm = with_watermark_before(readings, delay, range_width=range_width)
    start = window_start("ts", length)
    return (wm.withColumn("window_start", start)
              .where(F.col("wm_before").isNull() | (F.col("window_start") + length > F.col("wm_before"))))


def missed_by_windows(readings: DataFrame, length: int, delay: int, range_width: int = 1_000_000) -> DataFrame:
    """Windows that were published without some of their readings, because these
    came after the watermark had closed them: id, window_end, the published count
    and mean (0 and null if never published), the complete count and mean."""
    wm = with_watermark_before(readings, delay, range_width=range_width)
    end = window_start("ts", length) + F.lit(length)
    in_time = F.col("wm_before").isNull() | (F.col("_end") > F.col("wm_before"))
    published = F.when(in_time, F.col("temp"))
    counted = wm.withColumn("_end", end).groupBy("id", "_end").agg(
        F.count(published).alias("published_cnt"), F.avg(published).alias("published_avg"),
        F.count("temp").alias("complete_cnt"), F.avg("temp").alias("complete_avg"))
    return (counted.where("complete_cnt > published_cnt")
            .select("id", F.timestamp_seconds("_end").alias("window_end"),
                    "published_cnt", "published_avg", "complete_cnt", "complete_avg"))


def corrected_windows(published: DataFrame, missed: DataFrame) -> DataFrame:
    """``published`` windows (id, window_end, cnt, avg_temp) with the complete values
    of ``missed`` put in, and the windows that were never published added."""
    complete = missed.select("id", "window_end", F.col("complete_cnt").alias("cnt"),
                             F.col("complete_avg").alias("avg_temp"))
    return published.join(missed, ["id", "window_end"], "left_anti").unionByName(complete)
