"""Episodes above a threshold, and regular series from irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import (
    BUCKET_COLS,
    WIDTH,
    Running,
    task_count,
    time_then_seq_buckets,
    with_ranges,
    with_running,
)

DAY = 86_400


def high_episodes(readings: DataFrame, threshold: float = 30.0, width: int = WIDTH) -> DataFrame:
    """Longest unbroken runs of a sensor's readings above ``threshold``, in
    (ts, seq) order: first_seq, id, started_at, ended_at, cnt, max_temp.

    ``ended_at`` is the time of the reading that ended the run, null if there is
    none. The readings of a run and the one that ends it have the same number of
    lower readings before them, so grouping by that number needs no list of rows.
    A low reading right after another ends nothing and is dropped before that.
    """
    marked = with_ranges(readings.select("seq", "id", "ts", "temp", (F.col("temp") <= threshold).cast("int").alias("low")),
                         "id", time_then_seq_buckets("ts", "seq"), width)
    in_range = Window.partitionBy("id", *BUCKET_COLS).orderBy("ts", "seq")
    after_low = F.coalesce(F.lag("low").over(in_range) == 1, F.lit(False))
    runs = with_running(marked.withColumn("after_low", after_low), "id", ["ts", "seq"],
                        [Running("run", "sum", "low", inclusive=False), Running("n", "count")], width=width)
    high = F.col("low") == 0
    episodes = (runs.where(high | ~F.col("after_low")).groupBy("id", F.coalesce("run", F.lit(0)).alias("run")).agg(
        F.min_by("seq", F.when(high, F.col("n"))).alias("first_seq"),
        F.min(F.when(high, F.col("ts"))).alias("started_at"),
        F.max(F.when(~high, F.col("ts"))).alias("ended_at"),
        F.count_if(high).alias("cnt"),
        F.max(F.when(high, F.col("temp"))).alias("max_temp")))
    return (episodes.where("cnt > 0")
            .select("first_seq", "id", "started_at", "ended_at", "cnt", "max_temp"))


def regular_series(readings: DataFrame, step: int = 60, max_age: int = 600) -> DataFrame:
    """Each sensor's temperature at every multiple of ``step`` seconds: that of its
    latest reading, while it is younger than ``max_age``: id, minute_ts, temp, age_s.

    Only the last reading before each step can count, so readings are reduced to
    one per sensor and step first, dealt out by sensor and hour. These are cut into
    days; one whose time in force reaches into the next day is taken there too, so no
    task gets more of a sensor than a day's steps.
    """
    def at_step(seconds):
        return seconds - F.pmod(seconds, F.lit(step))

    tasks = task_count(readings)
    first = at_step(F.col("ts") + step - 1)
    dealt = (readings.select("seq", "id", "ts", "temp", first.alias("first"), F.floor(first / 3600).alias("hour"))
             .repartition(tasks, "id", "hour"))
    per_second = dealt.groupBy("id", "hour", "first", "ts").agg(F.max_by("temp", "seq").alias("temp"))
    latest = (per_second.groupBy("id", "hour", "first")
              .agg(F.max_by("temp", "ts").alias("temp"), F.max("ts").alias("ts"))
              .withColumn("last", at_step(F.col("ts") + max_age - 1)).where("first <= last"))
    day = F.explode(F.sequence(F.floor(F.col("first") / DAY), F.floor(F.col("last") / DAY)))
    days = latest.withColumn("day", day).repartition(tasks, "id", "day")
    following = F.lead("first").over(Window.partitionBy("id", "day").orderBy("first"))
    end = readings.agg(at_step(F.max("ts"))).scalar()
    spans = (days.withColumn("until", F.least("last", following - step, at_step((F.col("day") + 1) * DAY - 1), end))
             .withColumn("since", F.greatest("first", at_step(F.col("day") * DAY + step - 1)))
             .where("since <= until"))
    return (spans.withColumn("minute_ts", F.explode(F.sequence("since", "until", F.lit(step).cast("bigint"))))
            .select("id", "minute_ts", "temp", (F.col("minute_ts") - F.col("ts")).alias("age_s")))
