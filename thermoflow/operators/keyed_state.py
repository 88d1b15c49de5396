"""Per-key state over readings in arrival order, in batch form: counters,
append-only histories, maps of last values, running folds and latest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import WIDTH, Running, with_global_running, with_previous, with_running


def number_all(readings: DataFrame, range_width: int = 1_000_000) -> DataFrame:
    """Number every row 1, 2, 3... in seq order over the whole input. Counts
    are taken per seq range and offset by the totals of earlier ranges."""
    return (with_global_running(readings.select("seq"), "seq", [Running("n", "count")], range_width)
            .select("seq", F.col("n").cast("bigint").alias("n")))


def number_per_key(readings: DataFrame, width: int = WIDTH) -> DataFrame:
    """Number each sensor's rows 1, 2, 3... in seq order."""
    out = with_running(readings.select("seq", "id"), "id", ["seq"], [Running("n", "count")], width=width)
    return out.select("seq", "id", F.col("n").cast("bigint").alias("n"))


def running_max(readings: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per reading, the sensor's largest temperature so far (a reducing fold)."""
    out = with_running(readings.select("seq", "id", "temp"), "id", ["seq"],
                       [Running("max_temp", "max", "temp")], width=width)
    return out.select("seq", "id", "max_temp")


def history(readings: DataFrame) -> DataFrame:
    """All temperatures per sensor in seq order, repeats kept (list state)."""
    rows = F.sort_array(F.collect_list(F.struct("seq", "temp")))
    return readings.groupBy("id").agg(F.transform(rows, lambda r: r["temp"]).alias("temps"))


def hour_key(ts: str = "ts"):
    """UTC event hour of epoch seconds as 'yyyy-MM-dd HH', independent of the
    session time zone."""
    day = F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))
    hour = F.floor(F.pmod(F.col(ts), F.lit(86400)) / 3600).cast("int")
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def last_by_hour(readings: DataFrame) -> DataFrame:
    """Per sensor, a map from UTC event hour to the temperature of the latest
    arrival in that hour (map state: last write per sub-key wins)."""
    per_hour = (readings.withColumn("_h", hour_key())
                .groupBy("id", "_h").agg(F.max_by("temp", "seq").alias("_t")))
    return per_hour.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("_h", "_t"))).alias("last_by_hour"))


def latest(readings: DataFrame) -> DataFrame:
    """Per sensor, the reading with the largest seq (latest arrival)."""
    # Plain columns keep this a hash aggregate; a struct would sort all readings.
    return readings.groupBy("id").agg(F.max_by("ts", "seq").alias("ts"), F.max_by("temp", "seq").alias("temp"),
                                      F.max("seq").alias("seq")).select("id", "seq", "ts", "temp")


def recent(readings: DataFrame, n: int = 10) -> DataFrame:
    """Per sensor, the temperatures of its last ``n`` readings in seq order."""
    last = Window.partitionBy("id").orderBy(F.desc("seq"))
    rows = readings.withColumn("_n", F.row_number().over(last)).where(F.col("_n") <= n)
    temps = F.transform(F.sort_array(F.collect_list(F.struct("seq", "temp"))), lambda r: r["temp"])
    return rows.groupBy("id").agg(temps.alias("temps"))


def unforgotten(readings: DataFrame, idle: int = 600, width: int = WIDTH) -> DataFrame:
    """State per sensor that is forgotten after ``idle`` seconds without a reading,
    as left at the end of input: id, cnt, last_temp.

    The clock is the largest ts of all readings so far. Where it moved by ``idle``
    or more between two readings of a sensor, its count starts afresh.
    """
    timed = with_global_running(readings.select("seq", "id", "ts", "temp"), "seq", [Running("clock", "max", "ts")], width)
    before = F.try_element_at("_before", F.lit(1))
    framed = with_previous(timed.drop("ts"), "id", ["seq"], "clock", 1, out="_before", width=width)
    starts = (framed.where(before.isNull() | (F.col("clock") - before >= idle))
              .groupBy("id").agg(F.max("seq").alias("_start")))
    end = readings.agg(F.max("ts")).scalar()
    return (timed.join(starts, "id").where("seq >= _start").groupBy("id")
            .agg(F.count(F.lit(1)).alias("cnt"), F.max_by("temp", "seq").alias("last_temp"), F.max("clock").alias("clock"))
            .where(end - F.col("clock") < idle).select("id", "cnt", "last_temp"))
