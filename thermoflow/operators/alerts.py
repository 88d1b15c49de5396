"""Alerts over each sensor's readings in arrival order (batch form).

The streaming forms, with state kept between micro-batches, are in
``thermoflow.streaming.stateful``; both produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import (
    BUCKET_COLS,
    WIDTH,
    Running,
    seq_buckets,
    with_previous,
    with_ranges,
    with_running,
)

# Java's Double.MIN_VALUE: the smallest positive double, the initial "last
# temperature" of the rising alert.
SMALLEST_POSITIVE_DOUBLE = 4.9e-324


def jump_alerts(readings: DataFrame, threshold: float = 10.0, width: int = WIDTH, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per reading whose temperature differs from the sensor's previous
    valid reading (in ``seq`` order) by at least ``threshold``.

    Input: valid readings (``seq``, ``id``, ``ts``, ``temp``). A first reading
    never alerts; the previous value always advances. Columns: seq, id,
    previous, current, then the ``extra`` input columns.
    """
    with_prev = with_previous(readings.select("seq", "id", "temp", *extra), "id", ["seq"], "temp", 1,
                              out="_prev", width=width)
    prev = F.try_element_at(F.col("_prev"), F.lit(1))
    return (with_prev.where(F.abs(F.col("temp") - prev) >= threshold)
            .select("seq", "id", prev.alias("previous"), F.col("temp").alias("current"), *extra))


def rising_alerts(readings: DataFrame, interval: int = 10,
                  initial_last: float = SMALLEST_POSITIVE_DOUBLE, width: int = WIDTH) -> DataFrame:
    """Alert when a sensor's temperature rose and no fall followed within
    ``interval`` seconds of event time.

    Per sensor, readings are taken in ``seq`` order and each reading's ``ts`` is
    the clock. A rise (temp above the last one) with no pending deadline arms a
    deadline at ts + interval; a fall clears it silently; an equal value does
    nothing. A reading whose ts is past the deadline first fires the alert. A
    deadline still pending after the sensor's last reading fires.

    Falls reset all state, so each stretch of readings up to and including a
    fall (a *run*) is independent and folded in the JVM with ``aggregate``.
    Columns: armed_seq, id, armed_at, fired_at.
    """
    return fold_rising_runs(rising_runs(readings, initial_last, width), interval)


def rising_runs(readings: DataFrame, initial_last: float = SMALLEST_POSITIVE_DOUBLE,
                width: int = WIDTH) -> DataFrame:
    """The rises and falls of each stretch up to a fall, if it has a rise: id, run, rows.

    Readings equal to the one before only move the clock. The largest time of
    such readings passes to the next rise or fall of the range as its ``clock``, or
    to the range's last reading, which is then kept. So a sensor that stays at one
    value adds at most one row per range to the list.
    """
    base = with_ranges(readings.select("seq", "id", "ts", "temp"), "id", seq_buckets("seq"), width)
    with_prev = with_previous(base, "id", ["seq"], "temp", 1, out="_prev", width=width)
    last = F.coalesce(F.try_element_at(F.col("_prev"), F.lit(1)), F.lit(initial_last))
    flagged = with_prev.select(*base.columns, (F.col("temp") > last).alias("rise"), (F.col("temp") < last).alias("fall"))

    in_range = Window.partitionBy("id", *BUCKET_COLS).orderBy("seq")
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("rise") | F.col("fall")
    # Of readings with as many changes before them, the last is a change; its clock is their largest time.
    clocked = (flagged.withColumn("_changes", F.count(F.when(change, 1)).over(before))
               .withColumn("clock", F.max(F.struct("_changes", "ts")).over(in_range)["ts"])
               .withColumn("_fell", F.last(F.when(change, F.col("fall")), ignorenulls=True).over(before))
               .withColumn("_ends", F.lead("seq").over(in_range).isNull()))
    # After a fall nothing is pending until the next rise.
    needed = clocked.where(F.col("rise") | ((F.col("fall") | F.col("_ends")) & ~F.coalesce("_fell", F.lit(False))))
    numbered = with_running(needed.withColumn("_fall_n", F.col("fall").cast("int")), "id", ["seq"],
                            [Running("_falls", "sum", "_fall_n", inclusive=False)], width=width)
    # Dealt out first: lists gathered beside the sorted readings would fill the task and hardly get shorter.
    return (numbered.withColumn("run", F.coalesce("_falls", F.lit(0)))
            .select("id", "run", "seq", "ts", "clock", "rise", "fall").repartition("id", "run").groupBy("id", "run")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "ts", "clock", "rise", "fall"))).alias("rows")))


def fold_rising_runs(runs: DataFrame, interval: int) -> DataFrame:
    """Fold each run's rows (sorted by seq) through the deadline rules.

    A run ends with a fall unless it is the sensor's last; only then does a
    deadline still pending at the end fire.
    """
    init = F.struct(
        F.lit(None).cast("bigint").alias("deadline"),
        F.lit(None).cast("bigint").alias("armed_seq"),
        F.lit(None).cast("bigint").alias("armed_at"),
        F.array().cast("array<struct<armed_seq:bigint,armed_at:bigint>>").alias("fired"),
    )

    def step(acc, r):
        fire = acc["deadline"].isNotNull() & (r["clock"] > acc["deadline"])
        fired = F.when(fire, F.concat(acc["fired"], F.array(F.struct(
            acc["armed_seq"].alias("armed_seq"), acc["armed_at"].alias("armed_at")))))\
            .otherwise(acc["fired"])
        pending = F.when(fire, F.lit(None).cast("bigint")).otherwise(acc["deadline"])
        arm = r["rise"] & pending.isNull()
        deadline = (F.when(arm, r["ts"] + interval)
                    .when(r["fall"], F.lit(None).cast("bigint"))
                    .otherwise(pending))
        keep_armed = ~fire & ~r["fall"]
        armed_seq = F.when(arm, r["seq"]).when(keep_armed, acc["armed_seq"])
        armed_at = F.when(arm, r["ts"]).when(keep_armed, acc["armed_at"])
        return F.struct(deadline.alias("deadline"), armed_seq.alias("armed_seq"),
                        armed_at.alias("armed_at"), fired.alias("fired"))

    folded = runs.withColumn("_acc", F.aggregate("rows", init, step))
    open_end = ~F.element_at(F.col("rows"), -1)["fall"]
    pending = F.when(open_end & F.col("_acc.deadline").isNotNull(),
                     F.array(F.struct(F.col("_acc.armed_seq").alias("armed_seq"),
                                      F.col("_acc.armed_at").alias("armed_at"))))\
        .otherwise(F.array().cast("array<struct<armed_seq:bigint,armed_at:bigint>>"))
    alerts = folded.select("id", F.explode(F.concat(F.col("_acc.fired"), pending)).alias("a"))
    return alerts.select(F.col("a.armed_seq").alias("armed_seq"), "id",
                         F.col("a.armed_at").alias("armed_at"),
                         (F.col("a.armed_at") + interval).alias("fired_at"))
