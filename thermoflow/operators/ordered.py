"""Order-dependent computations per key that stay parallel when a key is hot.

Many operators read a key's rows in arrival order: the previous reading, a
running count or sum, the last k values. The plain form is a window partitioned
by the key, which sends every row of a key to one task. One sensor (or one
frequent word) may hold a large share of all rows, so that task would dominate
the job.

Here every key is cut into ranges of its order column: ``order div width``.
Each range is a window partition of its own; a small summary of it (its last
running values, or its last k rows) is carried forward along the key with a
window over the summaries, and joined back on (key, range). The plan is the same
for every input, and no job runs while it is built.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

_UNBOUNDED = Window.unboundedPreceding
_UNBOUNDED_AFTER = Window.unboundedFollowing

#: Width of a range in units of the order column; a unique integer order column
#: has at most so many rows in one.
WIDTH = 1_000_000

#: Rows that a task gets on average where ``task_count`` sets the number of partitions.
TASK_ROWS = 500_000

#: Seconds in a range of time.
HOUR = 3600

# Range columns added by ``with_ranges``.
BUCKET_COLS = ("_b0", "_b1")

#: Adds the range columns, given the rows, their key and the width.
BucketFn = Callable[[DataFrame, str, int], DataFrame]


def task_count(rows: DataFrame) -> int:
    """Partitions for ``rows``: their number grows with the table, so that a task's memory doesn't."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def seq_buckets(order_col: str) -> BucketFn:
    """Ranges along one integer order column: ``order div width``."""
    return lambda df, key, width: df.withColumns({
        "_b0": F.floor(F.col(order_col) / width).cast("bigint"), "_b1": F.lit(0).cast("bigint")})


def time_then_seq_buckets(time_col: str, seq_col: str) -> BucketFn:
    """Ranges for (time, seq) order: an hour of a key, or one per second, cut further
    by seq, where the hour has more than ``width`` rows. Monotone in (time, seq), and
    each holds at most ``width`` rows when seq is unique."""
    def ranges(df: DataFrame, key: str, width: int) -> DataFrame:
        timed = df.withColumn("_hour", F.floor(F.col(time_col) / HOUR) * HOUR)
        # Of n rows, fewer than n / width hours are crowded: few enough to send to every task.
        crowded = (timed.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > width)
                   .select(key, "_hour", F.lit(True).alias("_crowded")))
        marked = timed.join(F.broadcast(crowded), [key, "_hour"], "left")
        return marked.select(
            *df.columns, F.when(F.col("_crowded"), F.col(time_col)).otherwise(F.col("_hour")).cast("bigint").alias("_b0"),
            F.when(F.col("_crowded"), F.floor(F.col(seq_col) / width)).otherwise(F.lit(0)).cast("bigint").alias("_b1"))
    return ranges


def with_ranges(df: DataFrame, key: str, bucket_fn: BucketFn, width: int = WIDTH) -> DataFrame:
    """Add the range columns, unless ``df`` has them.

    Scans of rows that have their ranges keep these columns, so that several scans
    in the same order need one shuffle and one sort.
    """
    return df if set(BUCKET_COLS) <= set(df.columns) else bucket_fn(df, key, width)


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, k: int,
                  out: str = "prev", bucket_fn: BucketFn | None = None,
                  width: int = WIDTH) -> DataFrame:
    """Add ``out``: the ``value`` of up to ``k`` rows directly before each row
    of the same key in ``order``, oldest first (empty for a key's first row).

    ``bucket_fn`` must be monotone in ``order`` (default: the first order
    column, divided by the bucket width).
    """
    bucket_fn = bucket_fn or seq_buckets(order[0])
    given = df.columns
    df = with_ranges(df, key, bucket_fn, width)
    w = Window.partitionBy(key, *BUCKET_COLS).orderBy(*order)
    if k == 1:
        rows = _with_last_before(df, key, order, value)
        prev = F.array_compact(F.array(F.lag(F.struct(F.col(value).alias("v"))).over(w)))
        return rows.withColumn(out, F.transform(prev, lambda s: s["v"])).where("_own").select(*given, out)

    local = (df.withColumn("_rn", F.row_number().over(w))
               .withColumn("_bn", F.count(F.lit(1)).over(w.rowsBetween(_UNBOUNDED, _UNBOUNDED_AFTER))))
    for j in range(1, k + 1):
        local = local.withColumn(f"_lag{j}", F.lag(F.struct(F.col(value).alias("v")), j).over(w))
    # The last k rows of every bucket, oldest first.
    tails = (local.where(F.col("_rn") > F.col("_bn") - k)
             .groupBy(key, *BUCKET_COLS)
             .agg(F.sort_array(F.collect_list(F.struct("_rn", F.struct(F.col(value).alias("v"))
                                                             .alias("s")))).alias("_t")))
    tails = tails.withColumn("_t", F.transform("_t", lambda e: e["s"]))
    # A bucket holds at least one row, so the k buckets before it hold the k
    # rows before its first row (or all there are).
    wb = Window.partitionBy(key).orderBy(*BUCKET_COLS).rowsBetween(-k, -1)
    carried = F.flatten(F.collect_list("_t").over(wb))
    carry = (tails.withColumn("_c", carried)
             .withColumn("_c", F.slice("_c", F.greatest(F.size("_c") - k + 1, F.lit(1)), k))
             .select(key, *BUCKET_COLS, "_c"))
    joined = local.join(carry, [key, *BUCKET_COLS], "left")
    items = []
    for j in range(k, 0, -1):
        from_carry = F.try_element_at(F.col("_c"), -(F.lit(j) - F.col("_rn") + 1))
        items.append(F.when(F.col("_rn") > j, F.col(f"_lag{j}")).otherwise(from_carry))
    prev = F.transform(F.array_compact(F.array(*items)), lambda s: s["v"])
    return joined.select(*given, prev.alias(out))


def _with_last_before(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """The rows, marked ``_own``, and for each range the ``value`` of the key's last row before it.

    That row has no order value, so it sorts first in the range. The last row of a range
    is found while the rows are read; only one per range and task is shuffled for it.
    """
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    last = df.groupBy(key, *BUCKET_COLS).agg(F.struct(F.max_by(value, position).alias("v")).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy(*BUCKET_COLS))
    carried = (last.where(F.col(key).isNotNull()).withColumn("_last", before).where("_last IS NOT NULL")
               .select(key, *BUCKET_COLS, F.col("_last.v").alias(value), F.lit(False).alias("_own")))
    return df.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is 'count', 'sum' or 'max' of ``value``
    (ignored for 'count'); ``inclusive`` counts the current row."""

    out: str
    kind: str
    value: str | None = None
    inclusive: bool = True


def _local_running(r: Running, w: Window) -> Column:
    frame = w.rowsBetween(_UNBOUNDED, 0 if r.inclusive else -1)
    if r.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if r.kind == "sum":
        return F.sum(F.col(r.value)).over(frame)
    if r.kind == "max":
        return F.max(F.col(r.value)).over(frame)
    raise ValueError(f"unknown running aggregate {r.kind!r}")


def _totals(df: DataFrame, by: Sequence[str], order: Sequence[str], aggs: Sequence[Running]) -> DataFrame:
    """One row per range with its totals.

    A sum of floating-point values depends on the order of adding. It is taken in
    the order of the running sum, to equal the last one to the last bit.
    """
    found = {"count": lambda r: F.count(F.lit(1)), "sum": lambda r: F.sum(r.value), "max": lambda r: F.max(r.value)}
    if not any(r.kind == "sum" and isinstance(df.schema[r.value].dataType, FractionalType) for r in aggs):
        return df.groupBy(*by).agg(*[found[r.kind](r).alias(f"_tot_{r.out}") for r in aggs])
    w = Window.partitionBy(*by).orderBy(*order)
    whole = w.rowsBetween(_UNBOUNDED, _UNBOUNDED_AFTER)
    return (df.select(*by, F.row_number().over(w).alias("_rn"),
                      *[found[r.kind](r).over(whole).alias(f"_tot_{r.out}") for r in aggs])
            .where("_rn = 1").drop("_rn"))


def _combine(r: Running, local: Column, carry: Column) -> Column:
    if r.kind == "max":
        return F.greatest(local, carry)
    if r.kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(local + carry)


def with_running(df: DataFrame, key: str, order: Sequence[str], aggs: Sequence[Running],
                 bucket_fn: BucketFn | None = None, width: int = WIDTH) -> DataFrame:
    """Add running aggregates per key in ``order`` (count, sum or max, with or
    without the current row)."""
    bucket_fn = bucket_fn or seq_buckets(order[0])
    given = df.columns
    df = with_ranges(df, key, bucket_fn, width)
    w = Window.partitionBy(key, *BUCKET_COLS).orderBy(*order)
    out = df
    for r in aggs:
        out = out.withColumn(f"_loc_{r.out}", _local_running(r, w))
    totals = _totals(df, [key, *BUCKET_COLS], order, aggs)
    wb = Window.partitionBy(key).orderBy(*BUCKET_COLS).rowsBetween(_UNBOUNDED, -1)
    carry_cols = []
    for r in aggs:
        fn = F.max if r.kind == "max" else F.sum
        carry_cols.append(fn(F.col(f"_tot_{r.out}")).over(wb).alias(f"_car_{r.out}"))
    carry = totals.select(key, *BUCKET_COLS, *carry_cols)
    joined = out.join(carry, [key, *BUCKET_COLS], "left")
    for r in aggs:
        joined = joined.withColumn(r.out, _combine(r, F.col(f"_loc_{r.out}"), F.col(f"_car_{r.out}")))
    return joined.select(*given, *[r.out for r in aggs])


def with_global_running(df: DataFrame, order: str, aggs: Sequence[Running],
                        width: int = WIDTH) -> DataFrame:
    """Running aggregates over the whole input in ``order`` (an integer column,
    unique for the bucket bound to hold).

    The rows are cut into ranges ``order div width``; each range is a window
    partition of at most ``width`` rows. Range totals (one row per range) are
    accumulated in a single small window and joined back, so no task ever sees
    more than one range.
    """
    b = F.floor(F.col(order) / width).cast("bigint")
    df = df.withColumn("_g", b)
    w = Window.partitionBy("_g").orderBy(order)
    out = df
    for r in aggs:
        out = out.withColumn(f"_loc_{r.out}", _local_running(r, w))
    totals = _totals(df, ["_g"], [order], aggs)
    # One row per range: a single ordered partition is small by construction.
    wb = Window.orderBy("_g").rowsBetween(_UNBOUNDED, -1)
    carry = totals.select("_g", *[(F.max if r.kind == "max" else F.sum)(F.col(f"_tot_{r.out}"))
                                  .over(wb).alias(f"_car_{r.out}") for r in aggs])
    joined = out.join(carry, ["_g"], "left")
    for r in aggs:
        joined = joined.withColumn(r.out, _combine(r, F.col(f"_loc_{r.out}"), F.col(f"_car_{r.out}")))
        joined = joined.drop(f"_loc_{r.out}", f"_car_{r.out}")
    return joined.drop("_g")
