"""Ordered scans give the same rows whatever the width of their ranges."""

from __future__ import annotations

import random

import pytest

from thermoflow.operators import ordered, windows
from thermoflow.operators.changelog import count_avg_changelog
from thermoflow.operators.ordered import (
    BUCKET_COLS,
    WIDTH,
    Running,
    time_then_seq_buckets,
    with_global_running,
    with_previous,
    with_ranges,
    with_running,
)

WIDTHS = [WIDTH, 17, 3]


@pytest.fixture(scope="module")
def rows():
    # Made-up readings: one hot key with most rows, repeated times and a null value.
    rnd = random.Random(7)
    out = []
    for seq in range(900):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        out.append((seq * 3 + rnd.randint(0, 2), key, rnd.randint(0, 40), rnd.choice([None, 1.5, 2.0, 7.25, -3.0])))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, ts long, temp double")


def brute_previous(rows, order, k):
    out = {}
    by_key = {}
    for r in sorted(rows, key=order):
        prev = by_key.setdefault(r[1], [])
        out[r[0]] = prev[-k:] if k else []
        prev.append(r[3])
    return out


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("k", [1, 2, 9])
def test_previous_in_seq_order(spark, rows, width, k):
    got = {r["seq"]: r["prev"] for r in with_previous(frame(spark, rows), "id", ["seq"], "temp", k,
                                                      width=width).collect()}
    assert got == brute_previous(rows, lambda r: r[0], k)


@pytest.mark.parametrize("width", WIDTHS)
def test_previous_in_time_order(spark, rows, width):
    df = with_previous(frame(spark, rows), "id", ["ts", "seq"], "temp", 2,
                       bucket_fn=time_then_seq_buckets("ts", "seq"), width=width)
    got = {r["seq"]: r["prev"] for r in df.collect()}
    assert got == brute_previous(rows, lambda r: (r[2], r[0]), 2)


def test_time_ranges_are_hours_unless_crowded(spark):
    quiet = [(k, "quiet", k * 600, 1.0) for k in range(12)]
    busy = [(100 + k, "busy", 3600 + k // 8, 1.0) for k in range(40)]
    lost = [(200 + k, None, k, 1.0) for k in range(3)]
    ranged = with_ranges(frame(spark, quiet + busy + lost), "id", time_then_seq_buckets("ts", "seq"), 6)
    sizes = {}
    for r in ranged.groupBy("id", *BUCKET_COLS).count().collect():
        sizes.setdefault(r["id"], []).append(r["count"])
    assert sizes["quiet"] == [6, 6] and sizes[None] == [3]
    assert max(sizes["busy"]) <= 6 and sum(sizes["busy"]) == 40


@pytest.mark.parametrize("k", [1, 2])
def test_rows_without_a_key_have_previous_rows_in_their_range_only(spark, k):
    rows = [(0, None, 0, 1.0), (1, None, 0, None), (5, None, 0, 3.0), (2, "a", 0, None), (7, "a", 0, 4.0)]
    got = {r["seq"]: r["prev"] for r in with_previous(frame(spark, rows), "id", ["seq"], "temp", k, width=2).collect()}
    assert got == {0: [], 1: [1.0], 5: [], 2: [], 7: [None]}


@pytest.mark.parametrize("width", WIDTHS)
def test_running(spark, rows, width):
    aggs = [Running("n", "count"), Running("s", "sum", "temp"), Running("m", "max", "ts"),
            Running("m_before", "max", "ts", inclusive=False)]
    got = {r["seq"]: (r["n"], r["s"], r["m"], r["m_before"])
           for r in with_running(frame(spark, rows), "id", ["seq"], aggs, width=width).collect()}
    state = {}
    for r in sorted(rows, key=lambda r: r[0]):
        n, s, m = state.get(r[1], (0, None, None))
        before = m
        n += 1
        s = s if r[3] is None else (r[3] if s is None else s + r[3])
        m = r[2] if m is None else max(m, r[2])
        state[r[1]] = (n, s, m)
        g = got[r[0]]
        assert g[0] == n and g[2] == m and g[3] == before
        assert (g[1] is None and s is None) or abs(g[1] - s) < 1e-9


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_global_running(spark, rows, width):
    df = with_global_running(frame(spark, rows), "seq",
                             [Running("n", "count"), Running("wm", "max", "ts", inclusive=False)], width)
    got = {r["seq"]: (r["n"], r["wm"]) for r in df.collect()}
    best = None
    for i, r in enumerate(sorted(rows, key=lambda r: r[0])):
        assert got[r[0]] == (i + 1, best)
        best = r[2] if best is None else max(best, r[2])


def test_withdrawals_equal_the_rows_that_they_withdraw(spark):
    # Made-up temperatures whose sums depend on the order of adding.
    rnd = random.Random(3)
    rows = [(seq, "s", 0, rnd.uniform(-40, 40) / 3) for seq in range(500)]
    log = sorted(tuple(r) for r in count_avg_changelog(frame(spark, rows).repartition(7), width=11).collect())
    added = {r[3]: r[4] for r in log if r[1]}
    withdrawn = {r[3]: r[4] for r in log if not r[1]}
    assert len(added) == 500 and withdrawn == {n: added[n] for n in range(1, 500)}


def test_no_job_runs_while_a_scan_is_built(spark, rows):
    df = frame(spark, rows)
    spark.sparkContext.setJobGroup("built", "scans under construction")
    with_running(df, "id", ["seq"], [Running("n", "count")])
    with_previous(df, "id", ["seq"], "temp", 2)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("built")


def test_session_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 10)
    readings = spark.range(500).selectExpr("string(id % 7) AS id", "id * 30 AS ts")
    assert windows.session_counts(readings, 60).rdd.getNumPartitions() == 50
