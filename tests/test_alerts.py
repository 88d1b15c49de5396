"""Alerts against row-by-row models of their rules."""

from __future__ import annotations

import pytest

from thermoflow.operators.alerts import SMALLEST_POSITIVE_DOUBLE, jump_alerts, rising_alerts, rising_runs
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings

WIDTHS = [WIDTH, 211, 13]


def model_jump(rows, t=10.0):
    out, last = [], {}
    for seq, id_, ts, temp in sorted(rows):
        if id_ in last and abs(temp - last[id_]) >= t:
            out.append((seq, id_, last[id_], temp))
        last[id_] = temp
    return sorted(out)


def model_rising(rows, i=10, init=SMALLEST_POSITIVE_DOUBLE):
    out, st = [], {}
    for seq, id_, ts, temp in sorted(rows):
        last, dl, arm = st.get(id_, (init, None, None))
        if dl is not None and ts > dl:
            out.append((arm[0], id_, arm[1], arm[1] + i))
            dl = None
        if temp > last and dl is None:
            dl, arm = ts + i, (seq, ts)
        elif temp < last:
            dl = None
        st[id_] = (temp, dl, arm)
    for id_, (_, dl, arm) in st.items():
        if dl is not None:
            out.append((arm[0], id_, arm[1], arm[1] + i))
    return sorted(out)


def collect(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("width", WIDTHS)
def test_alerts_match_models(spark, folder, width):
    import os
    v = valid_readings(read_readings(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)))
    rows = [tuple(r) for r in v.select("seq", "id", "ts", "temp").collect()]
    assert collect(jump_alerts(v, width=width)) == model_jump(rows)
    assert collect(rising_alerts(v, width=width)) == model_rising(rows)


def readings(spark, rows):
    return spark.createDataFrame([(i, "s", ts, t) for i, (ts, t) in enumerate(rows)],
                                 "seq long, id string, ts long, temp double")


@pytest.mark.parametrize("rows,expected", [
    ([(0, 20.0), (1, 30.0), (2, 39.5), (3, 29.5)], [(1, 20.0, 30.0), (3, 39.5, 29.5)]),
    ([(0, 20.0), (1, 29.99)], []),
])
def test_jump_is_inclusive(spark, rows, expected):
    got = [(r["seq"], r["previous"], r["current"]) for r in jump_alerts(readings(spark, rows)).collect()]
    assert sorted(got) == expected


@pytest.mark.parametrize("rows,fired", [
    ([(0, 5.0), (4, 5.0), (12, 1.0)], [10]),   # plateau: equal values keep the deadline
    ([(0, 5.0), (4, 4.0)], []),                # a fall cancels
    ([(0, -5.0)], []),                         # a first reading not above the initial value
    ([(0, 5.0), (10, 6.0), (11, 7.0)], [10, 21]),  # at the deadline nothing fires; past it fires, then re-arms
    ([(0, 5.0)], [10]),                        # pending at the end fires
])
def test_rising_rules(spark, rows, fired):
    got = [r["fired_at"] for r in rising_alerts(readings(spark, rows)).collect()]
    assert sorted(got) == fired


def test_sensor_stuck_at_one_value_gives_a_short_run(spark):
    rows = readings(spark, [(0, 1.0), (5, 2.0), *[(k, 2.0) for k in range(6, 500)], (7, 3.0), (8, 1.0), (9, 1.0)])
    assert max(len(r.rows) for r in rising_runs(rows).collect()) == 4
    assert collect(rising_alerts(rows)) == model_rising([tuple(r) for r in rows.collect()])


def test_readings_that_keep_falling_are_not_gathered(spark):
    rows = readings(spark, [(0, 5.0), (1, 4.0), *[(k, 4.0 - k) for k in range(2, 50)], (60, -9.0)])
    for width in WIDTHS[:2]:
        assert [len(r.rows) for r in rising_runs(rows, width=width).collect()] == [2, 1]
    assert collect(rising_alerts(rows, width=7)) == model_rising([tuple(r) for r in rows.collect()])


def test_time_of_equal_readings_counts_across_ranges(spark):
    rows = readings(spark, [(0, 5.0), (4, 5.0), (30, 5.0), (5, 5.0), (6, 5.0), (7, 1.0), (8, 2.0), (9, 2.0), (3, 1.0)])
    for width in (1, 2, 3, 5, WIDTH):
        assert collect(rising_alerts(rows, width=width)) == [(0, "s", 0, 10)]
