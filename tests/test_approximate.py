"""Sketch-based and frequency jobs stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter
from thermoflow.plans import windows
from thermoflow.sources import read_readings, read_word_lines, valid_readings


def java_tokens(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def exact_counts(spark, data_dir):
    per_file, total = {}, Counter()
    for r in read_word_lines(spark, data_dir).collect():
        toks = java_tokens(r["line"])
        per_file.setdefault(r["file_name"], set()).update(toks)
        total.update(toks)
    return per_file, total


def test_hourly_quantiles_within_rank_bounds(spark, sf001):
    v = valid_readings(read_readings(spark, sf001)).select("id", "ts", "temp").collect()
    groups = {}
    for r in v:
        groups.setdefault((r["id"], r["ts"] - r["ts"] % 3600), []).append(r["temp"])
    got = windows.approx_temp_quantiles_hourly(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        xs = sorted(groups[(r["id"], int(r["window_start"].timestamp()))])
        n = len(xs)
        assert r["cnt"] == n
        for q, val in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert val in xs[lo - 1:hi]
