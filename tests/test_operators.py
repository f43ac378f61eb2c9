"""Operators against plain-Python brute force over small random inputs built here."""

import random
from datetime import datetime

from pyspark.sql import functions as F
from tallyflow.operators.ranges import side_range_join, trend_slope

BASE = datetime(2019, 6, 1)


def _peak_by_python(events):
    per_instant = {}
    for t, d in events:
        per_instant[t] = per_instant.get(t, 0) + d
    run, peak = 0, 0
    for t in sorted(per_instant):
        run += per_instant[t]
        peak = max(peak, run)
    return peak


def _number(rng):
    return [rng.randrange(0, 400)] if rng.random() < 0.7 else [rng.randrange(0, 40), rng.randrange(0, 120)]


def test_side_range_join_matches_nested_loop(spark):
    rng = random.Random(3)
    facts = [(rng.choice("ab"), _number(rng)) for _ in range(400)] + [("a", [10]), ("a", [10, 2]), ("b", None)]
    sides = []
    for i in range(120):
        lo, hi = _number(rng), _number(rng)
        kind = rng.random()
        if kind < 0.1:
            lo = None
        elif kind < 0.2:
            hi = None
        elif kind < 0.25:
            lo, hi = [0], [100000]
        sides.append((i, rng.choice("ab"), lo, hi))
    sides += [(500, "a", [10], [10, 2]), (501, "a", [12], [3])]
    fdf = spark.createDataFrame([(i, k, p) for i, (k, p) in enumerate(facts)], "fid int, k string, parts array<bigint>")
    sdf = spark.createDataFrame(sides, "sid int, k string, low array<bigint>, high array<bigint>")
    got = sorted(tuple(r) for r in side_range_join(fdf, sdf, ["k"]).select("fid", "sid").collect())
    want = sorted((fid, sid) for fid, (k, p) in enumerate(facts) if p is not None
                  for sid, sk, lo, hi in sides
                  if sk == k and (lo is None or lo <= p) and (hi is None or p <= hi))
    assert got == want


def test_trend_slope_is_least_squares(spark):
    years = [2015, 2016, 2017, 2018, 2019]
    rng = random.Random(9)
    rows = [tuple(rng.randrange(0, 50) for _ in years) for _ in range(30)]
    df = spark.createDataFrame(rows, ", ".join(f"c{y} bigint" for y in years))
    got = [r[0] for r in df.select(trend_slope([f"c{y}" for y in years], years)).collect()]
    for counts, slope in zip(rows, got):
        mx, my = sum(years) / 5, sum(counts) / 5
        want = sum((x - mx) * (y - my) for x, y in zip(years, counts)) / sum((x - mx) ** 2 for x in years)
        assert abs(slope - want) < 1e-9
