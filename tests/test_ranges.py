"""House-number ranges cut into blocks, against comparison of all pairs."""

import random

from tallyflow.operators.ranges import grouped_slope, side_blocks, side_range_join, smallest_side

SIDES = "k string, id long, low array<bigint>, high array<bigint>"
POINTS = "k string, parts array<bigint>, n long"


def random_number(choose):
    number = [choose.randrange(10 ** choose.randint(1, 7))]
    return number + [choose.randrange(50)] if choose.random() < 0.3 else number


def test_every_pair_is_found_once(spark):
    choose = random.Random(4)
    sides = []
    for i in range(250):
        low, high = sorted((random_number(choose), random_number(choose)))
        if choose.random() < 0.1:
            low, high = high, low
        sides.append((choose.choice("ab"), i, low if choose.random() < 0.8 else None, high if choose.random() < 0.8 else None))
    edges = [part for side in sides for part in side[2:] if part]
    points = [(choose.choice("ab"), choose.choice(edges) if choose.random() < 0.4 else random_number(choose), i) for i in range(300)]
    points.append(("a", [9_000_000_000_000_000_000], 300))
    pairs = {(n, i) for k, p, n in points for s, i, low, high in sides
             if k == s and (low is None or low <= p) and (high is None or p <= high)}
    facts, ranges = spark.createDataFrame(points, POINTS), spark.createDataFrame(sides, SIDES)
    found = [(r.n, r.id) for r in side_range_join(facts, ranges, ["k"]).collect()]
    assert len(found) == len(set(found)) and set(found) == pairs
    least = smallest_side(facts, ranges, ["k"], "id").groupBy("n").min("id").collect()
    assert {r.n: r["min(id)"] for r in least} == {n: min(i for m, i in pairs if m == n) for n, _ in pairs}


def test_open_sides_do_not_multiply_points(spark):
    sides = spark.createDataFrame([("a", i, None, None) for i in range(400)], SIDES)
    points = spark.createDataFrame([("a", [i], i) for i in range(5000)], POINTS)
    rows = smallest_side(points, sides, ["k"], "id")
    assert rows.count() == 5000 and {r.id for r in rows.select("id").distinct().collect()} == {0}


def test_wide_sides_need_few_blocks(spark):
    sides = spark.createDataFrame([("a", 1, [5], [987_654_321_012]), ("a", 2, [150], None)], SIDES)
    assert side_blocks(sides).count() < 600


def test_slope_leaves_out_points_with_a_null(spark):
    rows = [("g", 0, 0), ("g", 1, None), ("g", 3, 3), ("h", None, 1), ("h", 2, 5), ("i", 2, 5), ("i", 2, 6)]
    got = grouped_slope(spark.createDataFrame(rows, "k string, x long, y long"), ["k"], "x", "y").collect()
    assert {r.k: (r.points, r.slope) for r in got} == {"g": (2, 1.0), "h": (1, None), "i": (2, None)}
