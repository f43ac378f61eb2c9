"""User-function runners against plain Python over small rows built here, odd rows included."""

import operator
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tallyflow.operators.userfuncs import combine_reduce, flat_map, partition_map, reduce_groups
from tallyflow.plans import user_functions as uf


def test_flat_map_zero_or_more_rows(spark):
    rows = [(1, 1, "Hello, World's end"), (1, 2, ""), (1, 3, None), (2, 1, "Éloïse ran  fast\t2x"), (2, 1, "Hello, World's end")]
    df = spark.createDataFrame(rows, "book_id bigint, line_no bigint, line string")
    got = sorted(tuple(r) for r in uf.line_words(df).collect())
    want = sorted(rec for row in rows for rec in uf.words_of_line(row))
    assert got == want
    assert ("1", ) not in got and len(got) == 11


def test_partition_map_sees_every_row_once(spark):
    rows = [(f"D{i:03d}", str(i) if i % 7 else "s", str(400 + i) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "dbn string, num_test_takers string, math_avg string").repartition(5)
    got = sorted(tuple(r) for r in uf.typed_scores(df).collect())
    want = sorted(uf.scores_of_partition(0, iter(rows)))
    assert got == want

    def tag(index, it):
        for (v,) in it:
            yield v, index

    tagged = partition_map(spark.range(100).repartition(4), tag, "id bigint, part int")
    parts = tagged.groupBy("part").count().collect()
    assert len(parts) == 4 and sum(r["count"] for r in parts) == 100


def _gaps_by_python(rows):
    by_bike = {}
    for bike, t in rows:
        if t is not None:
            by_bike.setdefault(bike, []).append(t)
    out = []
    for bike, ts in by_bike.items():
        ts.sort()
        gaps = [int((b - a).total_seconds()) for a, b in zip(ts, ts[1:])]
        out.append((bike, len(ts), ts[0], ts[-1], max(gaps) if gaps else None))
    return sorted(out, key=lambda r: (r[0] is None, r[0]))


def test_group_reduce_with_and_without_split(spark):
    base = datetime(2019, 6, 1)
    # One hot bike holds most rows; repeats, a null time and a null bike are included.
    rows = [(7, base + timedelta(minutes=3 * i + (i % 4))) for i in range(3000)]
    rows += [(1, base), (1, base), (2, base + timedelta(hours=5)), (2, base), (3, None), (None, base)]
    df = spark.createDataFrame(rows, "bikeid bigint, starttime timestamp")
    want = _gaps_by_python(rows)
    for split in (True, False):
        got = sorted((tuple(r) for r in uf.bike_start_gaps(df, split_hot_keys=split).collect()),
                     key=lambda r: (r[0] is None, r[0]))
        assert got == want, split


def test_group_reduce_sorted_values(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 1), ("a", 2), ("b", None)], "k string, v int")
    out = reduce_groups(df, ["k"], ["v"], lambda k, vs: [(",".join(str(v) for v in vs),)], "k string, seq string")
    assert sorted(tuple(r) for r in out.collect()) == [("a", "1,2,3"), ("b", "None,1")]


def test_combine_reduce_matches_builtin(spark):
    rows = [("x", 1), ("y", 2), ("x", 5), (None, 4), ("y", None), ("z", 0)] * 50
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(7)
    def rows_of(frame):
        return sorted((tuple(r) for r in frame.collect()), key=repr)

    got = rows_of(combine_reduce(df, ["k"], "v", operator.add, "k string, total bigint"))
    assert got == rows_of(df.groupBy("k").agg(F.sum("v")))
    mx = combine_reduce(df, ["k"], "v", max, "k string, top bigint")
    assert rows_of(mx) == rows_of(df.groupBy("k").agg(F.max("v")))


def test_flat_map_preserves_all_rows_through_batches(spark):
    df = spark.range(20000).select(F.col("id"))
    out = flat_map(df, lambda r: [(r[0], j) for j in range(r[0] % 3)], "id bigint, j int")
    assert out.count() == sum(i % 3 for i in range(20000))


def test_chained_first_occurrence_splits_hot_word(spark):
    # Made-up lines for the test: "the" dominates, some lines are empty or null.
    rows = [(b, n, " ".join(["the"] * (n % 7) + [f"w{n % 13}", "The", "x'y"])) for b in (1, 2) for n in range(1, 400)]
    rows += [(3, 1, ""), (3, 2, None), (1, 5, rows[4][2])]
    df = spark.createDataFrame(rows, "book_id bigint, line_no bigint, line string")
    want = {}
    for row in rows:
        for book, line, pos, word in uf.words_of_line(row):
            n, first = want.get(word, (0, None))
            place = (book, line, pos)
            want[word] = (n + 1, place if first is None or place < first else first)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        got = {r["word"]: (r["occurrences"], (r["first_book"], r["first_line"], r["first_pos"]))
               for r in uf.word_first_occurrence(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


def test_merge_sees_rows_in_the_order_they_were_yielded(spark):
    from tallyflow.operators.userfuncs import reduce_groups

    def descending(key, values):
        yield from ((n,) for n in range(sum(1 for _ in values), 0, -1))

    def joined(key, parts):
        yield (int("".join(str(n) for n, in parts)),)

    rows = spark.createDataFrame([("a", i) for i in range(6)], "k string, v int")
    partial = reduce_groups(rows, ["k"], ["v"], descending, "k string, n long", merge=joined, partitions=1)
    assert partial.first().n == 654321


def test_combiner_passes_partial_results_on(spark, monkeypatch):
    import operator

    from tallyflow.operators import userfuncs

    monkeypatch.setattr(userfuncs, "KEYS_HELD", 3)
    rows = spark.range(1000).selectExpr("id % 17 AS k", "1L AS v")
    got = userfuncs.combine_reduce(rows, ["k"], "v", operator.add, "k long, n long").collect()
    assert {r.k: r.n for r in got} == {k: len(range(k, 1000, 17)) for k in range(17)}


def test_a_query_calls_a_user_function_by_name(spark):
    from tallyflow.operators.userfuncs import register_table_function

    register_table_function(spark, "digits_of", lambda n, start: ((i, int(d)) for i, d in enumerate(str(n), start) if n), "place int, digit int")
    numbers = spark.createDataFrame([("a", 507), ("b", 0), ("c", None)], "name string, n int")
    rows = spark.sql("SELECT name, d.* FROM {numbers} AS t, LATERAL digits_of(t.n, 1) AS d WHERE d.digit > 0", numbers=numbers)
    assert sorted(map(tuple, rows.collect())) == [("a", 1, 5), ("a", 3, 7)]
