"""Unordered pairs, direction flags and link ranks for edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import scratch_path


def canonical_pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges as (a, b, forward) with ``a <= b``; rows with a NULL end are dropped first,
    since ``least`` and ``greatest`` skip NULLs."""
    e = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"),
                    (F.col(src) <= F.col(dst)).alias("forward"), *[c for c in e.columns if c not in (src, dst)])


def pair_directions(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Per unordered pair of different ends: whether edges run a->b and b->a.

    One aggregation with two boolean ORs, so no self-join is needed.
    """
    pairs = canonical_pairs(edges.select(src, dst), src, dst).filter(F.col("a") != F.col("b"))
    return pairs.groupBy("a", "b").agg(F.bool_or("forward").alias("a_to_b"),
                                       F.bool_or(~F.col("forward")).alias("b_to_a"))


def link_ranks(edges: DataFrame, src: str, dst: str, follow: float = 0.85, error: float = 5e-5) -> DataFrame:
    """(id, rank) of every end of a link: the chance to be there after following links for long.

    A walker follows a random link with probability ``follow`` and otherwise, or
    where no link leads on, goes to a random id. Links are distinct pairs of
    different, non-null ends. Ranks sum to 1, and each is within ``error`` of its
    exact value, relative to that value. No links give no rows.

    A step is one join and one partial sum. Its result is written to the shared
    checkpoint folder, so steps do not pile up in one plan and a lost executor
    costs one step at most.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = stored(edges.select(F.col(src).alias("id"), F.col(dst).alias("to")).where("id != to").distinct(), "links")
    share = links.groupBy("id").agg((F.lit(follow) / F.count(F.lit(1))).alias("share"))
    weighted = stored(links.join(share, "id"), "links")
    ids = links.select("id").union(links.select("to")).distinct()
    state = stored(ids.select("id", F.lit(0.0).alias("gained"), F.lit(0.0).alias("before")), "ranks")
    n = state.count()

    # An id's rank is what it gained over links plus an equal part of all that did not go over links.
    rest, moved = 1.0 / max(n, 1), float(n)
    while moved * follow / (1 - follow) > error * (1 - follow) / max(n, 1):
        given = state.join(weighted, "id").select(
            F.col("to").alias("id"), ((F.col("gained") + rest) * F.col("share")).alias("gained"), F.lit(0.0).alias("before"))
        own = state.select("id", F.lit(0.0).alias("gained"), F.col("gained").alias("before"))
        state = stored(given.union(own).groupBy("id").agg(
            F.sum("gained").alias("gained"), F.sum("before").alias("before")), "ranks")
        total, change = state.agg(F.sum("gained"), F.sum(F.abs(F.col("gained") - F.col("before")))).first()
        rest, moved = (1 - total) / n, 2 * change
    return state.select("id", (F.col("gained") + rest).alias("rank"))


def triangle_counts(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per member of ``pairs`` (unordered, distinct): its ``links``, and the ``triangles`` it is part of.

    Each link points from the member with fewer links to the one with more (ties: by
    name). A triangle then has one corner that points to both others, and even the
    best-connected member points to few, so the join over corners stays small.
    """
    links = pairs.select(F.col(a).alias("a"), F.col(b).alias("b"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    ends = (links.join(degrees.select(F.col("id").alias("a"), F.struct("links", "id").alias("x")), "a")
            .join(degrees.select(F.col("id").alias("b"), F.struct("links", "id").alias("y")), "b"))
    arrows = ends.select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high"))
    corners = arrows.select("low", F.col("high").alias("x")).join(arrows.select("low", F.col("high").alias("y")), "low").where("x < y")
    closed = corners.join(arrows.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    counts = closed.select(F.explode(F.array("low.id", "x.id", "y.id")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "id", "left").select("id", "links", F.coalesce("triangles", F.lit(0)).alias("triangles"))
