"""Connected components of a table of links, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round hangs the larger neighbours of an id, then the smaller ones, on the
    smallest of them. Chains shrink geometrically, so rounds grow with the logarithm
    of the longest chain. An id that is linked only with itself is left out.
    """
    edges = materialize(_pairs(links, F.greatest("a", "b"), F.least("a", "b")), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("to")).select(
            F.col("high").alias("low"), F.least("to", "low").alias("to"))
        edges = _pairs(edges.join(least, "low"), F.col("high"), F.col("to"))
        least = edges.groupBy("high").agg(F.min("low").alias("to"))
        hung = edges.join(least, "high")
        edges = materialize(_pairs(hung, F.col("low"), F.col("to")).union(
            least.select("high", F.col("to").alias("low"))).distinct(), "links")
    return edges.select(F.col("high").alias("member"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("member"), F.col("low").alias("component"))).distinct()


def _pairs(rows: DataFrame, high, low) -> DataFrame:
    return rows.select(high.alias("high"), low.alias("low")).where("high != low").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
