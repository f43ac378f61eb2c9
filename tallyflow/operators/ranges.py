"""Range matching of points to per-side intervals, yearly densified counts, trend slopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _within(point: Column, low: Column, high: Column) -> Column:
    """``low <= point <= high`` on arrays (element-wise, a proper prefix first); NULL bound is open."""
    return (low.isNull() | (low <= point)) & (high.isNull() | (point <= high))


# Block sizes, in buckets, from one bucket to the largest power of ten that a bigint needs.
BLOCK_SIZES = [10 ** k for k in range(17)]


def side_blocks(sides: DataFrame, low: str = "low", high: str = "high", bucket_width: int = 100) -> DataFrame:
    """Cut each side's range into blocks of buckets: adds _size, _block, _low and _high.

    A bucket holds ``bucket_width`` first numbers. The two buckets at a range's ends
    keep its bounds for exact comparison. Buckets between them lie wholly inside and
    join into aligned blocks of 1, 10, 100, ... buckets without bounds, at most about
    20 of each size, so wide ranges and open ends need few rows. Block 0 of the larger
    sizes is never used: small numbers look for small blocks only.
    """
    bucket = f"get({{}}, 0) div {bucket_width}"
    top = 10 * BLOCK_SIZES[-1] - 1
    sizes = ", ".join(f"{size}L" for size in BLOCK_SIZES)
    ends = sides.where(F.col(low).isNull() | F.col(high).isNull() | (F.col(low) <= F.col(high))).selectExpr(
        "*", f"{bucket.format(low)} AS _from", f"{bucket.format(high)} AS _to")
    inner = ends.selectExpr("*", "coalesce(_from + 1, 0L) AS _s", f"coalesce(_to - 1, {top}L) AS _e")
    sized = inner.withColumn("_size", F.explode(F.expr(f"array({sizes})"))).selectExpr(
        "*", "greatest((_s + _size - 1) div _size, if(_size = 1, 0L, 1L)) AS _first", "(_e + 1) div _size - 1 AS _last",
        f"if(_size = {BLOCK_SIZES[-1]}L, 1L, greatest((_s + 10 * _size - 1) div (10 * _size), 1L)) AS _up",
        f"if(_size = {BLOCK_SIZES[-1]}L, 0L, (_e + 1) div (10 * _size) - 1) AS _down")
    whole = """flatten(array(
        if(_up <= _down, if(_first < 10 * _up, sequence(_first, 10 * _up - 1), array()), if(_first <= _last, sequence(_first, _last), array())),
        if(_up <= _down AND 10 * _down + 10 <= _last, sequence(10 * _down + 10, _last), array())))"""
    none = f"CAST(NULL AS {sides.schema[low].dataType.simpleString()})"
    covered = sized.withColumn("_block", F.explode(F.expr(whole))).selectExpr(
        *(f"`{c}`" for c in sides.columns), "_size", "_block", f"{none} AS _low", f"{none} AS _high")
    edges = ends.withColumn("_block", F.explode(F.expr("array_distinct(filter(array(_from, _to), x -> x IS NOT NULL))"))).selectExpr(
        *(f"`{c}`" for c in sides.columns), "1L AS _size", "_block", f"{low} AS _low", f"{high} AS _high")
    return covered.unionByName(edges)


def _join_blocks(facts: DataFrame, blocks: DataFrame, keys: Sequence[str], point: str, bucket_width: int) -> DataFrame:
    sizes = ", ".join(f"{size}L" for size in BLOCK_SIZES)
    visits = F.expr(f"""transform(filter(array({sizes}), s -> s = 1 OR get({point}, 0) div {bucket_width} >= s),
                        s -> struct(s AS _size, get({point}, 0) div {bucket_width} div s AS _block))""")
    placed = facts.withColumn("_visit", F.explode(visits)).select(*facts.columns, "_visit._size", "_visit._block")
    return placed.join(blocks, [*keys, "_size", "_block"]).where(_within(F.col(point), F.col("_low"), F.col("_high")))


def side_range_join(facts: DataFrame, sides: DataFrame, keys: Sequence[str], point: str = "parts",
                    low: str = "low", high: str = "high", bucket_width: int = 100) -> DataFrame:
    """Pair each fact with every side of equal ``keys`` whose range holds the fact's point.

    Points and bounds are arrays of non-negative integers compared element by
    element; a NULL bound is open. Sides are cut into blocks (see ``side_blocks``), and
    a fact meets only the blocks that hold its first number, so one equi-join finds
    every matching pair once. Returns the fact columns plus the side columns.
    """
    side_cols = [c for c in sides.columns if c not in keys]
    joined = _join_blocks(facts, side_blocks(sides, low, high, bucket_width), keys, point, bucket_width)
    return joined.select(*facts.columns, *side_cols)


def smallest_side(facts: DataFrame, sides: DataFrame, keys: Sequence[str], side_id: str, point: str = "parts",
                  low: str = "low", high: str = "high", bucket_width: int = 100) -> DataFrame:
    """Each fact with the ids of sides that hold its point, always including the smallest id.

    Where blocks lie wholly inside several ranges, only the smallest id is kept before
    the join. However many sides cover a street, a fact then meets one row per block
    size, plus the sides that begin or end in its own bucket.
    """
    blocks = side_blocks(sides.select(*keys, side_id, low, high), low, high, bucket_width)
    least = blocks.groupBy(*keys, "_size", "_block", "_low", "_high").agg(F.min(side_id).alias(side_id))
    return _join_blocks(facts, least, keys, point, bucket_width).select(*facts.columns, side_id)


def yearly_columns(counts: DataFrame, id_cols: Sequence[str], years: Sequence[int],
                   year_col: str = "year", count_col: str = "n", all_ids: DataFrame | None = None,
                   prefix: str = "c") -> DataFrame:
    """Pivot long counts into one bigint column per year, zero where nothing was counted.

    ``all_ids`` lists keys that must appear even without counts. It is unioned into
    the counts so that one aggregation both densifies and pivots, instead of a join.
    """
    long = counts.select(*id_cols, F.col(year_col).cast("int").alias("_y"),
                         F.col(count_col).cast("bigint").alias("_n"))
    if all_ids is not None:
        zeros = all_ids.select(*id_cols, F.lit(None).cast("int").alias("_y"),
                               F.lit(0).cast("bigint").alias("_n"))
        long = long.unionByName(zeros)
    aggs = [F.coalesce(F.sum(F.when(F.col("_y") == y, F.col("_n"))), F.lit(0)).cast("bigint")
            .alias(f"{prefix}{y}") for y in years]
    return long.groupBy(*id_cols).agg(*aggs)


def year_count_columns(rows: DataFrame, id_cols: Sequence[str], years: Sequence[int],
                       year_col: str = "year", prefix: str = "c") -> DataFrame:
    """Rows per key counted into one bigint column per year, in a single aggregation.

    Each year is a conditional count, so the partial counts are combined per
    partition before the one shuffle on the key, and a hot key ships one row per
    partition. Keys without rows in any listed year still get a row of zeros when
    they have rows in other years.
    """
    aggs = [F.count_if(F.col(year_col) == y).cast("bigint").alias(f"{prefix}{y}") for y in years]
    return rows.groupBy(*id_cols).agg(*aggs)


def dense_years(counts: DataFrame, id_cols: Sequence[str], years: Sequence[int], all_ids: DataFrame,
                year_col: str = "year", count_col: str = "n", alias: str = "n") -> DataFrame:
    """Long counts with every key of ``all_ids`` given every year, zero when unmatched."""
    zeros = all_ids.select(*id_cols).withColumn("_y", F.explode(F.array(*[F.lit(y) for y in years])))
    zeros = zeros.withColumn("_n", F.lit(0).cast("bigint"))
    long = counts.select(*id_cols, F.col(year_col).cast("int").alias("_y"),
                         F.col(count_col).cast("bigint").alias("_n"))
    long = long.filter(F.col("_y").isin(list(years)))
    return (long.unionByName(zeros).groupBy(*id_cols, "_y").agg(F.sum("_n").cast("bigint").alias(alias))
            .withColumnRenamed("_y", year_col))


def trend_slope(columns: Sequence[str | Column], years: Sequence[int]) -> Column:
    """Least-squares slope of count on year over dense yearly counts, as a double.

    ``(n*sum(x*y) - sum(x)*sum(y)) / (n*sum(x^2) - sum(x)^2)`` with integer x: the
    numerator is an exact integer combination of the counts. NULL with fewer than
    two years.
    """
    n = len(years)
    sx = sum(years)
    den = n * sum(y * y for y in years) - sx * sx
    if n < 2 or den == 0:
        return F.lit(None).cast("double")
    num = None
    for y, c in zip(years, columns):
        term = F.lit(n * y - sx).cast("bigint") * (F.col(c) if isinstance(c, str) else c)
        num = term if num is None else num + term
    return num.cast("double") / F.lit(float(den))


def grouped_slope(df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str,
                  alias: str = "slope", count_alias: str = "points") -> DataFrame:
    """Points per group, and the least-squares slope of ``y`` on ``x`` from exact sums.

    Rows lacking x or y are no points, but their group stays. The slope is NULL when a
    group has fewer than two points or constant x.
    """
    point = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(point, F.col(x_col)).cast("decimal(18,0)")
    y = F.when(point, F.col(y_col)).cast("decimal(18,0)")
    agg = df.groupBy(*group_cols).agg(
        F.count_if(point).alias("_n"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"))
    num = F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when((F.col("_n") >= 2) & (den != 0), num.cast("double") / den.cast("double"))
    return agg.select(*group_cols, F.col("_n").alias(count_alias), slope.alias(alias))
