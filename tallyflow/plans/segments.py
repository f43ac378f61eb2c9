"""Tickets placed on street segments: per-side house-number ranges, yearly counts and trends.

A ticket names a street, a borough and a house number. Each centerline segment has
a left side (odd numbers) and a right side (even numbers), each with a low and a
high bound. House numbers and bounds are lists of integers ('12-45' is [12, 45])
compared element by element, a proper prefix first. A ticket is placed on the
sides of its street and borough whose range holds its number; by default it counts
once, for the smallest matching segment id.

Run as a script: ``python -m tallyflow.plans.segments TICKET_DIR CENTERLINE OUT_DIR``
writes headerless lines ``physical_id,c2015,...,c2019,slope`` into one file ordered
by segment.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.codes import COUNTY_TO_BOROCODE_AS_CODED
from tallyflow.functions.parse import house_number_parts, is_house_number
from tallyflow.functions.text import normalize_name
from tallyflow.operators.ranges import dense_years, side_range_join, smallest_side, trend_slope, yearly_columns
from tallyflow.plans.tickets import (
    DUCK_SLOPE,
    DUCK_YEAR_SUMS,
    TICKET_FIELDS,
    YEARS,
    duck_kept_tickets,
    duck_normalize,
    ticket_points,
    violations_clean,
    year_columns,
)
from tallyflow.sources.tables import columns_by_header, read_csv, read_folder, read_table

BOUNDS = ["l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"]
SIDE_KEYS = ["street", "borocode", "side"]


def _names(dedupe: bool) -> Column:
    names = F.filter(F.array(normalize_name("full_stree"), normalize_name("st_label")), lambda x: x.isNotNull())
    return F.array_distinct(names) if dedupe else names


def _explode_sides(rows: DataFrame, low_l: Column, high_l: Column, low_r: Column, high_r: Column,
                   ok_l: Column, ok_r: Column) -> DataFrame:
    sides = F.array(
        F.struct(F.lit("L").alias("side"), low_l.alias("low"), high_l.alias("high"), ok_l.alias("ok")),
        F.struct(F.lit("R").alias("side"), low_r.alias("low"), high_r.alias("high"), ok_r.alias("ok")))
    out = rows.select("physical_id", "street", "borocode", F.explode(sides).alias("s"))
    return (out.filter(F.col("s.ok"))
            .select("physical_id", "street", "borocode", "s.side", "s.low", "s.high"))


def centerline_sides(centerline: DataFrame, bounds: str = "all", dedupe: bool = True) -> DataFrame:
    """One row per usable segment, distinct normalised name and side, with parsed bounds.

    ``bounds='all'``: a row is usable only when all four bounds are well formed.
    ``bounds='open'``: each side stands alone; a NULL or '-' bound leaves that end
    open (NULL), a malformed bound disables only its side.
    ``dedupe=False`` keeps one row per stored centerline row and name, as the
    as-coded trend lists them (equal names twice, repeated rows repeated).
    """
    named = (centerline.filter(F.col("physical_id").isNotNull())
             .select("physical_id", "borocode", *BOUNDS, F.explode(_names(dedupe)).alias("street")))
    if bounds == "all":
        usable = F.lit(True)
        for b in BOUNDS:
            usable = usable & is_house_number(b)
        named = named.filter(usable)
        parts = {b: house_number_parts(b) for b in BOUNDS}
        ok_l = ok_r = F.lit(True)
    elif bounds == "open":
        def is_open(b):
            return F.col(b).isNull() | (F.col(b) == "-")
        parts = {b: F.when(~is_open(b), house_number_parts(b)) for b in BOUNDS}
        ok = {b: is_open(b) | is_house_number(b) for b in BOUNDS}
        ok_l = ok["l_low_hn"] & ok["l_high_hn"]
        ok_r = ok["r_low_hn"] & ok["r_high_hn"]
    else:
        raise ValueError(f"unknown bounds rule {bounds!r}")
    sides = _explode_sides(named, parts["l_low_hn"], parts["l_high_hn"], parts["r_low_hn"], parts["r_high_hn"],
                           ok_l, ok_r)
    return sides.distinct() if dedupe else sides


def centerline_sides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return centerline_sides(read_table(spark, data_dir, "centerline"))


def segment_ids(centerline: DataFrame) -> DataFrame:
    return centerline.select("physical_id").filter(F.col("physical_id").isNotNull())


def matched_ticket_counts(kept: DataFrame, sides: DataFrame) -> DataFrame:
    """Kept tickets placed on the smallest matching segment: rows of (physical_id, year, n).

    Tickets are first reduced to distinct (street, borough, house number as stored,
    year) with a count, so repeats and hot addresses travel once. The grouping key is
    the stored text, which hashes faster than the parsed parts; parts and side are
    derived per point afterwards. Each point is then matched, and its count goes to
    the smallest matching id. An id and year may appear on several rows; the
    consumers sum them in their own aggregation, so no shuffle is spent on a
    per-(id, year) total here.
    """
    point_key = ["street", "borocode", "house_number", "year"]
    points = ticket_points(kept.groupBy(*point_key).agg(F.count(F.lit(1)).alias("n")))
    pairs = smallest_side(points, sides, SIDE_KEYS, "physical_id")
    best = pairs.groupBy(*point_key).agg(F.min("physical_id").alias("physical_id"), F.max("n").alias("n"))
    return best.select("physical_id", "year", F.col("n").cast("bigint").alias("n"))


def segment_trend(counts: DataFrame, ids: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    wide = yearly_columns(counts, ["physical_id"], years, all_ids=ids)
    return wide.withColumn("slope", trend_slope(year_columns(years), years)).orderBy("physical_id")


def segment_violation_trend(violations: DataFrame, centerline: DataFrame, years: Sequence[int] = YEARS,
                            bounds: str = "all") -> DataFrame:
    """Per segment id: tickets for each year, zeros included, and the least-squares slope."""
    counts = matched_ticket_counts(violations_clean(violations, years), centerline_sides(centerline, bounds))
    return segment_trend(counts, segment_ids(centerline), years)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "violations", TICKET_FIELDS),
            read_table(spark, data_dir, "centerline"))


def segment_violation_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_violation_trend(*_inputs(spark, data_dir))


def segment_trend_open_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_violation_trend(*_inputs(spark, data_dir), bounds="open")


def segment_year_counts(violations: DataFrame, centerline: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Long form: one row per segment id and year, zero when nothing matched."""
    counts = matched_ticket_counts(violations_clean(violations, years), centerline_sides(centerline))
    return dense_years(counts, ["physical_id"], years, segment_ids(centerline), alias="tickets")


def segment_year_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_year_counts(*_inputs(spark, data_dir))


def segment_trend_total(trend: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Grand total of the yearly counts of a segment trend, to reconcile it with the tickets."""
    per_row = sum((F.col(c) for c in year_columns(years)), F.lit(0).cast("bigint"))
    return trend.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("total"))


def segment_trend_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_trend_total(segment_violation_trend_job(spark, data_dir))


def segment_violation_trend_coded(violations: DataFrame, centerline: DataFrame,
                                  years: Sequence[int] = YEARS) -> DataFrame:
    """The trend under the as-coded counting rules.

    Its county map sends K to 33 and BKLYN to 4; tickets collapse to distinct
    (street, borough, year, stored house number); a ticket counts for every matching
    centerline row, and a row counts once per name it is listed under (twice when
    both names normalise alike); rows sharing an id add up; ids without a name vanish.
    """
    kept = violations_clean(violations, years, COUNTY_TO_BOROCODE_AS_CODED)
    points = ticket_points(kept.select("street", "borocode", "year", "house_number").distinct())
    sides = centerline_sides(centerline, bounds="all", dedupe=False)
    pairs = side_range_join(points.select(*SIDE_KEYS, "parts", "year"), sides, SIDE_KEYS)
    counts = pairs.groupBy("physical_id", "year").agg(F.count(F.lit(1)).alias("n"))
    named = centerline.filter(F.size(_names(False)) > 0)
    return segment_trend(counts, segment_ids(named), years)


def segment_violation_trend_coded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_violation_trend_coded(*_inputs(spark, data_dir))


def unplaced_tickets(violations: DataFrame, centerline: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Streets with tickets that no segment side holds: tickets, how many are unplaced, and why.

    ``street_known`` tells whether the street and borough have a usable side at all, so
    that only the house number failed. Addresses are matched once, not per ticket.
    """
    street, sides = ["street", "borocode"], centerline_sides(centerline)
    address = [*street, "house_number"]
    points = ticket_points(violations_clean(violations, years).groupBy(*address).agg(F.count(F.lit(1)).alias("n")))
    placed = smallest_side(points, sides, SIDE_KEYS, "physical_id").select(*address, F.lit(True).alias("placed")).distinct()
    totals = points.join(placed, address, "left").groupBy(*street).agg(
        F.sum("n").alias("tickets"), F.sum(F.when(F.col("placed"), 0).otherwise(F.col("n"))).alias("unplaced"))
    known = sides.select(*street, F.lit(True).alias("known")).distinct()
    return (totals.where("unplaced > 0").join(known, street, "left")
            .select(*street, "tickets", "unplaced", F.coalesce("known", F.lit(False)).alias("street_known")))


def unplaced_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unplaced_tickets(*_inputs(spark, data_dir))


# Parts into which a borough's known streets are dealt, so that many tasks compare them.
STREET_PARTS = 64


def street_name_repairs(violations: DataFrame, centerline: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """For each ticket street that its borough's map lacks, the known street with the most similar name.

    Rows: street, borocode, tickets, suggestion and its edit distance (ties: the smallest
    name); both are NULL if the borough has no known street. Names are compared once each,
    however many tickets they have. A name meets each part of the known streets as one list
    and keeps the best of it, so that pairs of names never become rows.
    """
    street = ["street", "borocode"]
    known = centerline_sides(centerline).select(*street).distinct()
    unknown = violations_clean(violations, years).groupBy(*street).agg(F.count(F.lit(1)).alias("tickets")).join(known, street, "left_anti")
    part = ["borocode", "part"]
    dealt = (known.select("*", F.pmod(F.xxhash64("street"), F.lit(STREET_PARTS)).cast("int").alias("part"))
             .repartition(STREET_PARTS, *part).groupBy(*part).agg(F.collect_list("street").alias("names")))
    asked = (unknown.select(*street, F.explode(F.sequence(F.lit(0), F.lit(STREET_PARTS - 1))).alias("part"))
             .repartition(STREET_PARTS, *part))
    nearest = F.array_min(F.transform("names", lambda name: F.struct(
        F.levenshtein("street", name).alias("distance"), name.alias("suggestion"))))
    near = asked.join(dealt, part).select(*street, nearest.alias("best")).groupBy(*street).agg(F.min("best").alias("best"))
    return unknown.join(near, street, "left").select(*street, "tickets", "best.suggestion", "best.distance")


def street_name_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_name_repairs(*_inputs(spark, data_dir))


def published_files(spark: SparkSession, ticket_folder: str, centerline_file: str) -> tuple[DataFrame, DataFrame]:
    """Ticket and street CSV files under their published headers, as the trend's two inputs.

    Only the columns that the trend uses are needed, in any order; fields may hold line
    breaks. Empty fields are null.
    """
    tickets = columns_by_header(read_folder(spark, ticket_folder, "csv", multiLine=True), TICKET_FIELDS[1:])
    streets = columns_by_header(read_csv(spark, centerline_file, multiline=True),
                                ["physical_id", "full_stree", "st_label", "borocode", *BOUNDS])
    return (tickets.withColumn("summons_number", F.lit(None).cast("bigint")),
            streets.withColumn("physical_id", F.col("physical_id").try_cast("bigint"))
            .withColumn("borocode", F.col("borocode").try_cast("int")))


def trend_lines(trend: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """The trend as output lines ``physical_id,c2015,...,c2019,slope``, ordered by segment id."""
    fields = [F.col(c).cast("string") for c in ["physical_id", *year_columns(years), "slope"]]
    return trend.select("physical_id", F.concat_ws(",", *fields).alias("line")).orderBy("physical_id")


def segment_trend_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_lines(segment_violation_trend_job(spark, data_dir))


def write_trend_lines(trend: DataFrame, out_dir: str, years: Sequence[int] = YEARS,
                      mode: str = "errorifexists") -> None:
    """Headerless comma-separated lines, one merged file ordered by segment id.

    One task sorts the lines and writes them, so the file keeps the order.
    """
    lines = trend_lines(trend, years)
    (lines.repartition(1).sortWithinPartitions("physical_id").select("line")
     .write.mode(mode).text(out_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Yearly ticket counts and trend per street segment.")
    parser.add_argument("tickets", help="folder of ticket files, read as one table")
    parser.add_argument("centerline", help="centerline file")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--coded", action="store_true", help="use the as-coded counting rules")
    parser.add_argument("--overwrite", action="store_true", help="replace the output folder if it exists")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("segment-trend").getOrCreate()
    if args.format == "csv":
        tickets, centerline = published_files(spark, args.tickets, args.centerline)
    else:
        tickets, centerline = read_folder(spark, args.tickets), spark.read.parquet(args.centerline)
    build = segment_violation_trend_coded if args.coded else segment_violation_trend
    write_trend_lines(build(tickets, centerline), args.out, mode="overwrite" if args.overwrite else "errorifexists")


# ----------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the raw tables.
# ----------------------------------------------------------------------------

_FOUR_BOUNDS_OK = " AND ".join(f"regexp_full_match({b}, '[0-9]+(-[0-9]+)*')" for b in BOUNDS)


def _duck_parts(column: str) -> str:
    return f"list_transform(string_split({column}, '-'), lambda x: CAST(x AS BIGINT))"


def _duck_sides(dedupe: bool) -> str:
    names = f"list_filter([{duck_normalize('full_stree')}, {duck_normalize('st_label')}], lambda x: x IS NOT NULL)"
    if dedupe:
        names = f"list_distinct({names})"
    distinct = "DISTINCT" if dedupe else ""
    return f"""
named AS (
  SELECT physical_id, borocode, l_low_hn, l_high_hn, r_low_hn, r_high_hn, unnest({names}) AS street
  FROM centerline WHERE physical_id IS NOT NULL AND {_FOUR_BOUNDS_OK}
),
sides AS (
  SELECT {distinct} * FROM (
    SELECT physical_id, street, borocode, 'L' AS side, {_duck_parts('l_low_hn')} AS low, {_duck_parts('l_high_hn')} AS high FROM named
    UNION ALL
    SELECT physical_id, street, borocode, 'R' AS side, {_duck_parts('r_low_hn')} AS low, {_duck_parts('r_high_hn')} AS high FROM named
  )
)"""


_DUCK_POINTS = f"""
tk AS (
  SELECT row_number() OVER () AS tid, street, borocode, year,
         {_duck_parts('house_number')} AS parts
  FROM kept
),
tkp AS (SELECT *, CASE WHEN parts[-1] % 2 = 1 THEN 'L' ELSE 'R' END AS side FROM tk)"""

CENTERLINE_SIDES_SQL = f"""
WITH {_duck_sides(True)}
SELECT physical_id, street, borocode, side, low, high FROM sides
"""

_SEGMENT_TREND_TAIL = f"""
cnt AS (SELECT pid AS physical_id, year, count(*) AS n FROM m GROUP BY 1, 2),
ids AS (SELECT DISTINCT physical_id FROM centerline WHERE physical_id IS NOT NULL),
wide AS (
  SELECT ids.physical_id, {DUCK_YEAR_SUMS}
  FROM ids LEFT JOIN cnt USING (physical_id) GROUP BY ids.physical_id
)"""

SEGMENT_VIOLATION_TREND_SQL = f"""
WITH {duck_kept_tickets()}, {_duck_sides(True)}, {_DUCK_POINTS},
m AS (
  SELECT tkp.tid, tkp.year, min(s.physical_id) AS pid
  FROM tkp JOIN sides s ON s.street = tkp.street AND s.borocode = tkp.borocode AND s.side = tkp.side
   AND s.low <= tkp.parts AND tkp.parts <= s.high
  GROUP BY tkp.tid, tkp.year
), {_SEGMENT_TREND_TAIL}
SELECT *, {DUCK_SLOPE} AS slope FROM wide ORDER BY physical_id
"""

SEGMENT_YEAR_COUNTS_SQL = f"""
WITH {duck_kept_tickets()}, {_duck_sides(True)}, {_DUCK_POINTS},
m AS (
  SELECT tkp.tid, tkp.year, min(s.physical_id) AS pid
  FROM tkp JOIN sides s ON s.street = tkp.street AND s.borocode = tkp.borocode AND s.side = tkp.side
   AND s.low <= tkp.parts AND tkp.parts <= s.high
  GROUP BY tkp.tid, tkp.year
),
cnt AS (SELECT pid AS physical_id, year, count(*) AS n FROM m GROUP BY 1, 2),
ids AS (SELECT DISTINCT physical_id FROM centerline WHERE physical_id IS NOT NULL),
grid AS (SELECT physical_id, CAST(y AS INTEGER) AS year FROM ids, range(2015, 2020) r(y))
SELECT grid.physical_id, grid.year, CAST(coalesce(cnt.n, 0) AS BIGINT) AS tickets
FROM grid LEFT JOIN cnt USING (physical_id, year)
"""

SEGMENT_TREND_TOTAL_SQL = f"""
WITH {duck_kept_tickets()}, {_duck_sides(True)}, {_DUCK_POINTS},
m AS (
  SELECT DISTINCT tkp.tid
  FROM tkp JOIN sides s ON s.street = tkp.street AND s.borocode = tkp.borocode AND s.side = tkp.side
   AND s.low <= tkp.parts AND tkp.parts <= s.high
)
SELECT CAST(count(*) AS BIGINT) AS total FROM m
"""

UNPLACED_TICKETS_SQL = f"""
WITH {duck_kept_tickets()}, {_duck_sides(True)}, {_DUCK_POINTS},
m AS (
  SELECT DISTINCT tkp.tid
  FROM tkp JOIN sides s ON s.street = tkp.street AND s.borocode = tkp.borocode AND s.side = tkp.side
   AND s.low <= tkp.parts AND tkp.parts <= s.high
)
SELECT street, borocode, CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) - count(m.tid) AS BIGINT) AS unplaced,
       (street, borocode) IN (SELECT (street, borocode) FROM sides) AS street_known
FROM tkp LEFT JOIN m USING (tid) GROUP BY street, borocode HAVING count(*) > count(m.tid)
"""

STREET_NAME_REPAIRS_SQL = f"""
WITH {duck_kept_tickets()}, {_duck_sides(True)}, {_DUCK_POINTS},
k AS (SELECT DISTINCT street, borocode FROM sides),
u AS (SELECT street, borocode, count(*) AS tickets FROM tkp WHERE (street, borocode) NOT IN (SELECT (street, borocode) FROM k) GROUP BY ALL),
d AS (SELECT u.street, u.borocode, min((levenshtein(u.street, k.street), k.street)) AS best FROM u JOIN k USING (borocode) GROUP BY ALL)
SELECT street, borocode, tickets, best[2] AS suggestion, CAST(best[1] AS INTEGER) AS distance FROM u LEFT JOIN d USING (street, borocode)
"""

_OPEN_OK = {b: f"({b} IS NULL OR {b} = '-' OR regexp_full_match({b}, '[0-9]+(-[0-9]+)*'))" for b in BOUNDS}


def _open_parts(b: str) -> str:
    return f"CASE WHEN {b} IS NULL OR {b} = '-' THEN NULL ELSE {_duck_parts(b)} END"


SEGMENT_TREND_OPEN_BOUNDS_SQL = f"""
WITH {duck_kept_tickets()},
named AS (
  SELECT physical_id, borocode, l_low_hn, l_high_hn, r_low_hn, r_high_hn,
         unnest(list_distinct(list_filter([{duck_normalize('full_stree')}, {duck_normalize('st_label')}], lambda x: x IS NOT NULL))) AS street
  FROM centerline WHERE physical_id IS NOT NULL
),
sides AS (
  SELECT DISTINCT * FROM (
    SELECT physical_id, street, borocode, 'L' AS side, {_open_parts('l_low_hn')} AS low, {_open_parts('l_high_hn')} AS high
    FROM named WHERE {_OPEN_OK['l_low_hn']} AND {_OPEN_OK['l_high_hn']}
    UNION ALL
    SELECT physical_id, street, borocode, 'R' AS side, {_open_parts('r_low_hn')} AS low, {_open_parts('r_high_hn')} AS high
    FROM named WHERE {_OPEN_OK['r_low_hn']} AND {_OPEN_OK['r_high_hn']}
  )
), {_DUCK_POINTS},
m AS (
  SELECT tkp.tid, tkp.year, min(s.physical_id) AS pid
  FROM tkp JOIN sides s ON s.street = tkp.street AND s.borocode = tkp.borocode AND s.side = tkp.side
   AND (s.low IS NULL OR s.low <= tkp.parts) AND (s.high IS NULL OR tkp.parts <= s.high)
  GROUP BY tkp.tid, tkp.year
), {_SEGMENT_TREND_TAIL}
SELECT *, {DUCK_SLOPE} AS slope FROM wide ORDER BY physical_id
"""

SEGMENT_VIOLATION_TREND_CODED_SQL = f"""
WITH {duck_kept_tickets(COUNTY_TO_BOROCODE_AS_CODED)}, {_duck_sides(False)},
pts AS (
  SELECT street, borocode, year, {_duck_parts('house_number')} AS parts
  FROM (SELECT DISTINCT street, borocode, year, house_number FROM kept)
),
ptp AS (SELECT *, CASE WHEN parts[-1] % 2 = 1 THEN 'L' ELSE 'R' END AS side FROM pts),
cnt AS (
  SELECT s.physical_id, ptp.year, count(*) AS n
  FROM ptp JOIN sides s ON s.street = ptp.street AND s.borocode = ptp.borocode AND s.side = ptp.side
   AND s.low <= ptp.parts AND ptp.parts <= s.high
  GROUP BY 1, 2
),
ids AS (
  SELECT DISTINCT physical_id FROM centerline
  WHERE physical_id IS NOT NULL AND (full_stree IS NOT NULL OR st_label IS NOT NULL)
),
wide AS (
  SELECT ids.physical_id, {DUCK_YEAR_SUMS}
  FROM ids LEFT JOIN cnt USING (physical_id) GROUP BY ids.physical_id
)
SELECT *, {DUCK_SLOPE} AS slope FROM wide ORDER BY physical_id
"""


if __name__ == "__main__":
    main()

SEGMENT_TREND_LINES_SQL = f"""
SELECT physical_id,
       concat_ws(',', physical_id, c2015, c2016, c2017, c2018, c2019, CAST(slope AS VARCHAR)) AS line
FROM ({SEGMENT_VIOLATION_TREND_SQL})
ORDER BY physical_id
"""
