"""Parking tickets: validation with quarantine, audits of raw codes, yearly counts per street and borough."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.codes import COUNTY_TO_BOROCODE, map_codes
from tallyflow.functions.parse import house_number_parts, is_house_number, side_of, slash_year
from tallyflow.functions.text import normalize_name
from tallyflow.operators.aggregates import outcome_counts
from tallyflow.operators.ranges import trend_slope, year_count_columns
from tallyflow.sources.sinks import write_quarantined
from tallyflow.sources.tables import read_folder, read_table

YEARS = (2015, 2016, 2017, 2018, 2019)
TICKET_FIELDS = ["summons_number", "issue_date", "street_name", "house_number", "violation_county"]


def tag_tickets(violations: DataFrame, years: Sequence[int] = YEARS,
                county_map: Mapping[str, int] = COUNTY_TO_BOROCODE) -> DataFrame:
    """Every ticket with its normalised street, borough code, year and first reject reason.

    Reasons in order: 'null_field', 'bad_house_number', 'bad_year' (outside
    ``years``), 'unknown_county'. Kept rows have a NULL reason.
    """
    year = slash_year("issue_date")
    boro = map_codes("violation_county", county_map)
    nulls = (F.col("issue_date").isNull() | F.col("street_name").isNull()
             | F.col("house_number").isNull() | F.col("violation_county").isNull())
    reason = (F.when(nulls, F.lit("null_field"))
              .when(~is_house_number("house_number"), F.lit("bad_house_number"))
              .when(year.isNull() | ~year.between(min(years), max(years)), F.lit("bad_year"))
              .when(boro.isNull(), F.lit("unknown_county")))
    return violations.select(
        "summons_number", normalize_name("street_name").alias("street"), boro.alias("borocode"),
        "house_number", year.alias("year"), reason.alias("reason"))


def violations_clean(violations: DataFrame, years: Sequence[int] = YEARS,
                     county_map: Mapping[str, int] = COUNTY_TO_BOROCODE) -> DataFrame:
    """Kept tickets: summons number, normalised street, borough code, house number as stored, year."""
    return (tag_tickets(violations, years, county_map).filter(F.col("reason").isNull())
            .select("summons_number", "street", "borocode", "house_number", "year"))


def violations_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return violations_clean(read_table(spark, data_dir, "violations", TICKET_FIELDS))


def write_violations_clean(spark: SparkSession, ticket_folder: str, path: str, fmt: str = "parquet") -> dict[str, int]:
    """Read every ticket file of a folder as one table; write kept rows and the quarantine below ``path``."""
    tickets = read_folder(spark, ticket_folder, fmt)
    return write_quarantined(tag_tickets(tickets), path, ["summons_number", "street", "borocode", "house_number", "year"], ["summons_number"])


def violation_outcomes(violations: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Tickets kept and rejected per reason, to reconcile the quarantine with the input."""
    return outcome_counts(tag_tickets(violations, years))


def violation_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return violation_outcomes(read_table(spark, data_dir, "violations", TICKET_FIELDS))


def ticket_points(kept: DataFrame) -> DataFrame:
    """Kept tickets with the house number as integer parts and the street side it selects."""
    parts = house_number_parts("house_number")
    return kept.withColumn("parts", parts).withColumn("side", side_of("parts"))


def county_code_audit(violations: DataFrame, county_map: Mapping[str, int] = COUNTY_TO_BOROCODE) -> DataFrame:
    """Each raw county code (NULL included), its row count and the borough code it maps to."""
    counts = violations.groupBy("violation_county").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("violation_county", "rows", map_codes("violation_county", county_map).alias("borocode"))


def county_code_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_code_audit(read_table(spark, data_dir, "violations", ["violation_county"]))


def street_name_variants(violations: DataFrame) -> DataFrame:
    """Per normalised street name: distinct raw spellings and rows that lead to it.

    Spellings are counted over (street, spelling) pairs that were first reduced per
    partition, so a hot street never ships its raw rows.
    """
    pairs = (violations.filter(F.col("street_name").isNotNull())
             .groupBy(normalize_name("street_name").alias("street"), "street_name")
             .agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("street").agg(F.count(F.lit(1)).alias("spellings"),
                                       F.sum("_n").cast("bigint").alias("rows"))


def street_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_name_variants(read_table(spark, data_dir, "violations", ["street_name"]))


def house_number_audit(violations: DataFrame) -> DataFrame:
    """Each raw house number: well formed or not, its integer parts, the side it selects, rows."""
    counts = violations.groupBy("house_number").agg(F.count(F.lit(1)).alias("rows"))
    parts = house_number_parts("house_number")
    return counts.select("house_number", is_house_number("house_number").alias("valid"),
                         parts.alias("parts"), side_of(parts).alias("side"), "rows")


def house_number_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_number_audit(read_table(spark, data_dir, "violations", ["house_number"]))


def year_columns(years: Sequence[int] = YEARS) -> list[str]:
    return [f"c{y}" for y in years]


def street_year_trend(violations: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Kept tickets per normalised street and borough, one column per year, plus the trend slope."""
    kept = violations_clean(violations, years)
    wide = year_count_columns(kept, ["street", "borocode"], years)
    return wide.withColumn("slope", trend_slope(year_columns(years), years))


def street_year_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_year_trend(read_table(spark, data_dir, "violations", TICKET_FIELDS))


def borough_year_pivot(violations: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Kept tickets per borough code, one column per year, and their total."""
    kept = violations_clean(violations, years)
    wide = year_count_columns(kept, ["borocode"], years)
    total = sum((F.col(c) for c in year_columns(years)), F.lit(0).cast("bigint"))
    return wide.withColumn("total", total.cast("bigint"))


def borough_year_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_year_pivot(read_table(spark, data_dir, "violations", TICKET_FIELDS))


# ----------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the raw tables.
# ----------------------------------------------------------------------------

# Unicode white space for RE2 (its \s covers only ASCII white space).
DUCK_WHITE_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def duck_normalize(column: str) -> str:
    return f"trim(upper(regexp_replace({column}, '{DUCK_WHITE_SPACE}+', ' ', 'g')))"


def duck_county_case(column: str, mapping: Mapping[str, int] = COUNTY_TO_BOROCODE) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"(CASE {column} {whens} END)"


def duck_kept_tickets(mapping: Mapping[str, int] = COUNTY_TO_BOROCODE) -> str:
    return f"""
t AS (
  SELECT summons_number, street_name, house_number, violation_county, issue_date,
         TRY_CAST(string_split(string_split(issue_date, ',')[1], '/')[3] AS INTEGER) AS year,
         CAST({duck_county_case('violation_county', mapping)} AS INTEGER) AS borocode
  FROM violations
),
kept AS (
  SELECT summons_number, {duck_normalize('street_name')} AS street, borocode, house_number, year
  FROM t
  WHERE issue_date IS NOT NULL AND street_name IS NOT NULL AND house_number IS NOT NULL
    AND violation_county IS NOT NULL
    AND regexp_full_match(house_number, '[0-9]+(-[0-9]+)*')
    AND year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
)"""


DUCK_YEAR_SUMS = ",\n".join(
    f"CAST(coalesce(sum(n) FILTER (WHERE year = {y}), 0) AS BIGINT) AS c{y}" for y in YEARS)
DUCK_SLOPE = "(2 * c2019 + c2018 - c2016 - 2 * c2015) / 10"

VIOLATIONS_CLEAN_SQL = f"""
WITH {duck_kept_tickets()}
SELECT summons_number, street, borocode, house_number, year FROM kept
"""

COUNTY_CODE_AUDIT_SQL = f"""
SELECT violation_county, count(*) AS rows, CAST({duck_county_case('violation_county')} AS INTEGER) AS borocode
FROM violations GROUP BY violation_county
"""

STREET_NAME_VARIANTS_SQL = f"""
SELECT {duck_normalize('street_name')} AS street, count(DISTINCT street_name) AS spellings, count(*) AS rows
FROM violations WHERE street_name IS NOT NULL GROUP BY 1
"""

HOUSE_NUMBER_AUDIT_SQL = """
WITH c AS (SELECT house_number, count(*) AS rows FROM violations GROUP BY house_number),
p AS (
  SELECT house_number, regexp_full_match(house_number, '[0-9]+(-[0-9]+)*') AS valid, rows FROM c
),
q AS (
  SELECT house_number, valid,
         CASE WHEN valid THEN list_transform(string_split(house_number, '-'), lambda x: TRY_CAST(x AS BIGINT)) END AS parts,
         rows
  FROM p
)
SELECT house_number, valid, parts,
       CASE WHEN parts IS NOT NULL THEN CASE WHEN parts[-1] % 2 = 1 THEN 'L' ELSE 'R' END END AS side,
       rows
FROM q
"""

STREET_YEAR_TREND_SQL = f"""
WITH {duck_kept_tickets()},
cnt AS (SELECT street, borocode, year, count(*) AS n FROM kept GROUP BY 1, 2, 3),
wide AS (SELECT street, borocode, {DUCK_YEAR_SUMS} FROM cnt GROUP BY street, borocode)
SELECT *, {DUCK_SLOPE} AS slope FROM wide
"""

BOROUGH_YEAR_PIVOT_SQL = f"""
WITH {duck_kept_tickets()},
cnt AS (SELECT borocode, year, count(*) AS n FROM kept GROUP BY 1, 2),
wide AS (SELECT borocode, {DUCK_YEAR_SUMS} FROM cnt GROUP BY borocode)
SELECT *, CAST(c2015 + c2016 + c2017 + c2018 + c2019 AS BIGINT) AS total FROM wide
"""

VIOLATION_OUTCOMES_SQL = f"""
WITH t AS (
  SELECT street_name, house_number, violation_county, issue_date,
         TRY_CAST(string_split(string_split(issue_date, ',')[1], '/')[3] AS INTEGER) AS year,
         CAST({duck_county_case('violation_county')} AS INTEGER) AS borocode
  FROM violations
)
SELECT CASE
         WHEN issue_date IS NULL OR street_name IS NULL OR house_number IS NULL OR violation_county IS NULL
           THEN 'null_field'
         WHEN NOT regexp_full_match(house_number, '[0-9]+(-[0-9]+)*') THEN 'bad_house_number'
         WHEN year IS NULL OR year NOT BETWEEN {min(YEARS)} AND {max(YEARS)} THEN 'bad_year'
         WHEN borocode IS NULL THEN 'unknown_county'
         ELSE 'kept' END AS outcome,
       count(*) AS rows
FROM t GROUP BY 1
"""
