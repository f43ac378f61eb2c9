"""Consumer complaints: validation with quarantine, concentration reports, top company."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.functions.parse import iso_date
from tallyflow.functions.text import WORD_WITH_APOSTROPHE, regex_tokens
from tallyflow.operators.aggregates import member_shares, outcome_counts
from tallyflow.sources.sinks import read_quarantined, write_csv_report, write_quarantined
from tallyflow.sources.tables import read_csv_records, read_table

log = logging.getLogger(__name__)

COMPLAINT_FIELDS = ["complaint_id", "date_received", "product", "sub_product", "issue", "company", "state", "zip_code",
                    "consumer_narrative", "submitted_via", "company_response", "timely"]
# What an intake keeps of a good complaint, and of a damaged record.
INTAKE_COLUMNS = ([*COMPLAINT_FIELDS, "received", "fields"], ["complaint_id", "fields", "file", "record"])

REPORT_HEADER = ["Product", "Year", "Number of Complaints", "Number of Companies",
                 "Highest Percentage of Total Complaints Against One Company"]
RAW_CASE_HEADER = "product,year,total_complaints,total_companies,highest_percent"


def tag_complaints(complaints: DataFrame) -> DataFrame:
    """Each complaint with its parsed date, year and the first reason to reject it, if any.

    Reasons in order: 'bad_date' (NULL or not a real hyphenated year-month-day),
    'null_product', 'null_company'.
    """
    received = iso_date("date_received")
    reason = (F.when(received.isNull(), F.lit("bad_date"))
              .when(F.col("product").isNull(), F.lit("null_product"))
              .when(F.col("company").isNull(), F.lit("null_company")))
    return complaints.select(
        "complaint_id", received.alias("received"), F.year(received).alias("year"),
        "product", "company", reason.alias("reason"))


def complaints_clean(complaints: DataFrame) -> DataFrame:
    """Kept complaints, typed: id, date, year, lower-cased product, company as stored."""
    tagged = tag_complaints(complaints)
    return tagged.filter(F.col("reason").isNull()).select(
        "complaint_id", "received", "year", F.lower("product").alias("product"), "company")


def complaints_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints_clean(read_table(spark, data_dir, "complaints"))


def complaint_outcomes(complaints: DataFrame) -> DataFrame:
    """Complaints kept and rejected per reason, to reconcile the quarantine with the input."""
    return outcome_counts(tag_complaints(complaints))


def complaint_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["complaint_id", "date_received", "product", "company"]
    return complaint_outcomes(read_table(spark, data_dir, "complaints", columns))


def write_complaints_clean(complaints: DataFrame, path: str) -> dict[str, int]:
    """Write kept rows and the quarantine (complaint_id, reason) below ``path``; return both counts."""
    tagged = tag_complaints(complaints).withColumn("product", F.lower("product"))
    return write_quarantined(tagged, path, ["complaint_id", "received", "year", "product", "company"], ["complaint_id"])


def complaint_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of complaint files as delivered, with the reason to reject it, if any.

    Reasons: 'field_count' if a record has more or fewer fields than the header, else
    'bad_date' (not a real hyphenated year-month-day). Each row has its file, the record's
    text, its number of fields, and the typed columns.
    """
    records = read_csv_records(spark, path, StructType.fromDDL(", ".join(f"{c} string" for c in COMPLAINT_FIELDS)))
    received = iso_date("date_received")
    reason = F.when(F.col("fields") != len(COMPLAINT_FIELDS), "field_count").when(received.isNull(), "bad_date")
    return records.withColumns({"complaint_id": F.col("complaint_id").try_cast("bigint"), "received": received, "reason": reason})


def intake_complaint_files(spark: SparkSession, source: str, path: str) -> dict[str, int]:
    """Read complaint files once into a table of kept complaints and a quarantine; return both counts.

    The quarantine holds file, text and reason of each damaged record.
    """
    counts = write_quarantined(complaint_records(spark, source), path, *INTAKE_COLUMNS)
    log.info("%s: %d complaints kept, %d records rejected", source, counts["kept"], counts["rejected"])
    return counts


def intake_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of an intake: complaint_id, fields, reason and, if rejected, its text."""
    kept, rejected = read_quarantined(spark, path, *INTAKE_COLUMNS)
    columns = ["complaint_id", "fields", "reason", "record"]
    return kept.select("complaint_id", "fields", *[F.lit(None).cast("string").alias(c) for c in columns[2:]]).unionByName(rejected.select(columns))


def _kept(complaints: DataFrame) -> DataFrame:
    return tag_complaints(complaints).filter(F.col("reason").isNull())


def complaint_report(complaints: DataFrame, case: str = "lower", rounding: str = "half_even") -> DataFrame:
    """Per product and year: complaints, distinct companies and the top company's whole-percent share.

    ``case`` folds the product before grouping ('lower' or 'upper'); companies are
    compared exactly. ``rounding`` is 'half_even' or 'half_up'.
    """
    fold = F.lower if case == "lower" else F.upper
    kept = _kept(complaints).select(fold("product").alias("product"), "year", "company")
    shares = member_shares(kept, ["product", "year"], "company", rounding)
    return shares.select("product", "year", F.col("rows").alias("complaints"),
                         F.col("members").alias("companies"),
                         F.col("top_percent").alias("highest_percent")).orderBy("product", "year")


def complaint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_report(read_table(spark, data_dir, "complaints"))


def complaint_report_upper_half_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_report(read_table(spark, data_dir, "complaints"), case="upper", rounding="half_up")


def complaint_report_raw_case(complaints: DataFrame) -> DataFrame:
    """Grouped on the product as stored; upper-cased only on output, shares half up."""
    kept = _kept(complaints).select("product", "year", "company")
    shares = member_shares(kept, ["product", "year"], "company", "half_up")
    return shares.select(F.upper("product").alias("product_upper"), "year",
                         F.col("rows").alias("complaints"), F.col("members").alias("companies"),
                         F.col("top_percent").alias("highest_percent")).orderBy("product_upper", "year")


def complaint_report_raw_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_report_raw_case(read_table(spark, data_dir, "complaints"))


def complaint_top_company(complaints: DataFrame) -> DataFrame:
    """Per lower-cased product and year: the company with most complaints (ties to the smallest name)."""
    kept = _kept(complaints).select(F.lower("product").alias("product"), "year", "company")
    shares = member_shares(kept, ["product", "year"], "company")
    return shares.select("product", "year", F.col("top_member").alias("top_company"),
                         F.col("top_rows").alias("top_complaints"), F.col("rows").alias("complaints"))


def complaint_top_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_top_company(read_table(spark, data_dir, "complaints"))


def telling_words(complaints: DataFrame) -> DataFrame:
    """Words that mark the complaints about a product: (product, word, complaints, lift).

    ``complaints`` counts the product's narratives that hold the word; ``lift`` is how many
    times as often it occurs there as in all narratives. Products and words ignore case.
    """
    words = F.transform(regex_tokens("consumer_narrative", WORD_WITH_APOSTROPHE), F.lower)
    told = complaints.where("product IS NOT NULL AND consumer_narrative IS NOT NULL").select(
        F.lower("product").alias("product"), F.array_distinct(words).alias("words"))
    found = told.select("product", F.explode("words").alias("word")).groupBy("product", "word").agg(F.count(F.lit(1)).alias("complaints"))
    overall = found.groupBy("word").agg(F.sum("complaints").alias("everywhere"))
    products = told.groupBy("product").agg(F.count(F.lit(1)).alias("size"))
    total = products.agg(F.sum("size")).scalar()
    lift = F.col("complaints") / F.col("size") / (F.col("everywhere") / total)
    return found.join(overall, "word").join(products, "product").select("product", "word", "complaints", lift.alias("lift"))


def telling_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telling_words(read_table(spark, data_dir, "complaints", ["product", "consumer_narrative"]))


def write_complaint_report(report: DataFrame, path: str) -> None:
    """CSV report with the long header; products holding a comma are quoted."""
    write_csv_report(report, path, header=REPORT_HEADER, order_by=["Product", "Year"])


def write_raw_case_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-joined lines under a short header, the product always quoted."""
    fields = [F.concat(F.lit('"'), F.replace(F.col("product_upper"), F.lit('"'), F.lit('""')), F.lit('"')),
              *[F.col(c).cast("string") for c in report.columns[1:]]]
    lines = report.select(F.lit(1).alias("_k"), F.col("product_upper").alias("_p"),
                          F.col("year").cast("int").alias("_y"), F.concat_ws(",", *fields).alias("value"))
    header = report.sparkSession.createDataFrame([(0, None, None, RAW_CASE_HEADER)],
                                                 "_k int, _p string, _y int, value string")
    # The header sorts first; one task writes the sorted lines into one file.
    out = header.unionByName(lines).repartition(1).sortWithinPartitions("_k", "_p", "_y")
    out.select("value").write.mode(mode).text(path)


# Kept complaints: a real hyphenated year-month-day date, non-null product and company.
_KEPT_COMPLAINTS_SQL = """
kept AS (
  SELECT complaint_id, product, company,
         CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) AS received
  FROM complaints
  WHERE regexp_full_match(date_received, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(date_received, '%Y-%m-%d') IS NOT NULL
    AND product IS NOT NULL AND company IS NOT NULL
)"""

COMPLAINT_REPORT_SQL = f"""
WITH {_KEPT_COMPLAINTS_SQL},
per_company AS (
  SELECT lower(product) AS product, CAST(year(received) AS INTEGER) AS year, company, count(*) AS n
  FROM kept GROUP BY 1, 2, 3
)
SELECT product, year, CAST(sum(n) AS BIGINT) AS complaints, count(*) AS companies,
       CAST(round_even(100.0 * max(n) / sum(n), 0) AS INTEGER) AS highest_percent
FROM per_company GROUP BY product, year ORDER BY product, year
"""

COMPLAINT_REPORT_UPPER_HALF_UP_SQL = f"""
WITH {_KEPT_COMPLAINTS_SQL},
per_company AS (
  SELECT upper(product) AS product, CAST(year(received) AS INTEGER) AS year, company, count(*) AS n
  FROM kept GROUP BY 1, 2, 3
)
SELECT product, year, CAST(sum(n) AS BIGINT) AS complaints, count(*) AS companies,
       CAST(round(100.0 * max(n) / sum(n), 0) AS INTEGER) AS highest_percent
FROM per_company GROUP BY product, year ORDER BY product, year
"""

COMPLAINT_REPORT_RAW_CASE_SQL = f"""
WITH {_KEPT_COMPLAINTS_SQL},
per_company AS (
  SELECT product, CAST(year(received) AS INTEGER) AS year, company, count(*) AS n
  FROM kept GROUP BY 1, 2, 3
)
SELECT upper(product) AS product_upper, year, CAST(sum(n) AS BIGINT) AS complaints,
       count(*) AS companies,
       CAST(round(100.0 * max(n) / sum(n), 0) AS INTEGER) AS highest_percent
FROM per_company GROUP BY product, year ORDER BY product_upper, year
"""

COMPLAINT_TOP_COMPANY_SQL = f"""
WITH {_KEPT_COMPLAINTS_SQL},
per_company AS (
  SELECT lower(product) AS product, CAST(year(received) AS INTEGER) AS year, company, count(*) AS n
  FROM kept GROUP BY 1, 2, 3
)
SELECT product, year, arg_min(company, (-n, company)) AS top_company,
       CAST(max(n) AS BIGINT) AS top_complaints, CAST(sum(n) AS BIGINT) AS complaints
FROM per_company GROUP BY product, year
"""

COMPLAINTS_CLEAN_SQL = f"""
WITH {_KEPT_COMPLAINTS_SQL}
SELECT complaint_id, received, CAST(year(received) AS INTEGER) AS year,
       lower(product) AS product, company
FROM kept
"""

COMPLAINT_OUTCOMES_SQL = """
SELECT CASE
         WHEN NOT coalesce(regexp_full_match(date_received, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                           AND try_strptime(date_received, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
         WHEN product IS NULL THEN 'null_product'
         WHEN company IS NULL THEN 'null_company'
         ELSE 'kept' END AS outcome,
       count(*) AS rows
FROM complaints GROUP BY 1
"""

TELLING_WORDS_SQL = r"""
WITH c AS (
  SELECT lower(product) AS product, list_distinct(list_transform(regexp_extract_all(consumer_narrative, '[\p{L}\p{N}_'']+'), lambda w: lower(w))) AS words
  FROM complaints WHERE product IS NOT NULL AND consumer_narrative IS NOT NULL
),
w AS (SELECT product, unnest(words) AS word FROM c),
f AS (SELECT product, word, count(*) AS complaints FROM w GROUP BY ALL)
SELECT product, word, complaints,
       complaints / (SELECT count(*) FROM c WHERE c.product = f.product)
       / (sum(complaints) OVER (PARTITION BY word) / (SELECT count(*) FROM c)) AS lift
FROM f
"""
