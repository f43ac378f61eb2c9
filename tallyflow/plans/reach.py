"""How many different customers a product reached in any span of months, from stored monthly sets.

Distinct counts of months can't be added up, but sets of customers can be united. So each
product and month keeps the set of its customers, one row per member: a set takes as much
room as it has members, however far apart their ids lie. A new month is appended to the stored
table; answering a span reads these sets only, never old purchases.

A customer of several months of a span counts in the first of them. That is a month whose
last one before, if any, lies before the span. So it is enough to count the customers of each
month by the month in which they bought last; every span adds up some of these few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.session import scratch_path
from tallyflow.sources.sinks import write_table
from tallyflow.sources.tables import read_table

FIRST_MONTH = "2017-01-01"
MONTHS = 24


def month_number(date, first_month: str = FIRST_MONTH):
    """Months from ``first_month`` to the month of ``date``."""
    start = F.to_date(F.lit(first_month))
    return (F.year(date) - F.year(start)) * 12 + F.month(date) - F.month(start)


def customer_sets(purchases: DataFrame) -> DataFrame:
    """(product_id, customer_id, month): the distinct customers of each product and month.

    ``month`` is the month's first day. Purchases without a real date like 2018/02/28 are left out.
    """
    date = F.when(F.col("purchase_date").rlike(r"^\d{4}/\d{2}/\d{2}\z"), F.try_to_date("purchase_date", "yyyy/MM/dd"))
    return (purchases.select("product_id", "customer_id", F.trunc(date, "month").alias("month"))
            .where("month IS NOT NULL AND customer_id IS NOT NULL").distinct())


def add_months(purchases: DataFrame, path: str) -> int:
    """Add the months of new purchases to the stored sets; return the number of members written.

    Purchases of a month may arrive in parts, and repeated ones change nothing.
    """
    return write_table(customer_sets(purchases), path, mode="append", partition_by=["month"])["rows"]


def product_reach(sets: DataFrame, first_month: str = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Distinct customers per product for every span among ``months`` months, from stored ``sets``.

    Rows: product_id, from_month, to_month (first days) and customers, where that isn't zero.
    """
    def month_of(number: str):
        return F.add_months(F.to_date(F.lit(first_month)), F.col(number))

    number = month_number(F.col("month"), first_month).cast("int")
    within = sets.select("product_id", "customer_id", number.alias("month")).where(F.col("month").between(0, months - 1))
    before = F.lag("month", 1, -1).over(Window.partitionBy("product_id", "customer_id").orderBy("month"))
    # A member that was stored twice has its own month before it, and so opens no span.
    bought = within.withColumn("before", before).where("before < month")
    counts = bought.groupBy("product_id", "before", "month").agg(F.count(F.lit(1)).alias("n"))
    opened = (counts.select("product_id", F.explode(F.sequence(F.col("before") + 1, "month")).alias("first"), "month", "n")
              .groupBy("product_id", "first", "month").agg(F.sum("n").alias("n")))
    totals = (opened.select("product_id", "first", F.explode(F.sequence("month", F.lit(months - 1))).alias("last"), "n")
              .groupBy("product_id", "first", "last").agg(F.sum("n").alias("customers")))
    return totals.select("product_id", month_of("first").alias("from_month"), month_of("last").alias("to_month"), "customers")


def product_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly sets of all purchases, then answer every span of 2017 and 2018 from them."""
    path = scratch_path(spark, "customer-sets")
    add_months(read_table(spark, data_dir, "purchases", ["product_id", "customer_id", "purchase_date"]), path)
    return product_reach(spark.read.parquet(path))


PRODUCT_REACH_SQL = """
WITH p AS (
  SELECT DISTINCT product_id, customer_id, date_trunc('month', try_strptime(purchase_date, '%Y/%m/%d'))::DATE AS month
  FROM purchases
  WHERE regexp_full_match(purchase_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND year(try_strptime(purchase_date, '%Y/%m/%d')) IN (2017, 2018)
),
m AS (SELECT CAST(DATE '2017-01-01' + to_months(i::INTEGER) AS DATE) AS month FROM range(24) r(i))
SELECT product_id, a.month AS from_month, b.month AS to_month, count(DISTINCT customer_id) AS customers
FROM p JOIN m a ON p.month >= a.month JOIN m b ON p.month <= b.month
GROUP BY ALL
"""
