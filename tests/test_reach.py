"""Distinct customers from stored monthly sets, worked out by hand and on arriving months."""

import datetime as dt

from tallyflow.plans import reach
from tests.compare import assert_same_rows, duck_frame

LINES = "product_id string, customer_id bigint, purchase_date string"


def test_customers_of_any_span(spark):
    rows = [("P1", 1, "2017/01/05"), ("P1", 1, "2017/03/01"), ("P1", 1, "2017/03/01"), ("P1", 10**12, "2017/02/28"), ("P1", -5, "2018/12/31"),
            ("P1", 2, "2017/02/29"), ("P1", 2, "2017/2/3"), ("P1", 2, "2016/12/31"), ("P1", 2, None), ("P1 ", 3, "2017/03/01")]
    found = {(r.product_id, str(r.from_month)[:7], str(r.to_month)[:7]): r.customers
             for r in reach.product_reach(reach.customer_sets(spark.createDataFrame(rows, LINES))).collect()}
    assert found["P1", "2017-01", "2017-01"] == 1
    assert found["P1", "2017-01", "2017-03"] == found["P1", "2017-02", "2017-03"] == 2
    assert found["P1", "2017-01", "2018-12"] == 3
    assert ("P1", "2017-04", "2018-11") not in found
    assert found["P1 ", "2017-03", "2017-03"] == 1
    assert sum(product == "P1 " for product, *_ in found) == 3 * 22


def test_new_months_are_added_to_the_stored_sets(spark, sf001, duck_sf001, tmp_path):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet").select(*[c.split()[0] for c in LINES.split(", ")])
    early = purchases.purchase_date < "2018/03/15"
    path = str(tmp_path / "sets")
    assert reach.add_months(purchases.where(early), path) > 0
    before = {p for p in (tmp_path / "sets").rglob("*.parquet")}
    reach.add_months(purchases.where(~early), path)
    assert before < {p for p in (tmp_path / "sets").rglob("*.parquet")}
    assert_same_rows(reach.product_reach(spark.read.parquet(path)), duck_frame(duck_sf001, reach.PRODUCT_REACH_SQL))


def test_months_of_any_start(spark):
    sets = reach.customer_sets(spark.createDataFrame([("P", 7, "2020/05/01"), ("P", 8, "2020/07/09")], LINES))
    rows = {tuple(r) for r in reach.product_reach(sets, "2020-05-01", 2).collect()}
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    assert rows == {("P", may, may, 1), ("P", may, june, 1)}
