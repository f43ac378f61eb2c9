"""Decision tree on census rows: split sizes, disjointness, accuracy laws, stable predictions."""

from pyspark.sql import functions as F

from tallyflow.plans import census


def test_split_and_accuracy_laws(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/census.parquet")
    kept = rows.where(F.col("age").isNotNull() & F.col("education_num").isNotNull()).count()
    preds = census.income_tree_predictions_job(spark, sf001).cache()
    fit = {r["split"]: r for r in census.income_tree_fit_job(spark, sf001).collect()}
    assert set(fit) == {"train", "test"}
    assert fit["train"]["rows"] + fit["test"]["rows"] == kept == preds.count()
    assert abs(fit["train"]["rows"] / kept - 0.7) <= 0.01
    labels = {r["category"] for r in rows.select("category").distinct().collect()}
    assert {r["predicted"] for r in preds.select("predicted").distinct().collect()} <= labels
    for split, r in fit.items():
        part = preds.where(F.col("split") == split)
        top = part.groupBy("category").count().agg(F.max("count")).first()[0]
        assert r["accuracy"] >= top / r["rows"]
        assert abs(r["error"] - (1 - r["accuracy"])) < 1e-12
        hits = part.where(F.col("predicted") == F.col("category")).count()
        assert abs(hits / r["rows"] - r["accuracy"]) < 1e-12
    # Equal features, equal prediction.
    assert preds.groupBy("age", "education_num").agg(F.count_distinct("predicted").alias("n")) \
        .where("n > 1").count() == 0


def test_split_is_reproducible(spark, sf001):
    a = census.income_tree_fit_job(spark, sf001).orderBy("split").collect()
    b = census.income_tree_fit_job(spark, sf001).orderBy("split").collect()
    assert a == b


def test_label_index_orders_ties_by_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (" a",)], "category string")
    out = [tuple(r) for r in census.label_index(df).orderBy("label_index").collect()]
    assert out == [("c", 2, 0), (" a", 1, 1), ("a", 1, 2), ("b", 1, 3)]


def test_tree_learns_a_separable_rule(spark):
    import random

    rng = random.Random(4)
    # Made-up people for the test: the label is decided by age alone.
    rows = [(a, rng.randrange(1, 17), ">50K" if a > 40 else "<=50K") for a in (rng.randrange(18, 80) for _ in range(800))]
    rows += [(30, None, "<=50K")]
    df = spark.createDataFrame(rows, "age int, education_num int, category string")
    preds = census.tree_predictions(df).cache()
    fit = {r["split"]: r for r in census.tree_accuracy(preds).collect()}
    assert fit["train"]["accuracy"] == 1.0 and fit["test"]["accuracy"] == 1.0
    assert fit["train"]["rows"] + fit["test"]["rows"] == 800
    again = {r["split"]: r["rows"] for r in census.tree_accuracy(census.tree_predictions(df)).collect()}
    assert again == {k: v["rows"] for k, v in fit.items()}


def test_common_values_appear_in_both_splits(spark):
    from tallyflow.plans.census import split_by_hash

    rows = spark.range(20000).selectExpr("30 AS age", "9 AS education_num", "'<=50K' AS category", "id AS fnlwgt")
    counts = {r.split: r["count"] for r in split_by_hash(rows).groupBy("split").count().collect()}
    assert abs(counts["train"] / 20000 - 0.7) < 0.01 and counts["test"] > 0
