"""The saved income model: what it scores, and how well."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyflow.plans import census, income


def test_scores_beat_guessing_on_new_rows(spark, sf001):
    scored = income.income_scores_job(spark, sf001).withColumn("outcome", income.high_income()).cache()
    table = spark.read.parquet(f"{sf001}/census.parquet")
    assert scored.count() == table.count() and scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    assert 0.17 < scored.where("split = 'new'").count() / scored.count() < 0.23
    new = scored.where("split = 'new' AND outcome IS NOT NULL")
    share, error = new.agg(F.avg("outcome"), F.avg((F.col("probability") - F.col("outcome")) ** 2)).first()
    assert error <= 0.75 * share * (1 - share)
    features = [c for c in table.columns if c != "category"]
    assert scored.groupBy(features).agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()


def test_a_loaded_model_scores_rows_it_never_saw(spark, sf001, tmp_path):
    people = spark.read.parquet(f"{sf001}/census.parquet")
    income.fit_income_model(people, trees=5).write().save(str(tmp_path / "model"))
    # Made-up people for the test, with values that no training row has.
    rows = [(40, "Astronaut", 12, ">50K"), (40, "Astronaut", 12, None), (None, None, None, "unknown")]
    new = spark.createDataFrame(rows, "age int, occupation string, education_num int, category string")
    for name in people.columns:
        if name not in new.columns:
            new = new.withColumn(name, F.lit(None).cast(people.schema[name].dataType))
    scores = [r.probability for r in income.income_scores(PipelineModel.load(str(tmp_path / "model")), new).collect()]
    assert len(scores) == 3 and all(0 <= x <= 1 for x in scores) and scores[0] == scores[1]


def test_labels_and_their_spellings(spark):
    rows = spark.createDataFrame([(x,) for x in (" >50K.", "<=50K\n", ">50K..", "", None)], "category string")
    assert [r[0] for r in rows.select(income.high_income()).collect()] == [1.0, 0.0, None, None, None]
    with pytest.raises(ValueError, match="label"):
        income.fit_income_model(rows.where("category = ''"))


def test_tree_predicts_a_label_for_rows_without_one(spark):
    # Made-up people for the test: every third one has no label.
    rows = [(20 + i % 50, i % 16, None if i % 3 == 0 else ">50K" if i % 50 > 25 else "<=50K") for i in range(600)]
    people = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "age int, education_num int, category string, fnlwgt int")
    predicted = census.tree_predictions(people).collect()
    assert len(predicted) == 600 and {r.predicted for r in predicted} == {">50K", "<=50K"}
