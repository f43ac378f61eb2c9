"""A saved model that gives each person the probability of a high income.

All preparation is part of the pipeline: gaps are filled, and words become numbers with a
place for values that training never showed. So the saved model scores raw rows, whoever
loads it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import scratch_path
from tallyflow.sources.tables import read_table

HIGH, LOW = ">50K", "<=50K"
NUMBERS = ["age", "education_num", "hours_per_week"]
WORDS = ["workclass", "education", "marital_status", "occupation", "native_region"]
#: Percent of the rows that a model never learns from.
NEW_PERCENT = 20
#: Stands for a missing number. Trees can set it apart, as no real value lies near it.
MISSING = -1000


def with_split(people: DataFrame) -> DataFrame:
    """Add ``split``: 'new' for about a fifth of the rows, chosen by their content, else 'known'."""
    chosen = F.pmod(F.xxhash64(*people.columns), F.lit(100)) < NEW_PERCENT
    return people.withColumn("split", F.when(chosen, "new").otherwise("known"))


def high_income(category: str = "category") -> Column:
    """1.0 or 0.0 by the label, whatever its outer spaces and final dot; NULL if it is neither label."""
    label = F.regexp_replace(F.regexp_replace(category, r"^\s+|\s+\z", ""), r"\.\z", "")
    return F.when(label == HIGH, 1.0).when(label == LOW, 0.0)


def fit_income_model(people: DataFrame, trees: int = 30, depth: int = 7) -> PipelineModel:
    """Fit the whole pipeline on the labelled rows of ``people``; raises ValueError if there are none."""
    labelled = people.withColumn("_outcome", high_income()).where("_outcome IS NOT NULL")
    if labelled.isEmpty():
        raise ValueError("no row has a label to learn from")
    filled = ", ".join(f"coalesce({c}, {MISSING}) AS _{c}" for c in NUMBERS)
    words = StringIndexer(inputCols=WORDS, outputCols=[f"_{c}" for c in WORDS], handleInvalid="keep")
    features = VectorAssembler(inputCols=[f"_{c}" for c in [*NUMBERS, *WORDS]], outputCol="_features")
    forest = RandomForestClassifier(labelCol="_outcome", featuresCol="_features", predictionCol="_prediction", rawPredictionCol="_raw",
                                    probabilityCol="_probability", numTrees=trees, maxDepth=depth, maxBins=256, seed=7)
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"), words, features, forest]).fit(labelled)


def income_scores(model: PipelineModel, people: DataFrame) -> DataFrame:
    """``people`` with ``probability``, the modelled chance of a high income, for every row."""
    chance = F.coalesce(F.get(vector_to_array("_probability"), F.lit(1)), F.lit(0.0))
    return model.transform(people).select(*people.columns, chance.alias("probability"))


def income_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the known rows, save the model, load it and score everybody."""
    people = with_split(read_table(spark, data_dir, "census"))
    path = scratch_path(spark, "income-model")
    fit_income_model(people.where("split = 'known'")).write().save(path)
    return income_scores(PipelineModel.load(path), people)
