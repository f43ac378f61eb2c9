"""Census income labels: frequency index of the labels and a decision tree on age and education.

The tree is Spark ML's distributed ``DecisionTreeClassifier``: split statistics are
aggregated per partition and merged, so only the tree itself reaches the driver.
Rows are split into train and test by a hash of their content, so the split does
not depend on partitioning or row order, and at an exact 70% quantile of that hash,
so the train share is 70% up to the quantile's rank error, not up to sampling noise.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.sources.tables import read_table

FEATURES = ["age", "education_num"]
LABEL = "category"
TRAIN_SHARE = 0.7
SPLIT_SEED = 42
# Relative rank error of the quantile that cuts train from test (1 / accuracy).
SPLIT_ACCURACY = 1_000_000


def label_index(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per distinct non-null label: its row count and its index by frequency.

    Index 0 is the most frequent label; equal counts are ordered by label, ascending in
    binary order. Labels compare exactly, so dirty spellings are labels of their own.
    The ordered window runs over the aggregated labels (one row each), not over rows.
    """
    counts = (rows.where(F.col(label).isNotNull())
              .groupBy(label).agg(F.count(F.lit(1)).alias("rows")))
    order = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.select(label, "rows", (F.row_number().over(order) - 1).cast("int").alias("label_index"))


def usable_rows(census: DataFrame) -> DataFrame:
    """Rows that carry every feature; repeats are kept."""
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return census.where(cond)


def split_by_hash(rows: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a content hash cut at its ``train_share`` quantile.

    All columns count, so rows that share only features and label spread over both
    splits. Equal inputs give equal splits whatever the partitioning; identical
    repeated rows land in the same split. The cut is one approximate-percentile aggregate (mergeable
    sketches), and only that single number goes to the driver.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    hashed = rows.withColumn("_h", h)
    cut = hashed.agg(F.percentile_approx("_h", train_share, SPLIT_ACCURACY).alias("cut")).first()["cut"]
    split = F.when(F.col("_h") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    return hashed.withColumn("split", split).drop("_h")


def fit_tree(census: DataFrame, max_depth: int = 5, max_bins: int = 32,
             impurity: str = "gini") -> tuple[DataFrame, StringIndexerModel, DecisionTreeClassificationModel]:
    """Split the usable rows, index the labels on all of them and fit the tree on train.

    Rows without a label take no part in fitting, but get a split and features.
    Returns the split rows (with ``label`` and ``features``), the label indexer and the
    fitted model. The label list is the classifier's class list, one entry per class.
    """
    kept = usable_rows(census)
    labels = [r[LABEL] for r in label_index(kept).orderBy("label_index").collect()]
    indexer = StringIndexerModel.from_labels(labels, inputCol=LABEL, outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    prepared = assembler.transform(indexer.transform(split_by_hash(kept)))
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=SPLIT_SEED)
    model = tree.fit(prepared.where((F.col("split") == "train") & F.col(LABEL).isNotNull()))
    return prepared, indexer, model


def tree_predictions(census: DataFrame) -> DataFrame:
    """Every usable row with its split, features, label as stored and the decoded prediction."""
    prepared, indexer, model = fit_tree(census)
    scored = model.transform(prepared)
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return decode.transform(scored).select("split", *FEATURES, LABEL, "predicted")


def tree_accuracy(predictions: DataFrame) -> DataFrame:
    """Per split: rows, accuracy (prediction equals label) and error."""
    hit = F.when(F.col("predicted") == F.col(LABEL), 1.0).otherwise(0.0)
    return (predictions.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
            .withColumn("error", F.lit(1.0) - F.col("accuracy")))


def income_label_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_index(read_table(spark, data_dir, "census", [LABEL]))


def income_tree_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_predictions(read_table(spark, data_dir, "census"))


def income_tree_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_accuracy(income_tree_predictions_job(spark, data_dir))


INCOME_LABEL_INDEX_SQL = """
SELECT category, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC) - 1 AS INTEGER) AS label_index
FROM census WHERE category IS NOT NULL GROUP BY category
"""
