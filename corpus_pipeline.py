"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import free_name, materialize
from tallyflow.llm.languages import label_languages, train_languages
from tallyflow.llm.nearcopies import without_near_copies
from tallyflow.llm.overlap import clean_of_overlap
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.secrets import redact_documents
from tallyflow.llm.tokenfiles import VOCABULARY
from tallyflow.llm.wordids import tokenizer_file
from tallyflow.sources.tables import read_table

#: Least share of its letters that a document's main language must cover.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those hardly written in any known language.

    If no document says its language, none is known, and all with letters stay.
    """
    model, column = train_languages(docs), free_name(docs, "language")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return label_languages(docs, model, column=column).where(F.col(f"{column}.score") >= LEAST_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return clean_of_overlap(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; every document stays."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
