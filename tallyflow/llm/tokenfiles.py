"""Token files: documents as token ids in Parquet, in document order.

A row holds one document: its id, its token count, its place in the file and its
ids as a list column. Ids use dictionary pages; counts and places are delta-encoded.
Row groups and pages are small enough that page indexes let a reader fetch a range
of documents, or only the metadata, without touching other pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import map_batches
from tallyflow.llm.wordids import tokenizer_file, word_ids
from tallyflow.session import scratch_path
from tallyflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the files at ``path``.

    Files follow ascending doc_id: documents are dealt by id range and sorted
    within each range (null ids first; rows that share an id stay separate).
    Each document ends with ``end_id``; null and empty texts hold only that id.
    Columns other than doc_id and text are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        ids_of = word_ids(vocabulary)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [ids_of.encode(text.as_py()) + end for text in batch["text"]]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = np.cumsum(counts)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": pa.array(np.full(len(ids), part, np.int32)),
                "part_start": pa.array(before + ends - counts), "n_tokens": pa.array(counts),
                "ids": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)})
            before += int(ends[-1]) if len(ends) else 0

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (map_batches(ordered, encode, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_metadata(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and n_tokens, without reading ids."""
    rows = spark.read.parquet(path).select("doc_id", "part", "part_start", "n_tokens")
    return _with_start(rows, rows).select("doc_id", "start", "n_tokens")


def read_token_ids(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """doc_id and ids, optionally of the documents from id ``first`` to ``last`` only."""
    rows = spark.read.parquet(path).select("doc_id", "ids")
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document as stored: doc_id, start, n_tokens and ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches):
        for batch in batches:
            lists = batch["ids"]
            values = np.asarray(lists.values, "<i4")
            ends = np.asarray(lists.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([*(batch[name] for name in ("doc_id", "part", "part_start")),
                                   pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                                  ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    stored = spark.read.parquet(path)
    rows = map_batches(
        stored.select("doc_id", "part", "part_start", "ids"), digest,
        "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return _with_start(rows, stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def _with_start(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds start: a document's place in its part plus the ids of earlier parts."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("_held"))
    parts = parts.select("part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(parts, "part").withColumn("start", F.col("_before") + F.col("part_start"))


def token_files_job(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and report what the files hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(VOCABULARY, vocabulary_dir))
    return token_file_digests(spark, path)
