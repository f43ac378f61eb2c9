"""Packs documents into training sequences by reciprocal length classes.

A sequence of ``capacity`` tokens takes k pieces of class k, whose lengths lie in
(capacity/(k+1), capacity/k]. A piece's class and its number within the class fix
its sequence, so workers fill sequences independently. A document that would leave
a gap in its class is cut first: a piece of exactly the next share, capacity/(k+1),
goes to that class and the rest is classed again. The rest shrinks with the square
of the share, so a document has few pieces and full classes have almost no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import map_batches, materialize
from tallyflow.llm.tokenfiles import END_ID, VOCABULARY
from tallyflow.llm.wordids import tokenizer_file, word_ids
from tallyflow.sources.tables import read_table

CAPACITY = 4096
#: Rests shorter than capacity / WHOLE_FROM stay whole: their classes are at least this full.
WHOLE_FROM = 16
#: Sequences that leave a task in one batch.
BATCH_SEQUENCES = 256

PIECE = ["doc_id", "start", "length", "doc_tokens"]
SEQUENCES = f"sequence_id long, length long, ids array<int>, pieces array<struct<{', '.join(f'{n}: long' for n in PIECE)}>>"


@lru_cache(1 << 16)
def cut_lengths(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """The lengths of the pieces of a document of ``length`` tokens, in order."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        share = capacity // rest
        fits = share >= WHOLE_FROM or rest == capacity // share
        pieces.append(rest if fits else capacity // (share + 1))
        rest -= pieces[-1]
    return tuple(pieces)


def document_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int) -> DataFrame:
    """Encode each text and cut it; ``rank`` numbers a task's pieces within their class.

    ``planes`` has a piece's ids: the lowest bytes of all, then the next ones. The upper
    bytes are mostly zeros, which compress well that way in files and shuffles.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = word_ids(vocabulary)
        part, met = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memoryview(ids_of.encode(text.as_py()) + end)
                start = 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    share = capacity // length
                    rank = met[share] = met.get(share, -1) + 1
                    planes = np.frombuffer(ids[4 * start:4 * (start + length)], np.uint8).reshape(-1, 4).T.tobytes()
                    rows.append((doc_id, start, length, len(ids) // 4, share, part, rank, planes))
                    start += length
            *numbers, planes = zip(*rows, strict=True) if rows else [()] * (len(NAMES) + 1)
            yield pa.record_batch([*(pa.array(column, pa.int64()) for column in numbers), pa.array(planes, pa.binary())],
                                  [*NAMES, "planes"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       ", ".join(f"{n} long" for n in NAMES) + ", planes binary")


NAMES = [*PIECE, "share", "part", "rank"]


def pack_leftovers(rows: list, capacity: int) -> list[tuple[int, int, int]]:
    """(share, number, bin) of each leftover piece: longest first, into the first bin with room."""
    room: list[int] = []
    placed = []
    for share, number, length in sorted(rows, key=lambda row: (-row[2], row[0], row[1])):
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= length
        placed.append((share, number, at))
    return placed


def fill_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces (sequence_id, PIECE, planes) of each sequence, which follow each other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    sequences = ((key, list(own)) for key, own in groupby(rows, lambda row: row[0]))
    while some := list(islice(sequences, BATCH_SEQUENCES)):
        pieces = [row for _, own in some for row in own]
        ids = np.concatenate([np.frombuffer(row[-1], np.uint8).reshape(4, -1).T for row in pieces]).reshape(-1).view("<i4")
        lengths = [sum(row[3] for row in own) for _, own in some]
        columns = [pa.array(column, pa.int64()) for column in list(zip(*pieces, strict=True))[1:-1]]
        yield pa.record_batch({
            "sequence_id": pa.array([key for key, _ in some], pa.int64()), "length": pa.array(lengths, pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids)),
            "pieces": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(own) for _, own in some)]), pa.int32()),
                                               pa.StructArray.from_arrays(columns, PIECE))})


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    One row per sequence: sequence_id, length, ids (its tokens) and pieces, which says
    for each piece, in order, its doc_id, start (its document's ids before it), length
    and doc_tokens. Null and empty texts hold one end id. Rows that share an id, or have
    none, are packed as separate documents. An empty table gives no rows.

    The last sequence of a class lacks pieces. Fewer than k pieces of each class k
    are left over that way, a number that depends on ``capacity`` alone; they are
    packed together, longest first.
    """
    spark = docs.sparkSession
    pieces = materialize(document_pieces(docs, vocabulary, capacity, end_id), "pieces")

    held = pieces.groupBy("share", "part").agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("share").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per class and task. It is written first, so Spark knows its size when it picks the join.
    before = materialize(held.select("share", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")), "before")
    classes = sorted((row.share, row.n) for row in held.groupBy("share").agg(F.sum("held").alias("n")).collect())

    firsts, sequences = [], 0
    for share, n in classes:
        firsts.append((share, n // share, sequences))
        sequences += n // share
    table = spark.createDataFrame(firsts, "share long, full long, first long")
    numbered = (pieces.join(before, ["share", "part"]).join(F.broadcast(table), "share")
                .withColumn("number", F.col("before") + F.col("rank"))
                .withColumn("bin", F.floor(F.col("number") / F.col("share"))))

    left = numbered.where(F.col("bin") >= F.col("full"))
    rows = [tuple(row) for row in left.select("share", "number", "length").collect()]
    placed = spark.createDataFrame(pack_leftovers(rows, capacity), "share long, number long, spare long")
    sequenced = (numbered.join(F.broadcast(placed), ["share", "number"], "left")
                 .withColumn("sequence_id", F.coalesce(F.lit(sequences) + F.col("spare"), F.col("first") + F.col("bin"))))

    ordered = sequenced.repartition("sequence_id").sortWithinPartitions("sequence_id", "share", "number")
    return map_batches(ordered.select("sequence_id", *PIECE, "planes"), fill_sequences, SEQUENCES)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with its offset there and a checksum of its ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def digest(batches):
        for batch in batches:
            rows = []
            for key, ids, pieces in zip(batch["sequence_id"].to_pylist(), batch["ids"], batch["pieces"].to_pylist(), strict=True):
                values, offset = np.asarray(ids.values, "<i4"), 0
                for piece in pieces:
                    doc_id, start, length, doc_tokens = (piece[name] for name in PIECE)
                    rows.append((doc_id, start, length, zlib.crc32(values[offset:offset + length]), doc_tokens, key, offset))
                    offset += length
            yield pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [()] * 7)], names)

    return map_batches(sequences.select("sequence_id", "ids", "pieces"), digest, ", ".join(f"{n} long" for n in names))


def packed_sequences_job(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and report the pieces that these hold."""
    docs = read_table(spark, data_dir, "documents")
    return packed_pieces(pack_documents(docs, tokenizer_file(VOCABULARY, vocabulary_dir)))
