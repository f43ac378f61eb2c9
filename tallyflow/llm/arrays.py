"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyflow.session import scratch_path

#: Entries of a summed table that travel in one row of its shuffle.
SLICE = 1 << 14
#: Bytes of rows that travel to a Python worker, and back, in one batch.
BATCH_BYTES = 4 << 20
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` in small batches, so that long texts don't fill a task's memory.

    Spark reads the batch size from the session when the result is computed, so the
    setting stays. A value that the application was started with is left alone.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage at a table that outlives any executor, so later steps
    reuse the rows instead of computing them again. Nothing needs the shuffle files of
    the write afterwards, so Spark removes them at its end.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of its kind with underscores added that ``df`` has no column for."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


_kept: dict = {}


def kept(key, make: Callable):
    """What this worker keeps from task to task under ``key``, made when first asked for.

    A worker holds one such thing at a time: asking for another drops it, so the word
    tables of different operators never add up in memory.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]


class Slots(dict):
    """Numbers words in the order they first appear; ``fresh`` lists the new ones.

    A worker keeps per-word values in arrays indexed by slot, so a batch of words
    becomes one integer array and every repeated word costs a single lookup.
    """

    def __init__(self) -> None:
        self.fresh: list = []

    def __missing__(self, word) -> int:
        slot = self[word] = len(self)
        self.fresh.append(word)
        return slot

    def codes(self, words: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64)

    def restart(self) -> None:
        self.clear()
        self.fresh.clear()


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of the given lengths begins."""
    return np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64) if len(lengths) else np.zeros(0, np.int64)


def batches_of_texts(texts: pa.Array, limit: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    first = total = 0
    for row, size in enumerate(sizes):
        if row > first and total + size > limit:
            yield first, row
            first, total = row, 0
        total += int(size)
    if len(sizes) > first:
        yield first, len(sizes)


def key_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(key, rows) for each stretch of equal keys in a batch; a key may go on in the next batch."""
    for batch in batches:
        keys = np.asarray(batch[key])
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []
        for first, end in pairwise(cuts):
            yield int(keys[first]), batch.slice(first, end - first)


def summed_table(df: DataFrame, counts: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Add up one fixed-size table of counts over all partitions of ``df``.

    ``counts`` turns a partition into an integer array of ``size`` entries. Its
    non-zero slices are shuffled by position and added there, a batch at a time,
    so what reaches the driver is one table whose size does not depend on the data.
    """
    def partial(batches):
        table = np.asarray(counts(batches)).reshape(-1)
        for at in range(0, size, SLICE):
            part = table[at:at + SLICE]
            if part.any():
                yield pa.record_batch({"at": pa.array([at], pa.int64()), "counts": pa.array([part.astype("<i8").tobytes()])})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch["at"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                values = np.frombuffer(part, "<i8")
                sums[at] = sums[at] + values if at in sums else values
        for at, values in sums.items():
            yield pa.record_batch({"at": pa.array([at], pa.int64()), "counts": pa.array([values.tobytes()])})

    schema = "at long, counts binary"
    total = np.zeros(size, np.int64)
    slices = map_batches(df, partial, schema).repartition("at").mapInArrow(add, schema)
    for row in slices.toLocalIterator():
        values = np.frombuffer(row.counts, "<i8")
        total[row.at:row.at + len(values)] = values
    return total


def plain(pattern: str) -> re.Pattern:
    """A pattern in which only ASCII letters have two cases."""
    return re.compile(pattern, re.ASCII | re.IGNORECASE)
