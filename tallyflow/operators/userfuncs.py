"""Runners for user-written Python functions: row mappers, partition mappers, reducers, combiners.

They cover what a map-and-reduce program expresses, on Spark's own partitioning and
shuffles. Rows cross into Python as Arrow record batches through ``mapInArrow``;
user functions see plain Python tuples with exact values (ints stay ints, decimals
stay decimals, nulls are None).

* ``flat_map``       - a function from one row to zero or more rows.
* ``register_table_function`` - the same for SQL: a query calls the function by name.
* ``partition_map``  - a function from (partition index, iterator of rows) to rows.
* ``reduce_groups``  - a reducer over each key's values, sorted, fed as an iterator.
  Rows are hash-partitioned by key and sorted within partitions, and the reducer
  streams through its key's run, so a group never has to fit in memory. With a
  ``merge`` function the rows are range-partitioned on (key, sort columns) instead:
  a hot key is then split over several tasks, each reducing its part, and the
  partial rows of a key (at most one per task) are merged in order.
* ``combine_reduce`` - an associative, commutative fold of each key's values. Each
  partition folds its own rows first (the map-side combine), so only one partial
  per key and partition is shuffled.

Chaining steps needs no runner: ``df.transform(step1).transform(step2)``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType

import tallyflow

# User functions and the runners' closures often live in this package. Pickling the
# package by value lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(tallyflow)

OUT_BATCH_ROWS = 8192


def _rows(batches: Iterable[pa.RecordBatch], cols: Sequence[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in cols])


def _batched(records: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    width = len(arrow)

    def make(buf):
        cols = list(zip(*buf)) if buf else [[] for _ in range(width)]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, arrow)], schema=arrow)

    buf = []
    for rec in records:
        buf.append(tuple(rec))
        if len(buf) >= OUT_BATCH_ROWS:
            yield make(buf)
            buf = []
    if buf:
        yield make(buf)


def _schema(schema: StructType | str, df: DataFrame) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def flat_map(df: DataFrame, fn: Callable[[tuple], Iterable[tuple]], schema: StructType | str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """``fn(row)`` yields zero or more output tuples per input row (of ``columns``)."""
    cols = list(columns or df.columns)
    out = _schema(schema, df)

    def run(batches):
        return _batched((rec for row in _rows(batches, cols) for rec in fn(row)), out)

    return df.select(*cols).mapInArrow(run, out)


def register_table_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: StructType | str) -> None:
    """Make ``fn`` callable by name in SQL; it yields zero or more tuples of ``schema`` per call.

    ``FROM t, LATERAL name(t.column)`` keeps the other columns of ``t`` beside what the
    function returns. The name stays registered for the session.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, udtf(Rows, returnType=schema))


def partition_map(df: DataFrame, fn: Callable[[int, Iterator[tuple]], Iterable[tuple]],
                  schema: StructType | str, columns: Sequence[str] | None = None) -> DataFrame:
    """``fn(partition_index, rows)`` consumes its partition's rows as an iterator."""
    cols = list(columns or df.columns)
    out = _schema(schema, df)

    def run(batches):
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        return _batched(fn(index, _rows(batches, cols)), out)

    return df.select(*cols).mapInArrow(run, out)


def _reduce_sorted(rows: Iterator[tuple], nkeys: int, reducer: Callable, single_key: bool,
                   single_value: bool) -> Iterator[tuple]:
    for key, run in itertools.groupby(rows, key=lambda t: t[:nkeys]):
        values = (t[nkeys] if single_value else t[nkeys:] for t in run)
        for rec in reducer(key[0] if single_key else key, values):
            yield (*key, *rec)


def reduce_groups(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  reducer: Callable[[object, Iterator], Iterable[tuple]], schema: StructType | str,
                  merge: Callable[[object, Iterator[tuple]], Iterable[tuple]] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """``reducer(key, values)`` sees each key's values sorted ascending (nulls first).

    ``values`` are the value columns, which also give the sort order; the reducer
    gets single values when there is one column, tuples otherwise, and a single key
    value when there is one key column. It yields output tuples that follow the keys
    in ``schema`` (the key columns come first in the output).

    Without ``merge`` each key is reduced in one task. With ``merge``, a key's sorted
    values may be cut into consecutive parts, each reduced separately; ``merge(key,
    partials)`` then receives the reducer's outputs for those parts in value order
    (as tuples without the key) and yields the final tuples.
    """
    keys, values = list(keys), list(values)
    out = _schema(schema, df)
    names = out.fieldNames()
    nkeys = len(keys)
    single_key, single_value = nkeys == 1, len(values) == 1
    data = df.select(*keys, *values)

    if merge is None:
        spread = data.repartition(partitions, *keys) if partitions else data.repartition(*keys)
        arranged = spread.sortWithinPartitions(*keys, *values)

        def run(batches):
            return _batched(_reduce_sorted(_rows(batches, keys + values), nkeys, reducer,
                                           single_key, single_value), out)

        return arranged.mapInArrow(run, out)

    part_schema = StructType([*out.fields]).add("_part", IntegerType()).add("_row", LongType())
    arranged = (data.repartitionByRange(*([partitions] if partitions else []), *keys, *values)
                .sortWithinPartitions(*keys, *values))

    def run_parts(batches):
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        reduced = _reduce_sorted(_rows(batches, keys + values), nkeys, reducer, single_key, single_value)
        return _batched(((*rec, index, row) for row, rec in enumerate(reduced)), part_schema)

    partials = arranged.mapInArrow(run_parts, part_schema)
    body = [c for c in names if c not in keys]
    # Sorted by task and row, partials follow value order and the order they were yielded in.
    return reduce_groups(partials, keys, ["_part", "_row", *body],
                         lambda key, parts: merge(key, (p[2:] for p in parts)),
                         out, partitions=partitions)


#: Keys that a partition folds at once.
KEYS_HELD = 200_000


def combine_reduce(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[object, object], object],
                   schema: StructType | str) -> DataFrame:
    """Fold each key's non-null values with ``fn`` (associative and commutative).

    Output: the key columns and the folded value, typed by ``schema``. Each
    partition folds its rows before the shuffle and passes its partial results on
    whenever it holds ``KEYS_HELD`` keys, so its memory is bounded.
    """
    keys = list(keys)
    out = _schema(schema, df)
    names = out.fieldNames()
    nkeys = len(keys)

    def partial_folds(batches):
        acc: dict = {}
        for row in _rows(batches, [*keys, value]):
            v = row[nkeys]
            if v is None:
                continue
            k = row[:nkeys]
            acc[k] = fn(acc[k], v) if k in acc else v
            if len(acc) >= KEYS_HELD:
                yield from ((*key, total) for key, total in acc.items())
                acc.clear()
        yield from ((*key, total) for key, total in acc.items())

    partials = df.select(*keys, value).mapInArrow(lambda batches: _batched(partial_folds(batches), out), out)

    def fold(key, vals):
        it = iter(vals)
        total = next(it)
        for v in it:
            total = fn(total, v)
        yield (total,)

    return reduce_groups(partials, keys, [names[-1]], fold, out)
