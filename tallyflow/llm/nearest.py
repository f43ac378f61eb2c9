"""Approximate nearest neighbours by largest inner product.

Vectors are grouped into lists around centroids. A query scans the lists nearest to
it. Within a list, rotated vectors are read in blocks of columns: after each block a
test compares the distance so far with the query's worst neighbour, and candidates
that are very unlikely to beat it are abandoned. Survivors are scored exactly.

Inner products become distances by one more dimension: a vector x of norm at most m
turns into (x, sqrt(m^2 - |x|^2)) / m, a point on the unit sphere, and a query into
(q, 0) / |q|. The nearest point then has the largest inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import materialize
from tallyflow.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors that fit the centroids; the index itself holds every vector.
TRAINING_VECTORS = 20_000
#: Vectors that every query is compared with first, to know what a neighbour must beat.
SEED_VECTORS = 2_048
#: Share of all vectors in the lists that a query scans.
PROBED_SHARE = 0.7
#: Standard errors by which a partial distance must exceed the limit to be abandoned.
TEST_WIDTH = 1.6
COLUMNS = 16
#: Queries that one pass over the index answers.
QUERY_BLOCK = 50_000


class ListIndex(NamedTuple):
    """Centroids in rotated space, the rotation, the largest norm, list sizes and seed vectors."""

    centroids: np.ndarray
    rotation: np.ndarray
    norm: float
    sizes: np.ndarray
    seed_ids: np.ndarray
    seeds: np.ndarray

    def points(self, vectors: np.ndarray) -> np.ndarray:
        inside = np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0)
        return (np.column_stack([vectors, np.sqrt(inside)]) / self.norm @ self.rotation).astype(np.float32)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        units = vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        return (np.column_stack([units, np.zeros(len(units))]) @ self.rotation).astype(np.float32)

    def lists(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.centroids.T - (self.centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of rows with an id and a finite, non-zero vector of the commonest length."""
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit_lists(vectors: DataFrame, seed: int = 7) -> ListIndex:
    """Fit about sqrt(n) centroids on a bounded sample, chosen by a hash of the ids."""
    n, norm2 = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toArrow()
    values, random = matrix(sample["vector"].combine_chunks()), np.random.default_rng(seed)
    ids, firsts = np.unique(np.asarray(sample["vec_id"]), return_index=True)
    rotation = np.linalg.qr(random.normal(size=(values.shape[1] + 1,) * 2))[0]
    few = min(SEED_VECTORS, max(2 * NEIGHBOURS + 24, n // 16))
    seeds = np.argsort(firsts)[:few]
    index = ListIndex(np.zeros((1, len(rotation)), np.float32), rotation, float(np.sqrt(norm2)), np.zeros(1),
                      ids[seeds], values[firsts[seeds]])
    points = index.points(values)
    count = max(1, min(int(np.sqrt(n)), len(points) // 8))
    centroids = points[random.permutation(len(points))[:count]]
    for _ in range(8):
        near = index._replace(centroids=centroids).lists(points)
        held = np.bincount(near, minlength=count)
        sums = np.stack([np.bincount(near, column, count) for column in points.T], axis=1)
        centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids).astype(np.float32)
    return index._replace(centroids=centroids)


def scan_list(points: np.ndarray, queries: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) pairs that no test abandons; ``limits`` are squared distances to beat."""
    width = points.shape[1]
    partial = np.zeros((len(queries), len(points)), np.float32)
    alive = None
    for first in range(0, width, COLUMNS):
        x, q = points[:, first:first + COLUMNS], queries[:, first:first + COLUMNS]
        read = min(first + COLUMNS, width)
        slack = 1.0 if read == width else (1 + TEST_WIDTH / np.sqrt(read)) ** 2 * read / width
        if alive is None:
            partial += (x ** 2).sum(axis=1) + (q ** 2).sum(axis=1)[:, None] - 2 * (q @ x.T)
            kept = partial <= limits[:, None] * slack + 1e-5
            if read == width or np.count_nonzero(kept) < 0.1 * kept.size:
                alive = np.nonzero(kept)
                partial = partial[alive]
        else:
            near, at = alive
            partial = partial + ((x[at] - q[near]) ** 2).sum(axis=1)
            kept = partial <= limits[near] * slack + 1e-5
            alive, partial = (near[kept], at[kept]), partial[kept]
    return alive


def best_rows(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best ids: largest score, then smallest id. An id counts once."""
    order = np.lexsort((-score, vec, query))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(query[order]) != 0) | (np.diff(vec[order]) != 0)
    order = order[new]
    order = order[np.lexsort((vec[order], -score[order], query[order]))]
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest of ``vectors`` for each row of ``queries`` (both vec_id, vector).

    Rows: query_id, rank from 1, vec_id, score (the inner product in double
    precision). Ties go to the smaller id. A vector is no neighbour of its own id.
    With k or fewer other vectors, all are returned; an empty table gives no rows.
    An id that occurs more than once takes one place, with the best score of its vectors.
    Queries are answered in blocks of bounded size, each by one pass over the index.
    """
    spark, none = vectors.sparkSession, "query_id long, vec_id long, score double"
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_lists(vectors)
    shared = spark.sparkContext.broadcast(index)

    def assign(batches):
        for batch in batches:
            lists = shared.value.lists(shared.value.points(matrix(batch["vector"]))) if len(batch) else []
            yield pa.record_batch([pa.array(lists, pa.int64()), *batch.columns], ["list", *batch.schema.names])

    listed = vectors.mapInArrow(assign, "list long, vec_id long, vector array<double>")
    stored = materialize(listed.repartitionByRange("list", "vec_id").sortWithinPartitions("list", "vec_id"), "vectors")
    sizes = np.zeros(len(index.centroids))
    for row in stored.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    blocks = 1 + queries.count() // QUERY_BLOCK
    found = spark.createDataFrame([], none)
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        if len(part):
            asked = spark.sparkContext.broadcast((np.asarray(part["vec_id"]), matrix(part["vector"].combine_chunks())))
            answers = stored.mapInArrow(_answer(shared, asked, sizes, k), none)
            answers = answers.union(spark.range(0, len(part), 512).mapInArrow(_seed_answers(shared, asked, k), none))
            found = found.union(materialize(answers, "answers"))
            asked.destroy()

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _against_seeds(index: ListIndex, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by inner product, best first, and the products; a query's own vector comes last."""
    products = vectors @ index.seeds.T
    products[ids[:, None] == index.seed_ids] = -np.inf
    best = np.argsort(-products, axis=1, kind="stable")[:, :k]
    return best, np.take_along_axis(products, best, axis=1)


def _seed_answers(shared, asked, k: int):
    def answer(batches):
        index, (ids, vectors) = shared.value, asked.value
        for batch in batches:
            for first in batch["id"].to_pylist():
                own, q = ids[first:first + 512], vectors[first:first + 512]
                best, products = _against_seeds(index, own, q, k)
                near, at = np.nonzero(products > -np.inf)
                seed = best[near, at]
                yield pa.record_batch([pa.array(own[near]), pa.array(index.seed_ids[seed]),
                                       pa.array((q[near] * index.seeds[seed]).sum(axis=1))], ["query_id", "vec_id", "score"])
    return answer


def _answer(shared, asked, sizes: np.ndarray, k: int):
    def answer(batches):
        index, (ids, vectors) = shared.value, asked.value
        queries = index.queries(vectors)
        norms = np.sqrt((vectors ** 2).sum(axis=1)) * index.norm
        limits, probes = np.full(len(ids), 4.0), np.zeros((len(ids), len(sizes)), bool)
        for at in range(0, len(ids), 512):
            rows = slice(at, at + 512)
            best = _against_seeds(index, ids[rows], vectors[rows], k)[1]
            if best.shape[1] == k:
                limits[rows] = np.minimum(4, 2 - 2 * best[:, -1] / norms[rows])
            near = ((index.centroids ** 2).sum(axis=1) - 2 * queries[rows] @ index.centroids.T).argsort(axis=1)
            before = np.cumsum(sizes[near], axis=1) - sizes[near]
            np.put_along_axis(probes[rows], near, before < max(PROBED_SHARE * sizes.sum(), k + 1), axis=1)

        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            own, lists, values = np.asarray(batch["vec_id"]), np.asarray(batch["list"]), matrix(batch["vector"])
            points = index.points(values) if len(batch) else values
            bounds = np.flatnonzero(np.diff(lists, prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                for c in range(a, b, 4096):
                    asking = np.flatnonzero(probes[:, lists[a]])
                    rows = slice(c, min(c + 4096, b))
                    for d in range(0, len(asking), 4096):
                        some = asking[d:d + 4096]
                        near, at = scan_list(points[rows], queries[some], limits[some])
                        near, at = some[near], at + c
                        other = ids[near] != own[at]
                        near, at = near[other], at[other]
                        held = [np.concatenate(x) for x in zip(
                            held, (near, own[at], (vectors[near] * values[at]).sum(axis=1)), strict=True)]
                        if len(held[0]) > 2_000_000:
                            kept = best_rows(*held, k)
                            held = [column[kept] for column in held]
        kept = best_rows(*held, k)
        near, vec, score = (column[kept] for column in held)
        yield pa.record_batch([pa.array(ids[near]), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])
    return answer


def nearest_vectors_job(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
