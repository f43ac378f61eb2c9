"""Mines hard negatives: rows of another label that score close to an anchor's positives.

The vectors lie in R-trees packed by sort-tile-recursion. A node's minimum bounding box
gives an interval for each coordinate, and so an interval for the inner product with an
anchor. The search takes the box with the highest possible score first. It leaves out
boxes whose interval misses the wanted scores, or lies strictly below the kth score found.

A table is cut by label and first coordinate into parts of bounded size, each with a
tree of its own. Every anchor searches every part, and the best rows of all parts are
ranked together, so results are exact.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import key_runs, map_batches, materialize

#: Vectors that one tree holds.
PART_ROWS = 1 << 14
LEAF_ROWS = 64
#: Boxes that one box of the level above holds.
FANOUT = 16
#: Anchors whose boxes are rated together.
ANCHORS = 256
#: Scores that any row meets.
ANY_SCORE = [-(1 << 62), 1 << 62]


def tiles(values: np.ndarray, rows: np.ndarray, dims: np.ndarray, size: int) -> list[np.ndarray]:
    """Sort-tile-recursion: cut the rows into slabs along each of ``dims`` in turn, down to ``size`` rows."""
    count = -(-len(rows) // size)
    if count <= 1:
        return [rows]
    slabs = int(np.ceil(count ** (1 / len(dims)) - 1e-9))
    rows, slab = rows[np.argsort(values[rows, dims[0]], kind="stable")], size * -(-count // slabs)
    return [tile for at in range(0, len(rows), slab) for tile in tiles(values, rows[at:at + slab], dims[1:], size)]


class BoxTree:
    """Bounding boxes over the rows of one part; each leaf holds rows of one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        leaves = []
        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            used = max(1, min(values.shape[1], int(np.log2(len(rows) / LEAF_ROWS + 1))))
            leaves += tiles(values, rows, np.argsort(-values[rows].var(axis=0), kind="stable")[:used], LEAF_ROWS)
        order = np.concatenate(leaves)
        self.ids, self.values = ids[order], values[order]
        self.ends = np.concatenate([[0], np.cumsum([len(leaf) for leaf in leaves])])
        self.labels = labels[order[self.ends[:-1]]]
        self.low, self.high = (f.reduceat(self.values, self.ends[:-1], axis=0) for f in (np.minimum, np.maximum))
        self.groups = np.append(np.arange(0, len(leaves), FANOUT), len(leaves))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product of each anchor with each leaf's box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, anchor: np.ndarray, own: int, allowed: np.ndarray, least: np.ndarray, most: np.ndarray,
               wanted: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the first k (ids, scores) in it: highest score, then smallest id.

        ``least`` and ``most`` are the anchor's intervals with the leaves, ``wanted`` the
        windows' (lowest, highest) scores, ``own`` the anchor's id, which is no result.
        """
        floor, top = wanted[:, 0].copy(), wanted[:, 1]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.values.dtype)

        def open_(low, high):
            return ((low <= top) & (high >= floor)).any()

        queue = []
        for group, (a, b) in enumerate(pairwise(self.groups)):
            if allowed[a:b].any():
                queue.append((-most[a:b].max(), least[a:b].min(), -1, group))
        heapq.heapify(queue)
        step, found = 4, [slice(0, 0)] * len(wanted)
        while queue:
            taken = []
            while queue and len(taken) < step:
                high, low, leaf, group = heapq.heappop(queue)
                if not open_(low, -high):
                    continue
                if leaf >= 0:
                    taken.append(leaf)
                    continue
                for child in range(self.groups[group], self.groups[group + 1]):
                    if allowed[child] and open_(least[child], most[child]):
                        heapq.heappush(queue, (-most[child], least[child], child, group))
            if not taken:
                break
            step *= 2
            rows = np.concatenate([np.arange(self.ends[leaf], self.ends[leaf + 1]) for leaf in taken])
            new = self.values[rows] @ anchor
            kept = (new >= floor.min()) & (new <= top.max()) & (self.ids[rows] != own)
            ids, scores = np.concatenate([ids, self.ids[rows[kept]]]), np.concatenate([scores, new[kept]])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            held = np.zeros(len(ids), bool)
            for i, (low, high) in enumerate(wanted):
                first, end = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, "right")
                held[first:min(first + k, end)] = True
                if end - first >= k:
                    floor[i] = scores[first + k - 1]
            ids, scores = ids[held], scores[held]
        for i, (low, high) in enumerate(wanted):
            first = np.searchsorted(-scores, -high)
            found[i] = slice(first, min(first + k, np.searchsorted(-scores, -low, "right")))
        return [(ids[part], scores[part]) for part in found]


def scaled_vectors(table: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x), of rows that have all three.

    Left out are rows with a null or non-finite component, and vectors of another length
    than the commonest. Of rows that share an id, the one with the smallest label and
    vector stays.
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"))


def best_in_parts(parts: DataFrame, numbers: list[int], anchors: DataFrame, k: int, same_label: bool, exact: type) -> DataFrame:
    """(anchor_id, window, vec_id, score): each anchor's first k rows of each part, for each of its windows.

    ``anchors`` holds vec_id, label, vector and windows, an array of (lowest, highest) scores.
    """
    columns = ["part", "asks", "vec_id", "label", "vector", "windows"]
    none = F.lit(None).cast("array<array<long>>").alias("windows")
    asking = anchors.select(F.explode(F.lit(numbers)).alias("part"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "windows")
    rows = parts.select("part", F.lit(False).alias("asks"), "vec_id", "label", "vector", none).unionByName(asking.select(columns))
    rows = rows.repartition(2 * len(numbers), "part").sortWithinPartitions("part", "asks", "vec_id")

    def matrix(rows):
        return np.asarray(rows["vector"].flatten()).reshape(len(rows), -1).astype(exact)

    def answers(tree, asked):
        values, labels = matrix(asked), np.asarray(asked["label"])
        least, most = tree.intervals(values)
        for i, (own, windows) in enumerate(zip(asked["vec_id"].to_pylist(), asked["windows"].to_pylist(), strict=True)):
            allowed = (tree.labels == labels[i]) == same_label
            for window, (ids, scores) in enumerate(tree.search(values[i], own, allowed, least[i], most[i], np.array(windows), k)):
                yield np.full(len(ids), own), np.full(len(ids), window), ids, scores.astype(np.int64)

    def search(batches):
        current, held, tree = None, [], None
        for part, run in key_runs(batches, "part"):
            if part != current:
                current, held, tree = part, [], None
            asks = np.asarray(run["asks"].cast(pa.int8()), bool)
            if not asks.all():
                held.append(run.filter(pa.array(~asks)))
            asked = run.filter(pa.array(asks))
            if len(asked) and held:
                tree = BoxTree(*(np.concatenate([f(rows) for rows in held]) for f in (
                    lambda rows: np.asarray(rows["vec_id"]), lambda rows: np.asarray(rows["label"]), matrix)))
                held = []
            for at in range(0, len(asked) if tree else 0, ANCHORS):
                found = list(answers(tree, asked.slice(at, ANCHORS)))
                yield pa.record_batch([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found, strict=True)],
                                      ["anchor_id", "window", "vec_id", "score"])

    return map_batches(rows, search, "anchor_id long, window long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 10, shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rank negatives for each anchor and positive; both tables hold vec_id, label, vector (integers).

    Rows: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score. An
    anchor's positives are the ``positives`` other rows of its label with the highest inner
    product. Negatives have another label and a score between the two ``shares``, in percent,
    of the positive's. Higher scores come first, ties by smaller id. Anchors without positives
    or negatives, and empty tables, give no rows. Scores must stay below 2^53.
    """
    spark = vectors.sparkSession
    count, largest, dims = vectors.agg(F.count(F.lit(1)), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))), F.max(F.size("vector"))).first()
    # Whole numbers of this size stay exact in these types, so scores do.
    reach = (largest or 0) ** 2 * (dims or 0)
    exact = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
    dealt = vectors.withColumn("first", F.get("vector", F.lit(0))).repartitionByRange(-(-count // PART_ROWS) or 1, "label", "first", "vec_id")
    parts = materialize(dealt.select(F.spark_partition_id().alias("part"), "vec_id", "label", "vector"), "parts")
    numbers = sorted(row.part for row in parts.select("part").distinct().collect())
    if not numbers:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    def ranked(found, by, most):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    asked = anchors.withColumn("windows", F.lit([ANY_SCORE]))
    best = ranked(best_in_parts(parts, numbers, asked, positives, True, exact), ["anchor_id"], positives)
    near = materialize(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")), "positives")

    low, high = shares
    windows = F.transform("positives", lambda p: F.array(F.ceil(p.score * low / 100), F.floor(p.score * high / 100)))
    found = best_in_parts(parts, numbers, anchors.join(near, "vec_id").withColumn("windows", windows), k, False, exact)
    return ranked(found, ["anchor_id", "window"], k).join(near.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", F.expr("positives[window].id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.expr("positives[window].score").alias("positive_score"), F.col("score").alias("negative_score"))
