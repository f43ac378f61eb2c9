"""Links documents that share most of their word n-grams, exactly.

Documents are rows and n-grams columns of a sparse incidence matrix, and overlaps are its
product with itself. Documents with equal sets are one row. Two sets as similar as asked
share one of each other's rarest n-grams, so only these columns are multiplied: each column
is a block whose rows meet in a join, and what they share is added up per pair. A pair
goes as soon as its sizes and the overlap so far leave no room for enough in the other
columns. The few pairs left are counted on whole sets.

A column that thousands of near copies share would give millions of pairs. So each row is
first multiplied with one hub, a row whose columns are the most widely shared. That joins
large groups with one pair per copy. Later only rows that are not yet connected are paired,
where a shared column comes early enough in both, and each such pair is multiplied once.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import Slots, batches_of_texts, kept, map_batches, materialize, starts_of, summed_table
from tallyflow.llm.components import connected_components
from tallyflow.sources.tables import read_table

WORDS_KEPT = 300_000
#: Buckets that estimate how common an n-gram is. They set the order of columns, not the result.
FREQUENCIES = 1 << 20

_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class ShingleSets:
    """Hashed sets of word n-grams; keeps the hashes of the words it has met."""

    def __init__(self, n: int) -> None:
        self.n, self.slots = n, Slots()
        self.hashes = np.zeros(0, np.uint64)
        self.factors = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(n)]

    def sets(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The sorted distinct n-grams of each UTF-8 text.

        ASCII letters are lower-cased and words end at ASCII white space. A text with
        fewer than n words has its whole sequence as one n-gram; without words, none.
        """
        if len(self.slots) > WORDS_KEPT:
            self.slots.restart()
        codes = [self.slots.codes(text.lower().split()) if text else np.zeros(0, np.int64) for text in texts]
        fresh = b"".join(hashlib.blake2b(word, digest_size=8).digest() for word in self.slots.fresh)
        known = len(self.slots) - len(self.slots.fresh)
        self.hashes = np.concatenate([self.hashes[:known], np.frombuffer(fresh, "<u8")])
        self.slots.fresh.clear()

        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        words = self.hashes[np.concatenate(codes)] if codes else self.hashes[:0]
        padded = np.concatenate([words, np.zeros(self.n, np.uint64)])
        grams = sum(padded[i:i + len(words)] * factor for i, factor in enumerate(self.factors))
        starts = starts_of(lengths)
        for i in np.flatnonzero((lengths > 0) & (lengths < self.n)):
            own = words[starts[i]:starts[i] + lengths[i]]
            grams[starts[i]] = np.append(own * np.array(self.factors[:len(own)]), np.uint64(len(own))).sum()
        for factor in _MIX:
            grams = (grams ^ grams >> np.uint64(31)) * np.uint64(factor)
        grams ^= grams >> np.uint64(32)
        counts = np.where(lengths > 0, np.maximum(lengths - self.n + 1, 1), 0)
        return [np.unique(grams[a:a + count]) for a, count in zip(starts, counts, strict=True)]


def _each_set(batches, n: int):
    """(batch rows, their sets) for parts of bounded size."""
    shingles = kept(("shingles", n), lambda: ShingleSets(n))
    for batch in batches:
        texts = batch["text"]
        for a, b in batches_of_texts(texts):
            yield batch.slice(a, b - a), shingles.sets(texts.slice(a, b - a).cast(pa.binary()).to_pylist())


def shingle_table(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id, and the rarest n-grams that a similar set must share.

    ``text_key`` is a hash of the text, ``set_id`` one of the set, null for texts without words.
    """
    def count(batches):
        table = np.zeros(FREQUENCIES, np.int64)
        for _, sets in _each_set(batches, n):
            table += np.bincount((np.concatenate(sets) & np.uint64(FREQUENCIES - 1)).astype(np.int64), minlength=FREQUENCIES)
        return table

    common = summed_table(docs.select("text"), count, FREQUENCIES).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches):
        for rows, sets in _each_set(batches, n):
            keys, rarest = [], []
            for grams in sets:
                keys.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if len(grams) else None)
                order = np.lexsort((grams, shared.value[(grams & np.uint64(FREQUENCIES - 1)).astype(np.int64)]))
                needed = -(-threshold.numerator * len(grams) // threshold.denominator)
                rarest.append(grams[order[:len(grams) - needed + 1 if len(grams) else 0]].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in rarest])]).astype(np.int32)
            yield pa.record_batch([
                rows["doc_id"], rows["text_key"], pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rarest)))],
                ["doc_id", "text_key", "n_shingles", "set_id", "rarest"])

    return materialize(map_batches(docs.withColumn("text_key", F.xxhash64("text")), describe,
                                   "doc_id long, text_key long, n_shingles long, set_id long, rarest array<long>"), "shingles")


def whole_sets(texts: DataFrame, n: int) -> DataFrame:
    """(set_id, grams) for the rows of ``texts`` (set_id, text)."""
    def encode(batches):
        for rows, sets in _each_set(batches, n):
            yield pa.record_batch([rows["set_id"], pa.array([grams.tobytes() for grams in sets], pa.binary())], ["set_id", "grams"])

    return materialize(map_batches(texts, encode, "set_id long, grams binary"), "sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets reach the threshold.

    ``firsts`` (set_id, doc_id, text_key) names a document for each set. Only the texts of
    documents in ``pairs`` are read again.
    """
    pairs = materialize(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(firsts, "set_id")
    texts = docs.join(wanted.toDF("set_id", "id", "key"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key")))
    sets = whole_sets(texts.select("set_id", "text"), n).dropDuplicates(["set_id"])
    both = (pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a"))

    def compare(batches):
        for batch in batches:
            kept = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(common * threshold.denominator >= threshold.numerator * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return materialize(map_batches(both.select("a", "b", "left", "right"), compare, "a long, b long"), "links")


def sizes_fit(a: str, b: str, t: Fraction) -> Column:
    """Whether two sets of these sizes can be similar at all."""
    return F.least(a, b) * t.denominator >= F.greatest(a, b) * t.numerator


def enough(common: Column, sizes: Column, t: Fraction) -> Column:
    """Whether two sets that add up to ``sizes`` are similar with so many common n-grams."""
    return common * (t.numerator + t.denominator) >= sizes * t.numerator


def beyond(m: str, n: str, t: Fraction) -> Column:
    """How much two sets can share at most outside their rarest columns: what the larger one has there."""
    return F.ceil(F.greatest(m, n) * t.numerator / t.denominator) - 1


def overlaps(met: DataFrame, t: Fraction) -> DataFrame:
    """Add up the product of two rows over their shared columns; (a, b, common) where enough can follow.

    ``met`` holds one row per pair and shared column: x and y, structs of row, n (set size)
    and at (place of the column among the row's own, rarest first).
    """
    added = met.groupBy(F.col("x.row").alias("a"), F.col("y.row").alias("b"), F.col("x.n").alias("m"), F.col("y.n").alias("n")).agg(
        F.count(F.lit(1)).alias("common"), F.min("x.at").alias("before_a"), F.min("y.at").alias("before_b"))
    # Nothing is shared before the first common column.
    most = F.least(F.col("common") + beyond("m", "n", t), F.col("m") - F.col("before_a"), F.col("n") - F.col("before_b"))
    return added.where(enough(most, F.col("m") + F.col("n"), t)).select("a", "b", "common")


def multiplied(pairs: DataFrame, rows: DataFrame, t: Fraction) -> DataFrame:
    """The (a, b) of ``pairs`` whose products over their rarest columns leave room for enough overlap."""
    sides = [rows.select(F.col("set_id").alias(row), F.col("n_shingles").alias(size), F.col("rarest").alias(f"{row}_columns"))
             for row, size in (("a", "m"), ("b", "n"))]
    common = F.size(F.array_intersect("a_columns", "b_columns"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(enough(common + beyond("m", "n", t), F.col("m") + F.col("n"), t)).select("a", "b")


def similar_sets(docs: DataFrame, table: DataFrame, n: int, t: Fraction) -> DataFrame:
    """(member, component) for the sets of ``table`` that links connect with another one."""
    rows = table.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "rarest")).alias("first"))
    rows = materialize(rows.select("set_id", "first.*"), "rows")
    firsts = rows.select("set_id", "doc_id", "text_key")
    entries = rows.select(F.col("set_id").alias("row"), F.col("n_shingles").alias("n"), F.posexplode("rarest").alias("at", "gram"))
    entries = entries.select("gram", F.struct("row", "n", "at").alias("x"))
    shared = materialize(entries.withColumn("held", F.expr("count(*) over (partition by gram)")).where("held > 1"), "columns")

    central = shared.groupBy("x.row").agg(F.sum("held").alias("weight"))
    around = shared.join(central, shared["x.row"] == central["row"]).select("x", F.expr("max(struct(weight, x)) over (partition by gram).x").alias("y"))
    hubs = overlaps(around.where("x.row != y.row").where(sizes_fit("x.n", "y.n", t)), t)
    links = similar_pairs(hubs.groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b")), docs, firsts, n, t)

    known = connected_components(links)
    placed = shared.join(known, shared["x.row"] == known["member"], "left").select("gram", "x", F.coalesce("component", "x.row").alias("component"))
    open_ = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = placed.join(open_.select("gram"), "gram")
    # A row shares none of its rarest columns but the open ones with rows of other components.
    closed = F.col("n") - F.ceil(F.col("n") * t.numerator / t.denominator) + 1 - F.col("open")
    room = placed.groupBy("x.row", "x.n").agg(F.count(F.lit(1)).alias("open")).select(F.col("row").alias("of"), (F.col("n") - closed).alias("room"))
    placed = materialize(placed.join(room, F.col("x.row") == F.col("of")).select("gram", "x", "component", "room"), "open-columns")
    met = (placed.toDF("gram", "x", "cx", "rx").join(placed.toDF("gram", "y", "cy", "ry"), "gram").where("x.row < y.row and cx != cy")
           .where(enough(F.least("rx", "ry", F.expr("x.n - x.at"), F.expr("y.n - y.at")), F.col("x.n") + F.col("y.n"), t)))
    pairs = met.where(sizes_fit("x.n", "y.n", t)).select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    more = similar_pairs(multiplied(pairs, rows, t), docs, firsts, n, t)
    return connected_components(links.union(more))


def grouped_rows(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """doc_id, text_key, n_shingles and group of each row; the group is null for texts without words."""
    table = shingle_table(docs, n, threshold)
    linked = similar_sets(docs, table, n, threshold).toDF("set_id", "component")
    return table.select("doc_id", "text_key", "n_shingles", "set_id").join(linked, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("group"))


def near_copies(docs: DataFrame, n: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by shared word n-grams.

    One row per row of ``docs``: doc_id, n_shingles (distinct n-grams) and component_id,
    the smallest doc_id that links reach. Two texts link when their Jaccard similarity is
    at least ``threshold``. Texts without words link with nothing and are their own
    component. Rows without a doc_id take part; a component in which no row has one has a
    null component_id. Other columns are not read.
    """
    rows = materialize(grouped_rows(docs.select(F.col("doc_id").cast("long"), "text"), n, threshold), "groups")
    names = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, n: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest doc_id, null ids last.

    Rows are told apart by id and text, so a text stays if only another one under its id is
    a copy. Of rows that repeat both, one stays. Texts without words all stay.
    """
    key = ["doc_id", "text_key"]
    rows = materialize(grouped_rows(docs.select(F.col("doc_id").cast("long"), "text"), n, threshold).where("group is not null"), "groups")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *key)).alias("first"))
    held = rows.groupBy("group", *key).agg(F.count(F.lit(1)).alias("copies")).join(first, "group")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    marked = materialize(held.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), kept.alias("kept"), "copies").where("not kept or copies > 1"), "copies")

    keyed = docs.withColumn("_key", F.xxhash64("text"))
    same = keyed["doc_id"].cast("long").eqNullSafe(marked["id"]) & (keyed["_key"] == marked["key"])
    repeated = keyed.join(marked.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "_key"])
    return keyed.join(marked, same, "left_anti").unionByName(repeated).select(*docs.columns)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return near_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 4, Fraction(85, 100))
