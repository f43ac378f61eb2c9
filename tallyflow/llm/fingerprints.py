"""Groups documents whose SimHash fingerprints differ in a few bits, exactly.

The words of a covering code serve as anchors: every fingerprint lies within the
code's covering radius of one anchor, its home. Another fingerprint that differs from
it in at most ``distance`` bits lies within that radius plus ``distance`` of the same
anchor. So each fingerprint visits all anchors in that reach, and is compared there
with the fingerprints at home.

The code is made of two binary Golay codes of 23 bits, each with covering radius 3,
side by side: 2^24 anchors over 46 of the 64 bits. All 64 bits count in the comparison.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import batches_of_texts, map_batches, materialize
from tallyflow.llm.components import connected_components
from tallyflow.sources.tables import read_table

SEED = 42
#: Hashes whose bits are added up at once.
HASHES = 1 << 16
#: Bits, covering radius and generator polynomial of the binary Golay code.
BITS, RADIUS, GENERATOR = 23, 3, 0b101011100011


def fingerprint(text: bytes | None, n: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over its word n-grams, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    than n words has its whole sequence as one n-gram; one without words has 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, n = b" ".join(words), min(n, len(words))
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    total, count = np.zeros(64, np.int64), len(words) - n + 1
    for at in range(0, count, HASHES):
        spans = zip(starts[at:min(at + HASHES, count)], starts[at + n:], strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans), "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs`` (doc_id, text)."""
    def describe(batches):
        for batch in batches:
            for a, b in batches_of_texts(batch["text"]):
                texts = batch["text"].slice(a, b - a).cast(pa.binary()).to_pylist()
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array([fingerprint(text, n) for text in texts], pa.int64())],
                                      ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), describe, "doc_id long, fingerprint long")


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator; two words with the same one differ by a code word."""
    rest = words.copy()
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - 11, 0)
    return rest


class Anchors:
    """Finds the anchors that a fingerprint visits for a given distance."""

    def __init__(self, distance: int) -> None:
        self.distance = distance
        errors = np.arange(1 << BITS)
        errors = errors[np.bitwise_count(errors) <= RADIUS + distance]
        rest, beyond = remainders(errors), np.maximum(np.bitwise_count(errors).astype(np.int64) - RADIUS, 0)
        order = np.lexsort((beyond, rest))
        held = np.bincount(rest)
        place = np.arange(len(order)) - np.repeat(np.cumsum(held) - held, held)
        #: For each remainder, what leads to its anchors, and how far these lie beyond the radius.
        self.errors = np.zeros((len(held), held.max()), np.int64)
        self.beyond = np.full(self.errors.shape, distance + 1)
        self.errors[rest[order], place], self.beyond[rest[order], place] = errors[order], beyond[order]

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each fingerprint's home, and (row, anchor) for the anchors it visits.

        Of two fingerprints with different homes, each would visit the other's. One visit is
        enough, so anchors numbered above the own home are left out.
        """
        halves = [prints >> shift & (1 << BITS) - 1 for shift in (0, BITS)]
        (low, far), (high, away) = ((half[:, None] ^ self.errors[rest], self.beyond[rest])
                                    for half in halves for rest in [remainders(half)])
        row, i, j = np.nonzero(far[:, :, None] + away[:, None, :] <= self.distance)
        home, anchor = low[:, 0] | high[:, 0] << BITS, low[row, i] | high[row, j] << BITS
        kept = anchor <= home[row]
        return home, row[kept], anchor[kept]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) for different fingerprints of ``prints`` (fingerprint, distinct) that differ in at most ``distance`` bits."""
    def place(batches):
        anchors = Anchors(distance)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch["fingerprint"].slice(at, 1024)
                home, row, anchor = anchors.visits(np.asarray(part))
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))]).astype(np.int32)
                yield pa.record_batch([part, pa.array(home), pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor))],
                                      ["fingerprint", "home", "visited"])

    placed = materialize(prints.select("fingerprint").mapInArrow(place, "fingerprint long, home long, visited array<long>"), "anchors")
    at_home = placed.select(F.col("home").alias("anchor"), F.col("fingerprint").alias("a"))
    visitors = placed.select(F.explode("visited").alias("anchor"), F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return at_home.join(visitors, "anchor").where((F.col("a") != F.col("b")) & near).select("a", "b")


def fingerprint_groups(docs: DataFrame, n: int = 3, distance: int = 2) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by their fingerprints.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id that links reach. Rows link when their fingerprints differ in at most
    ``distance`` bits. Texts that are null or without words have fingerprint zero and link
    like any other. Rows without a doc_id take part; a component in which no row has one
    has a null component_id. Other columns are not read.
    """
    prints = materialize(fingerprints(docs, n), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    linked = connected_components(linked_fingerprints(classes, distance)).toDF("fingerprint", "group")
    placed = classes.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    named = placed.join(placed.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by fingerprints of their three-word shingles, two bits apart at most."""
    return fingerprint_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
