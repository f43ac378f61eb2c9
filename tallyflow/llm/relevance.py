"""Scores documents by how much better a target model predicts them than a background model.

Both are word bigram models with the same vocabulary and smoothing, one counted on a
target corpus and one on all other documents. The score is the mean difference of
their losses per token: the lower it is, the more a document resembles the target.

The vocabulary holds every word, and every pair of words has a count of its own, so
what the models know grows with the corpus. The counts of frequent words, and of pairs
of the most frequent ones, are sent to all workers. All other tokens are dealt to
buckets, each with all occurrences of its pairs; there they are counted and scored at
once, and the losses are added up for each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import batches_of_texts, map_batches, materialize, starts_of, summed_table
from tallyflow.sources.tables import read_table

#: Words whose counts every worker holds.
FREQUENT = 50_000
#: Words whose pairs with each other are counted in a table that every worker holds.
HOT = 1024
#: Taken off each pair's count, so that a document's own rare pairs don't vouch for it.
DISCOUNT = 1.0
#: Weight of the single-word model where a pair's first word is rare.
BACK_OFF = 50.0
#: Tokens in a bucket, on average, and tokens that a task gathers before it deals them out.
BUCKET_TOKENS, CHUNK_TOKENS = 1 << 20, 1 << 21
#: Target ids up to this number are sent to all workers; with more, the texts are shuffled.
SENT_IDS = 2_000_000
#: Losses are added as whole multiples of 1 / UNIT, so that their order doesn't matter.
UNIT = 1 << 20
#: What stands before a text's first word, and marks a text's last word in a bucket.
START, LAST = 0, FREQUENT + 1

PACKED = "bucket long, chunk long, n long, data binary"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, background, target): counts over all texts, lower-cased and split at white space."""
    def count(batches):
        for batch in batches:
            target = np.asarray(batch["target"])
            for a, b in batches_of_texts(batch["text"], 1 << 25):
                met = (Counter(), Counter())
                for side, text in zip(target[a:b], batch["text"].slice(a, b - a).cast(pa.binary()).to_pylist(), strict=True):
                    met[side].update((text or b"").lower().split())
                for side in (0, 1):
                    n = pa.array(list(met[side].values()), pa.int64())
                    none = pa.array(np.zeros(len(n), np.int64))
                    yield pa.record_batch([pa.array(list(met[side]), pa.binary()), *((none, n) if side else (n, none))],
                                          ["word", "background", "target"])

    return map_batches(docs.select("text", "target"), count, "word binary, background long, target long").groupBy("word").agg(
        F.sum("background").alias("background"), F.sum("target").alias("target"))


class WordNumbers(dict):
    """Numbers frequent words from 1, by frequency; any other word has a negative 63-bit hash."""

    def __missing__(self, word: bytes) -> int:
        return -1 - (int.from_bytes(blake2b(word, digest_size=8).digest(), "little") >> 1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all tokens: word and word before; and the token count of each text."""
        codes = [np.fromiter(map(self.__getitem__, (text or b"").lower().split()), np.int64)
                 for text in texts.cast(pa.binary()).to_pylist()]
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        words = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        before = np.roll(words, 1)
        before[starts_of(lengths)[lengths > 0]] = START
        return words, before, lengths


class Models(NamedTuple):
    """Counts for background (row 0) and target (row 1), and the losses that follow from them."""

    numbers: WordNumbers
    #: Texts with words, then the frequent words by number.
    single: np.ndarray
    #: Pairs of the most frequent words, by (word before, word).
    hot: np.ndarray
    #: All tokens, plus half a token for each word of the vocabulary.
    total: np.ndarray

    def word_loss(self, side: int, n: np.ndarray) -> np.ndarray:
        """Of a word with count ``n`` after an unknown pair, without the share of the word before."""
        return -np.log(BACK_OFF * (n + 0.5) / self.total[side])

    def pair_gain(self, side: int, n: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """What the count of its pair takes off the loss of a word with count ``n``."""
        return np.log1p(np.maximum(pair - DISCOUNT, 0) * self.total[side] / (BACK_OFF * (n + 0.5)))


def before_loss(n: np.ndarray) -> np.ndarray:
    """The share of the word before in a token's loss."""
    return np.log(n + BACK_OFF)


def whole(losses: np.ndarray) -> np.ndarray:
    return np.rint(losses * UNIT).astype(np.int64)


def sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(size, np.int64)
    np.add.at(total, at, values)
    return total


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, compressed byte by byte."""
    table = np.ascontiguousarray(np.stack(columns).astype("<i8"))
    return pa.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    held = np.frombuffer(pa.decompress(data, 8 * width * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(held.reshape(8, -1).T).view("<i8").reshape(width, n)


def packed_batch(rows: Iterable[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.record_batch([*(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary())],
                           ["bucket", "chunk", "n", "data"])


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bytes]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def count_hot_pairs(docs: DataFrame, numbers: WordNumbers) -> np.ndarray:
    """For each side, texts with words at [START, START] and the pairs of hot words."""
    width = HOT + 1
    shared = docs.sparkSession.sparkContext.broadcast({word: i for word, i in numbers.items() if i <= HOT})

    def count(batches):
        hot, table = shared.value, np.zeros(2 * width * width, np.int64)
        for batch in batches:
            target = np.asarray(batch["target"], np.int64)
            for a, b in batches_of_texts(batch["text"]):
                codes = [np.fromiter((hot.get(word, -1) for word in (text or b"").lower().split()), np.int64)
                         for text in batch["text"].slice(a, b - a).cast(pa.binary()).to_pylist()]
                for side in (0, 1):
                    own = [x for code, t in zip(codes, target[a:b], strict=True) if t == side and len(code) for x in ([START], code)]
                    words = np.concatenate(own) if own else np.zeros(0, np.int64)
                    before, after = words[:-1], words[1:]
                    known = (before >= 0) & (after > START)
                    table[side * width * width:][:width * width] += np.bincount(
                        before[known] * width + after[known], minlength=width * width)
                    table[side * width * width] += len(own) // 2
        return table

    return summed_table(docs.select("text", "target"), count, 2 * width * width).reshape(2, width, width)


def deal_tokens(docs: DataFrame, model, buckets: int) -> DataFrame:
    """Score what the shared counts suffice for, and deal the other tokens to buckets.

    A chunk of documents gives one row for each bucket (word, word before, and twice the
    document's place in the chunk plus its side) and one with a negative bucket for the
    documents themselves (id, whether it is null, token count and both losses so far).
    """
    def deal(batches):
        models, part, chunks, held, tokens = model.value, TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for a, b in batches_of_texts(batch["text"]):
                rows = batch.slice(a, b - a)
                held.append((rows["doc_id"], np.asarray(rows["target"], np.int64), *models.numbers.read(rows["text"])))
                tokens += len(held[-1][2])
                if tokens >= CHUNK_TOKENS:
                    yield packed_batch(chunk_rows(models, held, part << 32 | chunks, buckets))
                    chunks, held, tokens = chunks + 1, [], 0
        if held:
            yield packed_batch(chunk_rows(models, held, part << 32 | chunks, buckets))

    return map_batches(docs.select("doc_id", "text", "target"), deal, PACKED)


def chunk_rows(models: Models, held: list[tuple], chunk: int, buckets: int) -> Iterator[tuple]:
    ids = pa.chunked_array([row[0] for row in held], pa.int64())
    target, word, before, lengths = (np.concatenate(x) for x in list(zip(*held, strict=True))[1:])
    text = np.repeat(np.arange(len(lengths)), lengths)
    last = (starts_of(lengths) + lengths - 1)[lengths > 0]
    frequent, hot = word > 0, (word > 0) & (word <= HOT) & (before >= 0) & (before <= HOT)
    inner = np.ones(len(word), bool)
    inner[last] = False

    losses = []
    for side in (0, 1):
        single = models.single[side]
        loss = whole(models.word_loss(side, single)) + whole(before_loss(single))
        total = sums(text[frequent], loss[word[frequent]], len(lengths))
        ends = frequent & ~inner
        total -= sums(text[ends], whole(before_loss(single))[word[ends]], len(lengths))
        total -= sums(text[hot], whole(models.pair_gain(side, single[word[hot]], models.hot[side][before[hot], word[hot]])), len(lengths))
        losses.append(total + np.where(lengths > 0, whole(before_loss(single[START])), 0))
    unknown = np.asarray(ids.is_null())
    yield -1 - chunk, chunk, len(lengths), pack(np.asarray(ids.fill_null(0)), unknown, lengths, *losses)

    rare_ends = last[word[last] < 0]
    word, before, text = (np.concatenate([x[~hot], y]) for x, y in (
        (word, word[rare_ends]), (before, np.full(len(rare_ends), LAST)), (text, text[rare_ends])))
    mixed = np.where(word < 0, word, word * 0x9E3779B97F4A7C1 ^ before * 0x2545F4914F6CDD1D).astype(np.uint64)
    bucket = ((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((text, bucket))
    word, before, place, bucket = word[order], before[order], (2 * text + target[text])[order], bucket[order]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(bucket[a]), chunk, int(b - a), pack(word[a:b], before[a:b], np.diff(place[a:b], prepend=0))


def score_bucket(models: Models, rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple]:
    """Count a bucket's words and pairs, and add up the losses of each document of each chunk."""
    parts = [unpack(data, 3, n) for _, _, n, data in rows]
    word, before = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    place = np.concatenate([np.cumsum(part[2]) for part in parts])
    order = np.lexsort((before, word))
    word_, before_ = word[order], before[order]
    new_word = np.diff(word_, prepend=word_[0]) != 0
    new_pair = new_word | (np.diff(before_, prepend=before_[0]) != 0)
    of_word, of_pair = np.empty(len(word), np.int64), np.empty(len(word), np.int64)
    of_word[order], of_pair[order] = np.cumsum(new_word), np.cumsum(new_pair)

    rare, end = word < 0, before == LAST
    losses = []
    for side in (0, 1):
        mine = (place % 2 == side) & ~end
        n = np.bincount(of_word[mine], minlength=of_word.max() + 1)[of_word]
        n[~rare] = models.single[side][word[~rare]]
        pair = np.bincount(of_pair[mine], minlength=of_pair.max() + 1)[of_pair]
        loss = np.where(rare, whole(models.word_loss(side, n)) + whole(before_loss(n)), 0) - whole(models.pair_gain(side, n, pair))
        losses.append(np.where(end, -whole(before_loss(n)), loss))

    at = 0
    for bucket, chunk, n, _ in rows:
        text = place[at:at + n] // 2
        first = np.flatnonzero(np.diff(text, prepend=-1))
        found = [np.add.reduceat(loss[at:at + n], first) for loss in losses]
        some = (found[0] != 0) | (found[1] != 0)
        if some.any():
            yield bucket, chunk, int(some.sum()), pack(np.diff(text[first][some], prepend=0), *(x[some] for x in found))
        at += n


def score_relevance(docs: DataFrame, target: DataFrame, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), scored against the documents in ``target`` (doc_id).

    n_tokens, target_loss and background_loss (mean nats per token) and score, their
    difference. Texts without words have 0 tokens and null losses. Repeated rows count
    each time; null ids are never in the target. If the target holds no document, or
    all, its model or the background's knows only the shared vocabulary.
    """
    spark = docs.sparkSession
    ids = target.select(F.col("doc_id").cast("long"), F.lit(1).alias("target")).distinct()
    if ids.limit(SENT_IDS + 1).count() <= SENT_IDS:
        ids = F.broadcast(ids)
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(0)).alias("target"))

    words = materialize(word_counts(marked), "words")
    size, *tokens = words.agg(F.count("word"), F.sum("background"), F.sum("target")).first()
    top = words.orderBy(F.desc(F.col("background") + F.col("target")), "word").limit(FREQUENT).collect()
    numbers = WordNumbers({bytes(row.word): i for i, row in enumerate(top, 1)})
    hot = count_hot_pairs(marked, numbers)
    single = np.array([[hot[side, START, START], *(row[1 + side] for row in top)] for side in (0, 1)], np.int64)
    total = np.array([(n or 0) + max(size, 1) / 2 for n in tokens])
    model = spark.sparkContext.broadcast(Models(numbers, single, hot, total))
    buckets = 1 + sum(n or 0 for n in tokens) // bucket_tokens

    def score(batches):
        for bucket, rows in groupby(packed_rows(batches), lambda row: row[0]):
            yield packed_batch(rows if bucket < 0 else score_bucket(model.value, list(rows)))

    def gather(batches):
        for _, rows in groupby(packed_rows(batches), lambda row: row[1]):
            _, _, n, data = next(rows)
            doc_id, unknown, lengths, *losses = unpack(data, 5, n)
            losses = np.array(losses)
            for _, _, n, data in rows:
                text, *found = unpack(data, 3, n)
                losses[:, np.cumsum(text)] += found
            background, own = losses / UNIT / np.maximum(lengths, 1)
            yield pa.record_batch(
                [pa.array(doc_id, mask=unknown.astype(bool)), pa.array(lengths),
                 *(pa.array(x, mask=lengths == 0) for x in (own, background, own - background))],
                ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    dealt = deal_tokens(marked, model, buckets).repartition("bucket").sortWithinPartitions("bucket")
    scored = map_batches(dealt, score, PACKED).repartition("chunk").sortWithinPartitions("chunk", "bucket")
    return map_batches(scored, gather, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its likeness to the documents labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return score_relevance(read_table(spark, data_dir, "documents"), good)
