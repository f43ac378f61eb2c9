"""Finds benchmark passages in documents with suffix arrays.

Each batch of documents is a shard with a suffix array of its own over word numbers.
Only suffixes that open with enough consecutive benchmark words can match, so only
those are sorted. Every suffix of the benchmark is then looked up by binary search,
which gives all places that share its first words; matches in a row join to the
longest verbatim passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import batches_of_texts, free_name, map_batches, starts_of
from tallyflow.sources.tables import read_table

WINDOW = 10
#: Benchmark text that is sent to the workers at once; a larger benchmark takes several passes.
BLOCK_BYTES = 64 << 20

#: Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def pack_words(words: np.ndarray, at: np.ndarray, width: int, bits: int) -> list[np.ndarray]:
    """The ``width`` word numbers from each place on, packed into as few integers as hold them."""
    each = 63 // bits
    keys = []
    for first in range(0, width, each):
        key = np.zeros(len(at), np.int64)
        for i in range(first, min(first + each, width)):
            key = key << bits | words[at + i]
        keys.append(key)
    return keys


class Suffixes:
    """A sorted array of the suffixes of numbered words, compared by ``width`` words; 0 never matches."""

    def __init__(self, words: np.ndarray, at: np.ndarray, width: int, bits: int) -> None:
        keys = pack_words(words, at, width, bits)
        order = np.lexsort(keys[::-1])
        self.at, self.keys = at[order], [key[order] for key in keys]

    def search(self, wanted: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that open with each wanted key, by binary search."""
        ends = []
        for after in (False, True):
            low = np.zeros(len(wanted[0]), np.int64)
            high = np.full(len(wanted[0]), len(self.at), np.int64)
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, max(len(self.at) - 1, 0))
                less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
                for mine, theirs in zip(self.keys, wanted, strict=True):
                    less |= equal & (mine[middle] < theirs)
                    equal &= mine[middle] == theirs
                right = open_ & (less | equal if after else less)
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            ends.append(low)
        return ends[0], ends[1]


class Lists:
    """For each of ``count`` keys, the values that go with it, in one array."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, count: int) -> None:
        order = np.argsort(keys, kind="stable")
        self.values = values[order]
        self.starts = np.searchsorted(keys[order], np.arange(count + 1))

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``keys``, value) for every value of every key."""
        counts = self.starts[keys + 1] - self.starts[keys]
        rows = np.repeat(np.arange(len(keys)), counts)
        return rows, self.values[np.arange(len(rows)) + np.repeat(self.starts[keys] - starts_of(counts), counts)]


class Benchmark:
    """The words of benchmark items, numbered from 1, and the windows that count as a match.

    Items are numbered in the order of their ids; each one without an id has a number of its own.
    Equal windows are looked up once. Of items with equal texts, the first stands for all when
    the longest match is sought.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int) -> None:
        self.ids: list[int | None] = sorted({item for item, _ in items if item is not None})
        numbers = {item: i for i, item in enumerate(self.ids)}
        first_free = len(self.ids)
        self.ids += [None for item, _ in items if item is None]
        free = iter(range(first_free, len(self.ids)))
        items = [(next(free) if item is None else numbers[item], text) for item, text in items]
        texts = [(item, words_of((text or "").encode())) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        self.number: dict[bytes, int] = {}
        codes = [self.number.setdefault(word, len(self.number) + 1) for _, words in texts for word in words]
        self.words = np.array(codes, np.int64)
        self.bits = max(1, (len(self.number) + 1).bit_length())
        lengths = np.array([len(words) for _, words in texts], np.int64)
        widths = np.minimum(lengths, window)
        counts = lengths - widths + 1
        self.place = np.arange(counts.sum()) - np.repeat(starts_of(counts), counts)
        at, width = np.repeat(starts_of(lengths), counts) + self.place, np.repeat(widths, counts)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.item = np.array([item for item, _ in texts], np.int64)

        number, self.windows, distinct = np.zeros(len(at), np.int64), {}, 0
        for size in np.unique(width).tolist():
            own = np.flatnonzero(width == size)
            keys = pack_words(self.words, at[own], size, self.bits)
            order = np.lexsort(keys[::-1])
            new = np.ones(len(own), bool)
            new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
            number[own[order]] = distinct + np.cumsum(new) - 1
            self.windows[size] = distinct, at[own[order[new]]]
            distinct += int(new.sum())
        pairs = np.unique(number * len(self.ids) + self.item[self.text]) if len(at) else number
        self.items = Lists(pairs // max(len(self.ids), 1), pairs % max(len(self.ids), 1), distinct)
        first: dict[tuple, int] = {}
        for text in np.argsort(self.item, kind="stable").tolist():
            first.setdefault(tuple(texts[text][1]), text)
        stands = np.flatnonzero(np.isin(self.text, list(first.values())))
        self.places = Lists(number[stands], stands, distinct)

    def matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(distinct window, place of the match in ``words``, width) for all windows of a shard.

        ``ends`` has, for each word, where its document ends.
        """
        places = np.arange(len(words))
        stop = np.where(words == 0, places, len(words))
        stop = np.minimum.accumulate(stop[::-1])[::-1] if len(words) else stop
        run = np.minimum(stop, ends) - places
        for width, (number, at) in self.windows.items():
            suffixes = Suffixes(words, np.flatnonzero(run >= width), width, self.bits)
            low, high = suffixes.search(pack_words(self.words, at, width, self.bits))
            counts = high - low
            offset = np.arange(counts.sum()) - np.repeat(starts_of(counts), counts)
            yield np.repeat(number + np.arange(len(at)), counts), suffixes.at[np.repeat(low, counts) + offset], width

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, list[int], tuple[int, int, int]]]:
        """For each text: word count, places of hit words, items, longest match (words, item, place)."""
        codes = [np.fromiter((self.number.get(word, 0) for word in words_of(text)), np.int64) for text in texts]
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        words, starts = np.concatenate(codes), starts_of(lengths)
        doc = np.repeat(np.arange(len(codes)), lengths)
        hit = np.zeros(len(words) + 1, np.int64)
        found = [(words[:0], words[:0], words[:0])]
        for window, at, width in self.matches(words, (starts + lengths)[doc]):
            np.add.at(hit, at, 1)
            np.add.at(hit, at + width, -1)
            found.append((window, at, np.full(len(at), width)))
        hits = np.flatnonzero(np.cumsum(hit[:-1]))
        per_doc = np.split(hits, np.searchsorted(hits, starts[1:]))
        window, at, width = (np.concatenate(x) for x in zip(*found, strict=True))
        items = self._items_of(doc[at], window, len(codes))
        longest = self._longest(doc, window, at, width, len(codes))
        for i, (item, at) in enumerate(longest[:, 1:].tolist()):
            size = int(longest[i, 0])
            yield int(lengths[i]), per_doc[i] - starts[i], items[i], (size, self.ids[item] if size else None, int(at - starts[i]) if size else 0)

    def _items_of(self, doc: np.ndarray, window: np.ndarray, n: int) -> list[list[int]]:
        """The sorted ids of the items that each of ``n`` documents shares a window with."""
        distinct = len(self.items.starts)
        pairs = np.unique(doc * distinct + window)
        row, item = self.items.of(pairs % distinct)
        listed = np.unique((pairs // distinct)[row] * max(len(self.ids), 1) + item)
        doc, item = np.divmod(listed, max(len(self.ids), 1))
        bounds = np.searchsorted(doc, np.arange(n + 1))
        return [[self.ids[x] for x in item[a:b].tolist() if self.ids[x] is not None] for a, b in pairwise(bounds)]

    def _longest(self, doc: np.ndarray, window: np.ndarray, at: np.ndarray, width: np.ndarray, n: int) -> np.ndarray:
        """Per document, the longest match (words, item, place): the first item's, then the first place's."""
        row, stands = self.places.of(window)
        at, width, text = at[row], width[row], self.text[stands]
        shift = at - self.place[stands]
        order = np.lexsort((at, shift, text, doc[at]))
        at, width, text, shift = (x[order] for x in (at, width, text, shift))
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(text) != 0) | (np.diff(doc[at]) != 0)
        first = np.flatnonzero(new)
        size, item, at = np.diff(first, append=len(at)) - 1 + width[first], self.item[text[first]], at[first]
        order = np.lexsort((at, item, -size, doc[at]))
        docs, best = np.unique(doc[at][order], return_index=True)
        longest = np.zeros((n, 3), np.int64)
        longest[docs] = np.column_stack([size, item, at])[order[best]]
        return longest


def benchmark_blocks(items: DataFrame, window: int, block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The benchmark (item_id, text) in blocks of bounded size, split by item."""
    items = items.select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Benchmark([tuple(row) for row in part.collect()], window)


def find_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "overlap") -> DataFrame:
    """Look every window of the benchmark (item_id, text) up in every document.

    Returns the documents with one more column, ``column``: n_words, the places of
    words inside any shared window, the items concerned, and the longest match with
    its item and place. All rows and columns of ``docs`` stay; an own column of
    that name is replaced. Null and empty texts have no words and no overlap, as
    have all documents if the benchmark is empty. Items without an id count like any
    other, but are not listed; a longest match with one has no item.
    """
    docs = docs.drop(column)
    none = F.lit(None).cast(OVERLAP)
    found = docs.withColumn(column, none)
    for block in benchmark_blocks(items, window):
        scan = _scan(docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text"))
        found = map_batches(found, scan, found.schema)
    return found


OVERLAP = ("struct<n_words:bigint,hits:array<bigint>,items:array<bigint>,"
           "longest:bigint,longest_item:bigint,longest_at:bigint>")


def _scan(block, place: int):
    def scan(batches):
        benchmark = block.value
        for batch in batches:
            texts = batch.column(place)
            known = batch.column(batch.num_columns - 1).to_pylist()
            rows = []
            for a, b in batches_of_texts(texts):
                part = [text.as_py() or b"" for text in texts.slice(a, b - a).cast(pa.binary())]
                rows += [_merged(row, before) for row, before in zip(benchmark.scan(part), known[a:b], strict=True)]
            column = pa.array(rows, batch.schema.types[-1])
            yield pa.record_batch([*batch.columns[:-1], column], batch.schema.names)
    return scan


def _merged(row: tuple, before: dict | None) -> dict:
    n_words, hits, items, (longest, item, at) = row
    hits = hits.tolist()
    if before:
        hits, items = sorted({*hits, *before["hits"]}), sorted({*items, *before["items"]})
        if before["longest"] >= longest:
            longest, item, at = before["longest"], before["longest_item"], before["longest_at"]
    return {"n_words": n_words, "hits": hits, "items": items, "longest": longest,
            "longest_item": item if longest else None, "longest_at": at if longest else None}


def overlap_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: word and hit counts, items, and the longest match.

    items_sha256 hashes the ids of the items found, sorted as text and comma-joined.
    """
    found = find_overlap(docs.select("doc_id", "text"), items, window)
    ids = F.array_sort(F.col("overlap.items").cast("array<string>"))
    hits = F.size("overlap.hits").cast("long")
    return found.select(
        "doc_id", "overlap.n_words", hits.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
        "overlap.longest", "overlap.longest_item", "overlap.longest_at")


def clean_of_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that share a window with the benchmark."""
    column = free_name(docs, "overlap")
    return find_overlap(docs, items, window, column).where(F.size(f"{column}.hits") == 0).select(*docs.columns)


def overlap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark passages in every document."""
    return overlap_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
