"""Groups spelling variants: words that differ in one letter inserted, deleted or replaced.

A word becomes a vector of letter counts. One edit moves it by two at most (a letter less
and another more), or by one if lengths differ. For each word length, a k-d tree cuts the
vectors into cells. A word is compared in its own cell, and in the cells of equal or next
length whose boxes an edit can reach. What is near in counts is then checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import batches_of_texts, key_runs, map_batches, materialize

#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 200_000
#: Words that fit the trees; every word is placed in them.
SAMPLE_WORDS = 200_000
#: Words that a cell holds on average, and sampled words that a cell needs.
CELL_WORDS, CELL_SAMPLE = 512, 8
#: Entries of a count vector. Letters whose codes end in the same six bits share one, which keeps distances right.
LETTERS = 64
#: Pairs, or letters of pairs, that are compared at once.
PAIRS = 1 << 20
HOME, SAME_LENGTH, SHORTER = range(3)


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters in ``docs.text``, A to Z lower-cased, with how often each occurs.

    Words have at least ``shortest`` letters and ``least`` occurrences. Null texts have none.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches):
        def held():
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            texts = batch["text"].drop_null().cast(pa.binary())
            for a, b in batches_of_texts(texts):
                for text in texts.slice(a, b - a).to_pylist():
                    counts.update(runs.findall(text.lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield held()
                    counts.clear()
        yield held()

    return map_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each word of the given length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    rows = np.arange(len(letters))[:, None] * LETTERS
    return np.bincount((rows + letters % LETTERS).reshape(-1), minlength=len(letters) * LETTERS).reshape(-1, LETTERS)


class CountTree:
    """A complete k-d tree: each node sends counts of one letter above a limit to the right."""

    def __init__(self, counts: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.letter, self.limit = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1, np.int64)
        self._split(0, counts)

    def _split(self, node: int, counts: np.ndarray) -> None:
        if node < len(self.letter) and len(counts):
            above = np.stack([(counts > limit).mean(axis=0) for limit in range(3)])
            self.limit[node], self.letter[node] = np.unravel_index(np.abs(above - 0.5).argmin(), above.shape)
            right = counts[:, self.letter[node]] > self.limit[node]
            self._split(2 * node + 1, counts[~right])
            self._split(2 * node + 2, counts[right])

    def reach(self, counts: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for all cells that a vector reaches with so many letters more and so many less."""
        row, node, at = np.arange(len(counts)), np.zeros(len(counts), np.int64), counts
        more, less = np.full(len(counts), more), np.full(len(counts), less)
        for _ in range(self.depth):
            letter, limit = self.letter[node], self.limit[node]
            held = at[np.arange(len(at)), letter]
            right = held > limit
            up, down = np.where(right, 0, limit + 1 - held), np.where(right, held - limit, 0)
            far = np.flatnonzero((up <= more) & (down <= less))
            moved = at[far]
            moved[np.arange(len(far)), letter[far]] += up[far] - down[far]
            node = np.concatenate([2 * node + 1 + right, 2 * node[far] + 2 - right[far]])
            row, at = np.concatenate([row, row[far]]), np.concatenate([at, moved])
            more, less = np.concatenate([more, more[far] - up[far]]), np.concatenate([less, less[far] - down[far]])
        return row, node - len(self.letter)


def fit_trees(words: DataFrame) -> dict[int, CountTree]:
    """A tree for each word length, fitted on a bounded sample chosen by a hash of the words."""
    sizes = {row.length: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    part = max(1, -(-2 * sum(sizes.values()) // SAMPLE_WORDS))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(part)) == 0).select("word").limit(SAMPLE_WORDS).toArrow()["word"]
    lengths, trees = np.asarray(pc.utf8_length(sample)), {}
    for length, size in sizes.items():
        known = sample.filter(pa.array(lengths == length)).to_pylist()
        depth = int(np.log2(max(1, min(size / CELL_WORDS, len(known) / CELL_SAMPLE))))
        trees[length] = CountTree(letter_counts(letters_of(known, length)), depth)
    return trees


def place_words(words: DataFrame, trees: dict[int, CountTree]) -> DataFrame:
    """(cell, kind, word, n): each word in its home cell, and as a visitor of those that one edit reaches.

    Of two words of equal length in different cells, only the one with the lower cell visits the other.
    """
    def place(batches):
        for batch in batches:
            lengths = np.asarray(pc.utf8_length(batch["word"]))
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                for at in range(0, len(rows), max(1, PAIRS // (8 * LETTERS))):
                    part = rows.slice(at, max(1, PAIRS // (8 * LETTERS)))
                    counts = letter_counts(letters_of(part["word"].to_pylist(), length))
                    home = trees[length].reach(counts, 0, 0)
                    row, cell = trees[length].reach(counts, 1, 1)
                    above = cell > home[1][row]
                    visits = [(HOME, length, *home), (SAME_LENGTH, length, row[above], cell[above])]
                    if length + 1 in trees:
                        visits.append((SHORTER, length + 1, *trees[length + 1].reach(counts, 1, 0)))
                    for kind, tree, row, cell in visits:
                        found = part.take(pa.array(row))
                        yield pa.record_batch([pa.array(cell + (tree << 32)), pa.array(np.full(len(row), kind, np.int32)), *found.columns],
                                              ["cell", "kind", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "cell long, kind int, word string, n long")


class Words:
    """Words of one length with what comparing them needs."""

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        self.rows, self.letters = rows, letters_of(rows["word"].to_pylist(), length)
        odd = (letter_counts(self.letters) & 1).astype(np.uint64)
        #: Which letters occur an odd number of times. One edit changes two of these bits at most.
        self.odd = (odd << np.arange(LETTERS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def one_edit_apart(words: Words, others: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) for words and others, of equal length or one letter shorter, that differ in exactly one edit."""
    length = words.letters.shape[1]
    shorter = others.letters.shape[1] < length
    for at in range(0, len(others.odd), max(1, PAIRS // len(words.odd))):
        j, i = np.nonzero(np.bitwise_count(others.odd[at:at + max(1, PAIRS // len(words.odd)), None] ^ words.odd) <= 2 - shorter)
        for first in range(0, len(i), max(1, PAIRS // length)):
            x, y = i[first:first + max(1, PAIRS // length)], at + j[first:first + max(1, PAIRS // length)]
            a, b = words.letters[x], others.letters[y]
            if shorter:
                front, back = a[:, :-1] == b, (a[:, 1:] == b)[:, ::-1]
                near = sum(np.logical_and.accumulate(same, axis=1).sum(axis=1) for same in (front, back)) >= length - 1
            else:
                near = (a != b).sum(axis=1) == 1
            yield x[near], y[near]


def near_words(placed: DataFrame) -> DataFrame:
    """(word, near, n): each word with every word one edit away, and how often that one occurs."""
    def both(words, i, others, j):
        x, y = words.rows.take(pa.array(i)), others.rows.take(pa.array(j))
        for left, right in ((x, y), (y, x)):
            yield pa.record_batch([left["word"], right["word"], right["n"]], ["word", "near", "n"])

    def compare(batches):
        current, homes = None, []
        for cell, run in key_runs(batches, "cell"):
            if cell != current:
                current, homes = cell, []
            for kind, rows in key_runs([run], "kind"):
                new = Words(rows, (cell >> 32) - (kind == SHORTER))
                for words in homes:
                    for i, j in one_edit_apart(words, new):
                        yield from both(words, i, new, j)
                if kind == HOME:
                    for i, j in one_edit_apart(new, new):
                        yield from both(new, i[i < j], new, j[i < j])
                    homes.append(new)

    ordered = placed.repartition("cell").sortWithinPartitions("cell", "kind")
    return map_batches(ordered, compare, "word string, near string, n long")


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form of each rare spelling in ``words`` (word, distinct; n, its occurrences).

    One row per word: word, form, root, n, n_near, form_n. A word's form is the most frequent
    word one edit away (ties: the first in code-point order), if that occurs at least ``ratio``
    times as often; else null. The root follows forms to the last one, and is the word itself
    if it has none. ``n_near`` counts the words one edit away, ``form_n`` is the form's n.
    """
    words = materialize(words.where("word is not null").select("word", "n"), "words")
    best = near_words(place_words(words, fit_trees(words))).groupBy(F.col("word").alias("of")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    known = materialize(words.join(best, words.word == best.of, "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how far a root has followed the forms
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
