"""Labels texts with languages, also where a text mixes several.

Each word gets a score per language from the letter groups it holds. The script of a
word first narrows its candidates to languages that are written in it. The labels of
a text are the best path through its words' scores, where each change of language
costs a penalty, so single odd words do not break a span.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.arrays import Slots, batches_of_texts, kept, map_batches, starts_of, summed_table
from tallyflow.sources.tables import read_table

#: Where the letters of a script begin; a script ends where the next entry begins.
SCRIPT_STARTS = {
    0x0041: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other",
    0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
SCRIPT_OF = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])

WORD = re.compile(r"[^\W\d_]+")
GROUPS = 1 << 16
#: A language is written in a script that holds at least this share of its letters.
LEAST_SHARE = 0.02
SWITCH_PENALTY = 6.0
#: Entries of the table of word scores that a worker keeps.
SCORES_KEPT = 1_000_000
BATCH_BYTES = 1 << 23
#: Words whose letter groups are in memory at once.
WORDS_AT_ONCE = 50_000
NO_LANGUAGE = {"lang": "und", "score": 0.0, "spans": []}


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters; signs such as ½ or ² count only beside a letter."""
    words = WORD.findall(text.lower())
    return words if text.isascii() else [word for word in words if word.isalpha() or any(map(str.isalpha, word))]


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed groups of one to three letters and whole words: (group, its word); and each word's script."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    points = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    word, starts = np.repeat(np.arange(len(words)), lengths), starts_of(lengths)
    groups, owners, key = [], [], points
    for size in (1, 2, 3):
        if size > 1:
            key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1:]
        inside = word[:len(key)] == word[size - 1:]
        groups.append(key[inside] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(size))
        owners.append(word[:len(key)][inside])
    mixed = points * (np.arange(len(points), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
                      + np.uint64(11)) * np.uint64(0xA0761D6478BD642F)
    groups.append(np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts) if len(words) else points)
    owners.append(np.arange(len(words)))
    scripts = SCRIPT_OF[np.maximum(np.searchsorted(list(SCRIPT_STARTS), points[starts + 1], "right") - 1, 0)]
    hashed = np.concatenate(groups)
    return (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xE7037ED1A0B428DB) >> np.uint64(48), np.concatenate(owners), scripts


class LanguageModel(NamedTuple):
    """Log-likelihoods of letter groups by language, and the scripts each is written in."""

    languages: list[str]
    groups: np.ndarray
    written_in: np.ndarray

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores by word and language, and whether the word's script admits the language."""
        groups, owners, scripts = letter_groups(words)
        scores = np.stack([np.bincount(owners, table[groups], len(words)) for table in self.groups], axis=1) / 3
        admitted = self.written_in[:, scripts].T
        some = admitted.any(axis=1, keepdims=True)
        scores = np.where(admitted, scores - scores.max(axis=1, keepdims=True), -1e6)
        return np.where(some, scores, 0).astype(np.float32), admitted


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on its text's best path; all texts advance together.

    ``scores`` holds the words of all texts in order, by language.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts_of(lengths)[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), "right")
    top = np.zeros(len(scores), np.int16)
    stays = np.ones(scores.shape, bool)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step in range(steps):
        rows, now = starts[:active[step]] + step, value[:active[step]]
        best = now.max(axis=1, keepdims=True) - np.float32(penalty)
        if step:
            top[rows] = now.argmax(axis=1)
            stays[rows] = now >= best
        np.maximum(now, best, out=now)
        now += scores[rows]
    state = value.argmax(axis=1)
    labels = np.zeros(len(scores), np.int64)
    for step in range(steps - 1, -1, -1):
        rows, now = starts[:active[step]] + step, state[:active[step]]
        labels[rows] = now
        state[:active[step]] = np.where(stays[rows, now], now, top[rows])
    return labels


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count letter groups by language over all of ``docs`` (text, lang).

    Rows with a null text or lang are left out. Each task adds up one table, whose
    size depends on the number of languages only.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(row.lang for row in docs.select("lang").distinct().collect())
    width = GROUPS + len(SCRIPTS)

    def count(batches):
        table = np.zeros((len(languages), width))
        slots = kept("language words", Slots)
        for batch in batches:
            for a, b in batches_of_texts(batch["text"], BATCH_BYTES):
                slots.restart()
                rows = batch.slice(a, b - a)
                codes = [slots.codes(words_of(text)) for text in rows["text"].to_pylist()]
                langs = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
                times = {lang: np.bincount(np.concatenate([codes[i] for i in np.flatnonzero(langs == lang)]),
                                           minlength=len(slots)) for lang in np.unique(langs)}
                for first in range(0, len(slots), WORDS_AT_ONCE):
                    groups, owners, scripts = letter_groups(slots.fresh[first:first + WORDS_AT_ONCE])
                    for lang, counts in times.items():
                        counts = counts[first:first + WORDS_AT_ONCE]
                        table[lang, :GROUPS] += np.bincount(groups, counts[owners], GROUPS)
                        table[lang, GROUPS:] += np.bincount(scripts, counts, len(SCRIPTS))
        slots.restart()
        return table.astype(np.int64)

    table = summed_table(docs, count, len(languages) * width).reshape(len(languages), width)
    groups = table[:, :GROUPS] + 0.5
    scripts = table[:, GROUPS:]
    return LanguageModel(languages, np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32),
                         scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


class Labeller:
    """Labels batches of texts, keeping the scores of words it has met."""

    def __init__(self, model: LanguageModel, penalty: float) -> None:
        self.model, self.penalty = model, penalty
        self.slots = Slots()
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.admitted = np.zeros((0, len(model.languages)), bool)
        self.letters = np.zeros(0)

    def label(self, texts: list[str | None]) -> list[dict]:
        """For each text its main language, a score from 0 to 1, and its spans.

        The main language covers the most letters; its share of them, counting only
        words whose script it is written in, is the score. Spans are runs of words.
        """
        if not self.model.languages:
            return [dict(NO_LANGUAGE) for _ in texts]
        if len(self.slots) * len(self.model.languages) > SCORES_KEPT:
            self.slots.restart()
        codes = [self.slots.codes(words_of(text) if text else ()) for text in texts]
        fresh = self.slots.fresh
        known = len(self.slots) - len(fresh)
        parts = [self.model.score_words(fresh[i:i + WORDS_AT_ONCE]) for i in range(0, len(fresh), WORDS_AT_ONCE)]
        self.scores = np.concatenate([self.scores[:known], *(scores for scores, _ in parts)])
        self.admitted = np.concatenate([self.admitted[:known], *(admitted for _, admitted in parts)])
        self.letters = np.concatenate([self.letters[:known], np.fromiter(map(len, fresh), float)])
        fresh.clear()

        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        words = np.concatenate(codes)
        labels = best_path(self.scores[words], lengths, self.penalty)
        text = np.repeat(np.arange(len(codes)), lengths)
        kinds, shape = len(self.model.languages), (len(codes), len(self.model.languages))
        covered = np.bincount(text * kinds + labels, self.letters[words], len(codes) * kinds).reshape(shape)
        sure = np.bincount(text * kinds + labels, self.letters[words] * self.admitted[words, labels],
                           len(codes) * kinds).reshape(shape)
        change = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        sizes, bounds = np.diff(change, append=len(words)), np.searchsorted(text[change], np.arange(len(codes) + 1))
        rows = []
        for i, main in enumerate(covered.argmax(axis=1)):
            spans = [{"lang": self.model.languages[labels[change[j]]], "words": int(sizes[j])}
                     for j in range(bounds[i], bounds[i + 1])]
            rows.append({"lang": self.model.languages[main], "score": float(sure[i, main] / covered[i].sum()), "spans": spans}
                        if spans else dict(NO_LANGUAGE))
        return rows


LANGUAGE = "struct<lang:string,score:double,spans:array<struct<lang:string,words:bigint>>>"


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, column: str = "language") -> DataFrame:
    """``docs`` with a struct column ``column``: main language, score and spans.

    All rows and columns stay; an own column of that name is replaced. A text
    that is null or has no letter gets the language "und", score 0 and no spans. If
    the model knows no language, every text does.
    """
    docs = docs.drop(column)
    place = docs.columns.index("text")
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def label(batches):
        labeller = kept(name, lambda: Labeller(shared.value, penalty))
        for batch in batches:
            texts, rows = batch.column(place), []
            for a, b in batches_of_texts(texts, BATCH_BYTES):
                part = texts.slice(a, b - a).to_pylist()
                rows += labeller.label(part)
            yield pa.record_batch([*batch.columns, pa.array(rows, batch_type)], [*batch.schema.names, column])

    batch_type = pa.struct({"lang": pa.string(), "score": pa.float64(),
                            "spans": pa.list_(pa.struct({"lang": pa.string(), "words": pa.int64()}))})
    schema = docs.withColumn(column, F.lit(None).cast(LANGUAGE)).schema
    return map_batches(docs, label, schema)


def held_out() -> Column:
    """Whether a document is kept from training: one third, chosen by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def label_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with a model trained on the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train_languages(docs.where(~held_out()))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                           "language.score", "language.spans")
