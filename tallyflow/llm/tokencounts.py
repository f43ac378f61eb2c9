"""Counts tokens under a SentencePiece BPE vocabulary with array operations.

Texts split into pre-tokens that no vocabulary piece crosses. A batch of distinct
pre-tokens lies in flat arrays, one entry per symbol. In each step every pre-token
merges its best-ranked pair at once; the step count follows the longest merge chain,
not the number of words. What a pre-token has left when no pair remains is its count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.arrays import Slots, batches_of_texts, kept, map_batches, starts_of
from tallyflow.llm.wordids import tokenizer_file
from tallyflow.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
WORDS_KEPT = 1_000_000
SPACE = "▁"
#: Spaces belong to the word they precede; a line break stands alone.
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+")
NONE = np.iinfo(np.int32).max


class PieceCounter:
    """Merge tables of one vocabulary, and the counts of the pre-tokens met so far."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        pieces = {library.id_to_piece(i): library.get_score(i) for i in range(library.get_piece_size())
                  if not any(test(i) for test in special)}
        crossing = [p for p in pieces if "\n" in p or SPACE in p.lstrip(SPACE)]
        if crossing or len(library.encode(" a  b")) != len(library.encode(f" a{SPACE * 2}b")):
            raise ValueError("this vocabulary does not keep words and lines apart")

        number = {piece: i for i, piece in enumerate(pieces)}
        self.foreign = len(number)
        _, ranks = np.unique([-score for score in pieces.values()], return_inverse=True)
        self.rank = np.append(ranks, NONE)
        self.symbol = np.full(0x110000, self.foreign, np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        merges = sorted((number[piece[:cut]] * (self.foreign + 1) + number[piece[cut:]], i) for piece, i in number.items()
                        for cut in range(1, len(piece)) if piece[:cut] in number and piece[cut:] in number)
        self.pairs, self.merged = (np.array(column, np.int64) for column in zip(*merges, strict=True))
        self.slots, self.counts = Slots(), np.zeros(0, np.int64)
        longest = max(len(piece) for piece in pieces if not piece.strip(SPACE))
        four, five = self.count_words([SPACE * 4 * longest, SPACE * 5 * longest])
        self.run = longest if five == four + 1 else 0

    def merge_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into; ``foreign`` if it does not merge."""
        pairs = left.astype(np.int64) * (self.foreign + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], self.foreign)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token. A character outside the vocabulary counts its bytes."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.symbol[points]
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        counts = np.bincount(word, np.where(symbols == self.foreign, width, 1), len(words)).astype(np.int64)

        def made_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(symbols) - 1)
            found = self.merge_pairs(symbols[at], symbols[after])
            return np.where((after > at) & (word[at] == word[after]), found, self.foreign)

        made = made_at(np.arange(len(symbols)))
        while len(symbols):
            ranks = self.rank[made]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            live = best < NONE
            if not live.any():
                break
            at = np.flatnonzero((ranks == best)[live])
            symbols, word, made = symbols[live], word[live], made[live]
            at = self._in_turn(at, symbols, word, made)
            counts -= np.bincount(word[at], minlength=len(counts))
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, made = symbols[keep], word[keep], made[keep]
            near = np.concatenate([moved, moved[moved > 0] - 1])
            made[near] = made_at(near)
        return counts

    def _in_turn(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Of the places with their word's best pair, those that merge before any other pair.

        Merging goes from left to right. Overlapping places give way to the earlier
        one, and if a merge creates a pair that is as good, later places wait for it.
        """
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        at = at[(order - run) % 2 == 0]
        again = np.diff(word[at], prepend=-1) == 0
        if not again.any():
            return at
        merged, last = made[at], len(symbols) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        joined = again & (np.diff(at, prepend=-2) == 2)
        left = self.merge_pairs(np.where(joined, np.roll(merged, 1), symbols[before]), merged)
        right = self.merge_pairs(merged, symbols[after])
        left[(before == at) | (word[before] != word[at])] = self.foreign
        right[(at + 2 > last) | (word[after] != word[at])] = self.foreign
        better = np.minimum(self.rank[left], self.rank[right]) <= self.rank[merged]
        earlier = np.cumsum(better) - better
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
        return at[earlier == earlier[first]]

    def count_texts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each whole text, without begin or end tokens; 0 for null or empty."""
        if len(self.slots) > WORDS_KEPT:
            self.slots.restart()
        codes, lengths, others = [], [], []
        for text in texts:
            text = SPACE + text.replace(" ", SPACE) if text else ""
            whole = len(text)
            if self.run and SPACE * 6 * self.run in text:
                text = re.sub(f"((?:{SPACE}{{{self.run}}})+)(?={SPACE}{{{4 * self.run}}})", "", text)
            codes.append(self.slots.codes(PRE_TOKEN.findall(text)))
            lengths.append(len(codes[-1]))
            others.append(text.count("\n") + (whole - len(text)) // max(self.run, 1))
        fresh = self.slots.fresh
        known = self.counts[:len(self.slots) - len(fresh)]
        self.counts = np.concatenate([known, self.count_words(fresh)]) if fresh else known
        fresh.clear()
        sums = np.concatenate([[0], np.cumsum(self.counts[np.concatenate(codes)])]) if codes else np.zeros(1, np.int64)
        first = starts_of(np.array(lengths))
        return sums[first + lengths] - sums[first] + others if codes else sums[:0]


def piece_counter(model: bytes) -> PieceCounter:
    """The worker's own counter for this vocabulary, kept from task to task."""
    return kept(("counts", model), lambda: PieceCounter(model))


def token_counts(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_bytes, n_tokens and over_limit.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted each;
    other columns are not read.
    """
    def count(batches):
        counter = piece_counter(model)
        for batch in batches:
            texts = batch["text"]
            spans = list(batches_of_texts(texts))
            parts = [counter.count_texts(texts.slice(a, b - a).to_pylist()) for a, b in spans]
            counts = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.record_batch([batch["doc_id"], sizes, pa.array(counts), pa.array(counts > limit)],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_batches(
        docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY, vocabulary_dir))
