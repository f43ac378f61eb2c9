"""Token ids of texts under a tokenizer that drops white space between words.

Such a tokenizer gives a text the ids of its words, one after the other. Words
repeat, so each worker keeps the ids of the words it has met and runs the
tokenizer only on new ones. A tokenizer that does not pass the probes below
encodes whole texts instead.
"""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np

from tallyflow.llm.arrays import kept

#: A worker remembers up to twice as many distinct words: those met lately and those before.
WORDS_KEPT = 400_000
#: Words longer than this are encoded but not remembered.
LONGEST_KEPT = 64
#: Separators for str.split() that tokenizers treat as ordinary characters.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
#: Kinds of Latin-1 characters: white space, letters, other marks, digits.
SPACE, LETTER, MARK, DIGIT = range(4)
LATIN = [chr(code) for code in range(256)]
KINDS = np.array([SPACE if c.isspace() and c not in NOT_SPACES else LETTER if c.isalpha() else DIGIT if c.isnumeric() else MARK
                  for c in LATIN], np.uint8)
#: Lower-cases Latin-1 bytes and makes every white space a plain space.
FOLDED = "".join(" " if kind == SPACE else c.lower() for c, kind in zip(LATIN, KINDS, strict=True)).encode("latin-1")
#: An apostrophe and ending that are one token where no other mark stands before.
ENDING = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
PROBES = ("One  two\n\nThree, four's", " Straße\tÉTÉ 12a ", "x y Z ...! <|endoftext|>", "",
          "it's 'Tis we'll \"'s 4's µ½²x\xa0y\x85z\x1cw!?,a", "don't''s re're")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {byte: byte for byte in shown} | {byte: 256 + i for i, byte in enumerate(hidden)}


def latin_pieces(text: bytes) -> list[bytes]:
    """Cut a Latin-1 text into lower-case runs of letters, runs of marks, and single digits."""
    text = text.translate(FOLDED)
    if b"'" in text:
        parts, done = [], 0
        for ending in ENDING.finditer(text):
            start = ending.start()
            if start == done or KINDS[text[start - 1]] != MARK:
                parts += latin_runs(text[done:start])
                parts.append(ending.group())
                done = ending.end()
        return parts + latin_runs(text[done:])
    return latin_runs(text)


def latin_runs(text: bytes) -> list[bytes]:
    codes = np.frombuffer(text, np.uint8)
    kinds = KINDS[codes]
    left, right = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero(((left != right) | (right == DIGIT)) & (left != SPACE) & (right != SPACE)) + 1
    return np.insert(codes, cuts, ord(" ")).tobytes().split()


class WordIds(dict):
    """Maps a word, or a piece of one in Latin-1, to its token ids, held as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.older: dict[str, bytes] = {}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = True
        self.by_piece = all(pieces is None or b"".join(map(self._piece_ids, pieces)) == self._ids(text)
                            for text in PROBES for pieces in [self._pieces(text)])
        self.by_word = all(b"".join(map(self._ids, text.split())) == self._ids(text)
                           for text in PROBES if not any(mark in text for mark in NOT_SPACES))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _pieces(self, text: str) -> list[bytes] | None:
        """The pre-tokens of a Latin-1 text; None for other texts and those with special tokens."""
        if not self.by_piece or any(token in text for token in self.special):
            return None
        try:
            return latin_pieces(text.encode("latin-1"))
        except UnicodeEncodeError:
            return None

    def _piece_ids(self, piece: bytes) -> bytes:
        letters = piece.decode("latin-1")
        if not piece.isalpha():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _word_ids(self, word: str) -> bytes:
        pieces = self._pieces(word)
        return self._ids(word) if pieces is None else b"".join(map(self._piece_ids, pieces))

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._piece_ids(word) if isinstance(word, bytes) else self._word_ids(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or empty text."""
        if not text:
            return b""
        pieces = self._pieces(text)
        if pieces is not None:
            return b"".join(map(self.__getitem__, pieces))
        if not self.by_word:
            return self._ids(text)
        odd = any(mark in text for mark in NOT_SPACES)
        return b"".join(map(self.__getitem__, text.split(" ") if odd else text.split()))


def word_ids(vocabulary: bytes) -> WordIds:
    """The worker's own encoder for this vocabulary, kept from task to task."""
    return kept(("ids", vocabulary), lambda: WordIds(vocabulary))
