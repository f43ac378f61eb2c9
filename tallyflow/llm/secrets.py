"""Finds credentials in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton passes once over a one-byte-per-character copy of the
text. Patterns run only at the positions it reports. Long hexadecimal runs have no
keyword, so a second copy maps every hexadecimal digit to one letter, which makes
the run itself a keyword. Token formats that embed a checksum are reported only if
it is right, which leaves out look-alikes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.arrays import map_batches, plain
from tallyflow.sources.tables import read_table

ASSIGN = plain(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX_RUN = re.compile("[0-9a-f]+")
#: Prefix, 30 random characters, then their CRC-32 in six base-62 digits.
CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32

LOWER = bytes(range(256)).lower()
HEX_FOLDED = bytes(ord("h") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256))


class Secret(NamedTuple):
    """A span in code points, end exclusive; ``value`` is where the secret part begins."""

    start: int
    kind: int
    end: int
    value: int


@cache
def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def base62(number: int, width: int) -> str:
    """``number`` in base 62, with leading zeros."""
    digits = ""
    while number:
        number, digit = divmod(number, 62)
        digits = DIGITS[digit] + digits
    return digits.rjust(width, "0")


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a text by start, then kind; none for null or empty text.

    Within a kind, matches are leftmost and do not overlap; a match that is too
    short still takes its place. Spans of different kinds may overlap.
    """
    if not text:
        return []
    letters = text.encode("latin-1", "replace")
    hits: dict[str, list[int]] = {}
    for last, (kind, length) in automaton().iter(letters.translate(LOWER).decode("latin-1")):
        hits.setdefault(kind, []).append(last - length + 1)

    found = []
    for kind, at in hits.items():
        over = 0
        for start in sorted(at):
            if start < over:
                continue
            if kind == "assign" and (match := ASSIGN.match(text, start)):
                over = match.end()
                if over - match.start(2) >= MIN_VALUE:
                    found.append(Secret(start, 0, over, match.start(2)))
            elif kind == "access" and (match := ACCESS.match(text, start)):
                over = match.end()
                if over - start >= MIN_ACCESS:
                    found.append(Secret(start, 1, over, start))
            elif kind == "checked" and (match := CHECKED.match(text, start)):
                if base62(zlib.crc32(match[1].encode()), 6) == match[2]:
                    over = match.end()
                    found.append(Secret(start, 3, over, start))
    found += [Secret(start, 2, end, start) for start, end in _hex_runs(text, letters)]
    return sorted(found)


def _hex_runs(text: str, letters: bytes) -> Iterator[tuple[int, int]]:
    folded = letters.translate(HEX_FOLDED)
    start = folded.find(b"h" * MIN_HEX)
    while start >= 0:
        end = HEX_RUN.match(text, start).end()
        yield start, end
        start = folded.find(b"h" * MIN_HEX, end)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with the secret part of every span replaced by ``mark``."""
    pieces, over = [], 0
    for start, end in sorted((secret.value, secret.end) for secret in find_secrets(text)):
        if start >= over:
            pieces += [text[over:start], mark]
        over = max(over, end)
    return "".join([*pieces, text[over:]]) if pieces else text


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its secrets.

    n_assign, n_access, n_hex and n_checked count the spans of each kind. ``spans``
    lists all as kind:start:end, joined by commas; base_sha256 is the hash of that
    list without the checked kind. Null and empty texts have no secrets; repeated
    rows are reported each; other columns are not read.
    """
    def report(batches):
        for batch in batches:
            found = [find_secrets(text.as_py()) for text in batch["text"]]
            shown = [[f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in row] for row in found]
            base = [",".join(x for x, s in zip(texts, row, strict=True) if KINDS[s.kind] in BASE_KINDS)
                    for texts, row in zip(shown, found, strict=True)]
            counts = [pa.array([sum(s.kind == kind for s in row) for row in found], pa.int64())
                      for kind in range(len(KINDS))]
            yield pa.record_batch(
                [batch["doc_id"], *counts[:3], pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
                 pa.array([",".join(x) for x in shown], pa.string()), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_checked"])

    return map_batches(
        docs.select("doc_id", "text"), report,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_checked long")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets blanked out of ``text``; every row and column stays."""
    place = docs.columns.index("text")

    def rewrite(batches):
        for batch in batches:
            texts = pa.array([redact(text.as_py()) for text in batch.column(place)], pa.string())
            yield pa.record_batch([texts if i == place else column for i, column in enumerate(batch.columns)],
                                  batch.schema.names)

    return map_batches(docs, rewrite, docs.schema)


def secret_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))
