"""Text expressions: normalising, tokenising, display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. (?U) makes \s and \S follow Unicode white space, so
# tabs, no-break spaces and other separators count as white space.
WORD = r"[\p{L}\p{N}_]+"
WORD_WITH_APOSTROPHE = r"[\p{L}\p{N}_']+"
NON_SPACE_RUN = r"(?U)\S+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def normalize_name(c: str | Column) -> Column:
    """Upper-case, collapse every white-space run to one space, trim."""
    return F.trim(F.upper(F.regexp_replace(col_(c), r"(?U)\s+", " ")))


def regex_tokens(c: str | Column, pattern: str = WORD) -> Column:
    """All maximal matches of ``pattern`` in the text, in order."""
    return F.regexp_extract_all(col_(c), F.lit(pattern), 0)


def whitespace_tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return regex_tokens(c, NON_SPACE_RUN)


def space_tokens(c: str | Column) -> Column:
    """Cut the trimmed text at single spaces, dropping empty pieces."""
    return F.array_remove(F.split(strip_space(c), " ", -1), "")


def display_name(address: str | Column, domain: str) -> Column:
    """Name from an address: text before the domain, cut at dots, each piece capitalised.

    ``dana.k.reyes@x`` gives ``Dana K Reyes``; the first character of a piece is
    upper-cased and the rest lower-cased.
    """
    local = F.substring_index(col_(address), domain, 1)
    pieces = F.split(local, r"\.", -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        " ")
