"""Parsing expressions for dirty text fields. They return NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import col_

# Anchored with \z: Java's $ would also accept a trailing newline.
ASCII_DIGITS = r"^[0-9]+\z"
HYPHENATED_DIGITS = r"^[0-9]+(-[0-9]+)*\z"
ISO_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_ascii_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL for NULL."""
    return col_(c).rlike(ASCII_DIGITS)


def digits_or_null(c: str | Column, type_: str = "bigint") -> Column:
    """The number written in ASCII digits, else NULL (``s``, ``N/A``, `` 412``, ``1,200``)."""
    return F.when(is_ascii_digits(c), col_(c).try_cast(type_))


def number_label(c: str | Column) -> Column:
    """'Number' when the text is a natural number or zero in ASCII digits, else 'Not a number'."""
    return F.when(is_ascii_digits(c), F.lit("Number")).otherwise(F.lit("Not a number"))


def iso_date(c: str | Column) -> Column:
    """A real calendar date written year-month-day with hyphens; leading zeros optional."""
    return F.when(col_(c).rlike(ISO_DATE_LAYOUT), F.try_to_date(col_(c), "yyyy-M-d"))


def slash_year(c: str | Column) -> Column:
    """The integer in the third ``/`` field before any comma; the date is not validated."""
    before_comma = F.substring_index(col_(c), ",", 1)
    return F.get(F.split(before_comma, "/", -1), 2).try_cast("int")


def is_house_number(c: str | Column) -> Column:
    """One or more ASCII digit groups joined by single hyphens."""
    return col_(c).rlike(HYPHENATED_DIGITS)


def house_number_parts(c: str | Column) -> Column:
    """``'12-045'`` to ``[12, 45]``; NULL unless well formed."""
    return F.when(is_house_number(c),
                  F.transform(F.split(col_(c), "-", -1), lambda x: x.try_cast("bigint")))


def side_of(parts: str | Column) -> Column:
    """Street side selected by a house number: odd last part is 'L', even is 'R'."""
    last = F.get(col_(parts), F.size(col_(parts)) - 1)
    return F.when(last.isNotNull(), F.when(last % 2 == 1, F.lit("L")).otherwise(F.lit("R")))
