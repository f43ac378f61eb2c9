"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``hour`` and ``to_date`` read a timestamp in the session time zone. These
work from the instant itself (microseconds since the epoch), so a job gives the
same hours and days whatever zone the calling session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import col_

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_weekday(ts: str | Column) -> Column:
    """Day of week in UTC, 0 for Monday to 6 for Sunday."""
    return F.weekday(utc_date(ts)).cast("int")
