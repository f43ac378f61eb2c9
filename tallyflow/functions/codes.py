"""Code maps: exact, case-sensitive lookups that give NULL for unknown values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import col_

# Raw violation county codes and the borough code each one stands for
# (1 Manhattan, 2 Bronx, 3 Brooklyn, 4 Queens, 5 Staten Island).
COUNTY_TO_BOROCODE = {
    "NY": 1, "MN": 1,
    "BX": 2, "BRONX": 2,
    "BK": 3, "K": 3, "KINGS": 3, "KING": 3, "BKLYN": 3,
    "Q": 4, "QN": 4, "QNS": 4, "QU": 4, "QUEEN": 4,
    "R": 5, "ST": 5, "SI": 5, "RICHMOND": 5,
}

# The as-coded variant of the map, with two typos kept: K to 33 and BKLYN to 4.
COUNTY_TO_BOROCODE_AS_CODED = {**COUNTY_TO_BOROCODE, "K": 33, "BKLYN": 4}

# Bike-share gender codes.
GENDER_LABELS = {0: "Unknown", 1: "Male", 2: "Female"}


def map_codes(c: str | Column, mapping: Mapping) -> Column:
    """Look ``c`` up in a literal map; NULL when absent or NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col_(c))
