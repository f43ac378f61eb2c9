"""Keyword phrases: runs of capitalised words and stopwords inside each sentence.

Everything is one array expression per text, evaluated inside the scan's stage:
sentences are cut at full stops, words are runs of letters, digits and underscore,
and a word is kept when it starts with an upper-case letter or is a stopword in
any case. Every other word breaks a run. Each run loses its leading stopwords
(and, by default, its trailing ones); what keeps two or more words is a phrase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import WORD, col_

# The stopwords that may sit inside a keyword phrase.
STOPWORDS = ("the", "of", "when", "in")

# Marks a dropped word; words never contain it.
_MASK = "#"


def keyword_phrases(text: str | Column, stopwords: Sequence[str] = STOPWORDS,
                    trim_trailing: bool = True) -> Column:
    """Array of the text's keyword phrases, in text order, repeats kept."""
    alt = "|".join(stopwords)
    stop_list = [w.lower() for w in stopwords]
    leading = rf"^((?i:{alt})( |$))+"
    trailing = rf"( (?i:{alt}))+$"

    def kept(w: Column) -> Column:
        return w.rlike(r"^\p{Lu}") | F.lower(w).isin(stop_list)

    def phrases_of(sentence: Column) -> Column:
        words = F.regexp_extract_all(sentence, F.lit(WORD), 0)
        masked = F.transform(words, lambda w: F.when(kept(w), w).otherwise(F.lit(_MASK)))
        runs = F.transform(F.split(F.array_join(masked, " "), _MASK, -1), lambda r: F.trim(r))
        runs = F.transform(runs, lambda r: F.regexp_replace(r, leading, ""))
        if trim_trailing:
            runs = F.transform(runs, lambda r: F.regexp_replace(r, trailing, ""))
        return F.filter(runs, lambda r: (r != "") & (F.size(F.split(r, " ", -1)) >= 2))

    sentences = F.split(col_(text), r"\.", -1)
    return F.flatten(F.transform(sentences, phrases_of))
