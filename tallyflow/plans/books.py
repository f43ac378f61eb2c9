"""Book lines: word counts under three tokenisers, top words, totals, line profiles, keyword phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import WORD_WITH_APOSTROPHE, regex_tokens, space_tokens, whitespace_tokens
from tallyflow.operators.keywords import keyword_phrases
from tallyflow.sources.tables import read_table


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token of a one-column (``word``) token table."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def regex_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Runs of letters, digits, underscore and apostrophe, lower-cased."""
    return lines.select(F.explode(regex_tokens(line, WORD_WITH_APOSTROPHE)).alias("_w")).select(
        F.lower("_w").alias("word"))


def word_counts_regex(lines: DataFrame) -> DataFrame:
    return word_counts(regex_words(lines))


def word_counts_space(lines: DataFrame) -> DataFrame:
    """Cut at single spaces after stripping the line, case kept."""
    return word_counts(lines.select(F.explode(space_tokens("line")).alias("word")))


def word_counts_whitespace(lines: DataFrame) -> DataFrame:
    """Cut at any white space, lower-cased; punctuation stays attached."""
    return word_counts(lines.select(F.explode(whitespace_tokens("line")).alias("_w")).select(
        F.lower("_w").alias("word")))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines", ["line"])


def word_counts_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_regex(_lines(spark, data_dir))


def word_counts_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_space(_lines(spark, data_dir))


def word_counts_whitespace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_whitespace(_lines(spark, data_dir))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a final merge, so
    only k rows per partition move; the rank is then numbered over those k rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(word_counts_regex(_lines(spark, data_dir)))


def most_used_word(counts: DataFrame) -> DataFrame:
    """The word with the highest count; a tie goes to the greatest word. No row without words."""
    best = counts.agg(F.max(F.struct("count", "word")).alias("_b"))
    return best.filter(F.col("_b").isNotNull()).select("_b.count", "_b.word")


def most_used_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_used_word(word_counts_regex(_lines(spark, data_dir)))


def text_totals(lines: DataFrame) -> DataFrame:
    """Total characters (code points), white-space separated words and lines, as three rows."""
    totals = lines.agg(
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(F.size(whitespace_tokens("line"))), F.lit(0)).cast("bigint").alias("words"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    return totals.unpivot([], ["chars", "words", "lines"], "stat", "n")


def text_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_totals(_lines(spark, data_dir))


def line_token_profile(lines: DataFrame) -> DataFrame:
    """Per line: characters, words and distinct words (exact, case-sensitive)."""
    tokens = whitespace_tokens("line")
    return lines.select("book_id", "line_no", F.length("line").cast("int").alias("chars"),
                        F.size(tokens).cast("int").alias("words"),
                        F.size(F.array_distinct(tokens)).cast("int").alias("distinct_words"))


def line_token_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_token_profile(read_table(spark, data_dir, "book_lines"))


def phrases_per_line(lines: DataFrame, trim_trailing: bool = True) -> DataFrame:
    """One row per keyword phrase occurrence, numbered within its line."""
    out = lines.select("book_id", "line_no",
                       F.posexplode(keyword_phrases("line", trim_trailing=trim_trailing)).alias("_pos", "phrase"))
    return out.select("book_id", "line_no", (F.col("_pos") + 1).cast("int").alias("seq"), "phrase")


def keyword_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases_per_line(read_table(spark, data_dir, "book_lines"))


def keyword_phrases_coded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases_per_line(read_table(spark, data_dir, "book_lines"), trim_trailing=False)


# Unicode white space for RE2 (its \s covers only ASCII white space).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WS = r"[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

_DUCK_REGEX_WORDS = r"""
SELECT lower(unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+'))) AS word FROM book_lines
"""

WORD_COUNTS_REGEX_SQL = f"SELECT word, count(*) AS count FROM ({_DUCK_REGEX_WORDS}) GROUP BY word"

WORD_COUNTS_SPACE_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(string_split(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), ' '), lambda x: x <> '')) AS word
  FROM book_lines
) GROUP BY word
"""

WORD_COUNTS_WHITESPACE_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT lower(unnest(regexp_extract_all(line, '{_NON_WS}'))) AS word FROM book_lines
) GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS count FROM ({_DUCK_REGEX_WORDS}) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""

MOST_USED_WORD_SQL = f"""
WITH c AS (SELECT word, count(*) AS count FROM ({_DUCK_REGEX_WORDS}) GROUP BY word)
SELECT count, word FROM c ORDER BY count DESC, word DESC LIMIT 1
"""

TEXT_TOTALS_SQL = f"""
SELECT 'chars' AS stat, CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS n FROM book_lines
UNION ALL
SELECT 'words', CAST(coalesce(sum(len(regexp_extract_all(line, '{_NON_WS}'))), 0) AS BIGINT) FROM book_lines
UNION ALL
SELECT 'lines', CAST(count(*) AS BIGINT) FROM book_lines
"""

LINE_TOKEN_PROFILE_SQL = f"""
SELECT book_id, line_no, CAST(length(line) AS INTEGER) AS chars,
       CAST(len(regexp_extract_all(line, '{_NON_WS}')) AS INTEGER) AS words,
       CAST(len(list_distinct(regexp_extract_all(line, '{_NON_WS}'))) AS INTEGER) AS distinct_words
FROM book_lines
"""


def _duck_phrases(trim_trailing: bool) -> str:
    stop = "the|of|when|in"
    trail = f"regexp_replace(r, '( (?i:{stop}))+$', '')" if trim_trailing else "r"
    return rf"""
WITH p AS (
  SELECT book_id, line_no, flatten(list_transform(string_split(line, '.'), lambda s:
    list_filter(
      list_transform(
        list_transform(
          list_transform(
            string_split(array_to_string(list_transform(regexp_extract_all(s, '[\p{{L}}\p{{N}}_]+'),
                lambda w: CASE WHEN regexp_matches(w, '^\p{{Lu}}') OR lower(w) IN ('the', 'of', 'when', 'in')
                               THEN w ELSE '#' END), ' '), '#'),
            lambda r: trim(r)),
          lambda r: regexp_replace(r, '^((?i:{stop})( |$))+', '')),
        lambda r: {trail}),
      lambda r: r <> '' AND len(string_split(r, ' ')) >= 2))) AS ph
  FROM book_lines
)
SELECT book_id, line_no, CAST(generate_subscripts(ph, 1) AS INTEGER) AS seq, unnest(ph) AS phrase FROM p
"""


KEYWORD_PHRASES_SQL = _duck_phrases(True)
KEYWORD_PHRASES_CODED_SQL = _duck_phrases(False)
