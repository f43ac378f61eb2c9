"""Jobs written as user functions: a row mapper, a partition mapper, a sorted reducer, a combiner.

They show the user-function runners on the library's tables, each with a function
a map-and-reduce program would carry:

* ``line_words``       - mapper over book lines: one row per word and position.
* ``typed_scores``     - partition mapper over SAT rows: typed scores, suppressed rows skipped.
* ``bike_start_gaps``  - reducer over each bike's sorted start times: trips, first and
                         last start, longest gap between consecutive starts. It comes
                         with a merge, so a bike with a huge history is split over tasks.
* ``word_totals``      - combiner: per-word counts folded with ``+``, pre-combined per partition.
* ``word_first_occurrence`` - two chained steps: the line mapper's words feed a
                         reducer over each word's sorted positions, giving its count
                         and first place; a merge splits very common words over tasks.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import WORD_WITH_APOSTROPHE, regex_tokens
from tallyflow.operators.userfuncs import combine_reduce, flat_map, partition_map, reduce_groups
from tallyflow.sources.tables import read_table

ASCII_WORD = re.compile(r"[A-Za-z']+")
DIGITS = re.compile(r"[0-9]+")


def words_of_line(row: tuple) -> Iterator[tuple]:
    """Mapper: (book_id, line_no, line) -> (book_id, line_no, position, word) per ASCII word, lower-cased."""
    book_id, line_no, line = row
    if line is None:
        return
    for pos, word in enumerate(ASCII_WORD.findall(line), start=1):
        yield book_id, line_no, pos, word.lower()


def line_words(lines: DataFrame) -> DataFrame:
    return flat_map(lines, words_of_line, "book_id bigint, line_no bigint, pos int, word string",
                    columns=["book_id", "line_no", "line"])


def scores_of_partition(index: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Partition mapper: keep rows whose takers and maths score are plain numbers, typed."""
    for dbn, takers, math in rows:
        if takers is not None and math is not None and DIGITS.fullmatch(takers) and DIGITS.fullmatch(math):
            t, m = int(takers), int(math)
            yield dbn, t, m, t * m


def typed_scores(scores: DataFrame) -> DataFrame:
    return partition_map(scores, scores_of_partition,
                         "dbn string, num_test_takers bigint, math_avg bigint, math_points bigint",
                         columns=["dbn", "num_test_takers", "math_avg"])


def start_gaps(bikeid, starts: Iterator) -> Iterator[tuple]:
    """Reducer: a bike's sorted start times -> (trips, first, last, longest gap in seconds)."""
    n, first, last, gap = 0, None, None, None
    for t in starts:
        if first is None:
            first = t
        elif last is not None:
            step = int((t - last).total_seconds())
            gap = step if gap is None or step > gap else gap
        last = t
        n += 1
    yield n, first, last, gap


def merge_start_gaps(bikeid, parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge of consecutive reducer outputs of one bike, in start order."""
    n, first, last, gap = 0, None, None, None
    for pn, pfirst, plast, pgap in parts:
        if first is None:
            first = pfirst
        elif last is not None:
            step = int((pfirst - last).total_seconds())
            gap = step if gap is None or step > gap else gap
        if pgap is not None and (gap is None or pgap > gap):
            gap = pgap
        last = plast
        n += pn
    yield n, first, last, gap


def bike_start_gaps(trips: DataFrame, split_hot_keys: bool = True) -> DataFrame:
    schema = "bikeid bigint, trips bigint, first_start timestamp, last_start timestamp, longest_gap_s bigint"
    return reduce_groups(trips.where(F.col("starttime").isNotNull()), ["bikeid"], ["starttime"],
                         start_gaps, schema, merge=merge_start_gaps if split_hot_keys else None)


def word_totals(lines: DataFrame) -> DataFrame:
    """Lower-cased words (letters, digits, underscore, apostrophe) counted by folding ones with ``+``."""
    ones = lines.select(F.explode(regex_tokens("line", WORD_WITH_APOSTROPHE)).alias("_w")).select(
        F.lower("_w").alias("word"), F.lit(1).cast("bigint").alias("one"))
    return combine_reduce(ones, ["word"], "one", operator.add, "word string, count bigint")


def first_place(word, places: Iterator) -> Iterator[tuple]:
    """Reducer: a word's sorted (book, line, position) places -> (occurrences, first place)."""
    n, first = 0, None
    for place in places:
        if first is None:
            first = place
        n += 1
    yield (n, *first)


def merge_first_place(word, parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge of consecutive reducer outputs in place order: counts add, the first part's place wins."""
    n, first = 0, None
    for pn, *place in parts:
        if first is None:
            first = place
        n += pn
    yield (n, *first)


def word_first_occurrence(lines: DataFrame) -> DataFrame:
    schema = "word string, occurrences bigint, first_book bigint, first_line bigint, first_pos int"
    return line_words(lines).transform(
        lambda words: reduce_groups(words, ["word"], ["book_id", "line_no", "pos"], first_place, schema,
                                    merge=merge_first_place))


def user_flat_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_words(read_table(spark, data_dir, "book_lines", ["book_id", "line_no", "line"]))


def user_partition_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_scores(read_table(spark, data_dir, "sat_scores", ["dbn", "num_test_takers", "math_avg"]))


def user_group_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_start_gaps(read_table(spark, data_dir, "trips", ["bikeid", "starttime"]))


def word_first_occurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_first_occurrence(read_table(spark, data_dir, "book_lines", ["book_id", "line_no", "line"]))


def user_combine_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_totals(read_table(spark, data_dir, "book_lines", ["line"]))


USER_FLAT_MAP_SQL = """
WITH w AS (SELECT book_id, line_no, regexp_extract_all(line, '[A-Za-z'']+') AS ws FROM book_lines)
SELECT book_id, line_no, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, lower(unnest(ws)) AS word FROM w
"""

USER_PARTITION_MAP_SQL = """
SELECT dbn, CAST(num_test_takers AS BIGINT) AS num_test_takers, CAST(math_avg AS BIGINT) AS math_avg,
       CAST(num_test_takers AS BIGINT) * CAST(math_avg AS BIGINT) AS math_points
FROM sat_scores
WHERE regexp_full_match(num_test_takers, '[0-9]+') AND regexp_full_match(math_avg, '[0-9]+')
"""

USER_GROUP_REDUCE_SQL = """
WITH g AS (
  SELECT bikeid, starttime,
         epoch(starttime) - epoch(lag(starttime) OVER (PARTITION BY bikeid ORDER BY starttime)) AS gap
  FROM trips WHERE starttime IS NOT NULL
)
SELECT bikeid, count(*) AS trips, min(starttime) AS first_start, max(starttime) AS last_start,
       CAST(max(gap) AS BIGINT) AS longest_gap_s
FROM g GROUP BY bikeid
"""

WORD_FIRST_OCCURRENCE_SQL = f"""
WITH w AS ({USER_FLAT_MAP_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY book_id, line_no, pos) AS rn,
         count(*) OVER (PARTITION BY word) AS occurrences
  FROM w
)
SELECT word, occurrences, book_id AS first_book, line_no AS first_line, pos AS first_pos FROM r WHERE rn = 1
"""
