"""Column expressions on edge cases built here."""

from pyspark.sql import functions as F

from tallyflow.functions.codes import COUNTY_TO_BOROCODE, map_codes
from tallyflow.functions.parse import digits_or_null, house_number_parts, iso_date, number_label, side_of, slash_year
from tallyflow.functions.text import display_name, normalize_name, space_tokens, whitespace_tokens


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_date_is_strict(spark):
    got = _one(spark, ["2019-3-7", "2019-03-07", "2018-02-30", "19-03-07", "+2019-03-07", "2019-03-07\n", "", None,
                       "2019/03/07"], iso_date)
    assert [str(x) if x else None for x in got] == ["2019-03-07", "2019-03-07"] + [None] * 7


def test_slash_year_takes_third_field_before_a_comma(spark):
    got = _one(spark, ["06/14/2017", "06/14/2017,extra", "06/14", "06/14/17", "2017-06-14", None, "a/b/c"], slash_year)
    assert got == [2017, 2017, None, 17, None, None, None]


def test_house_numbers_and_sides(spark):
    values = ["1356", "012-045", "12-44", "12A", "", "1-", "-3", "N/A", None, "1/2"]
    parts = _one(spark, values, house_number_parts)
    assert parts == [[1356], [12, 45], [12, 44], None, None, None, None, None, None, None]
    sides = _one(spark, values, lambda c: side_of(house_number_parts(c)))
    assert sides == ["R", "L", "R", None, None, None, None, None, None, None]


def test_digits_and_labels(spark):
    # The last value is an Arabic-Indic digit three: a digit, but not an ASCII one.
    values = ["0123", "0xff", " 412", "1,200", "s", "", None, "\u0663"]
    assert _one(spark, values, digits_or_null) == [123, None, None, None, None, None, None, None]
    assert _one(spark, values, number_label) == ["Number"] + ["Not a number"] * 7


def test_normalize_name_collapses_unicode_space(spark):
    # Tabs, a no-break space, an em space and a carriage return all count as white space.
    got = _one(spark, ["  west\t 42 st\u00a0 ", "BROADWAY", "e\u2003 houston  st\r", None], normalize_name)
    assert got == ["WEST 42 ST", "BROADWAY", "E HOUSTON ST", None]


def test_tokenisers(spark):
    # A tab and a no-break space: white space for one tokeniser, not for the other.
    line = "  Don't\tstop  me\u00a0now "
    assert _one(spark, [line], whitespace_tokens) == [["Don't", "stop", "me", "now"]]
    assert _one(spark, [line], space_tokens) == [["Don't\tstop", "me\u00a0now"]]


def test_code_map_is_exact(spark):
    got = _one(spark, ["BX", "bx", "K", "BKLYN", "QUEEN", "XX", None], lambda c: map_codes(c, COUNTY_TO_BOROCODE))
    assert got == [2, None, 3, 3, 4, None, None]


def test_display_names(spark):
    domain = "@corvane.example"
    got = _one(spark, ["dana.k.reyes@corvane.example", "LEE.WU@corvane.example", "sam@corvane.example"],
               lambda c: display_name(c, domain))
    assert got == ["Dana K Reyes", "Lee Wu", "Sam"]
