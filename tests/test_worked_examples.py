"""Small inputs with answers worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F
from tallyflow.functions.text import display_name
from tallyflow.operators.keywords import keyword_phrases
from tallyflow.operators.ranges import trend_slope
from tallyflow.plans import  status

# Made up for the test: hyphens, quotes, and stopwords inside and at both ends of names.
PASSAGE = """The Lantern Museum of Odra stands on a quay by the river. Its founder was
Marta "Wren" Kowal, a sail-maker from the island of Brisk. In 1958 she
bought the Old Rope Works and moved a North-Baltic trawler inside. When
Tall Ships Week came to Odra in June, the Odra Evening Post called it "the
Cathedral of Rope." Her nephew Pavel Kowal now runs the Lantern Museum in
the winter and a ferry in summer."""

PASSAGE_PHRASES = ["Lantern Museum of Odra", "Marta Wren Kowal", "Old Rope Works", "North Baltic", "Tall Ships Week",
                   "Odra in June the Odra Evening Post", "Cathedral of Rope", "Pavel Kowal"]

# Status records made up for the test, and sale lines: customer, product, cost.
STATUS = ["11,12 : Delays", "H : Good Service", "K,P,V : Suspended", "31 : Delays", "W,X : Planned Work"]
SALES = [(7, "lamp", "20.50"), (7, "lamp", "20.50"), (8, "lamp", "19.00"), (8, "rope", "3.25"), (9, "sail", "140.00"),
         (9, "rope", "-3.25"), (None, "sail", "5.10")]


def test_passage_keywords_under_both_trimming_rules(spark):
    df = spark.createDataFrame([(PASSAGE,)], "text string")
    for trim, last in ((True, "Lantern Museum"), (False, "Lantern Museum in the")):
        assert df.select(keyword_phrases("text", trim_trailing=trim)).first()[0] == [*PASSAGE_PHRASES, last]


def test_trailing_stopwords(spark):
    df = spark.createDataFrame([("Brisk in winter",), ("The Quiet Harbour",), ("",)], "text string")
    trimmed = [r[0] for r in df.select(keyword_phrases("text")).collect()]
    coded = [r[0] for r in df.select(keyword_phrases("text", trim_trailing=False)).collect()]
    assert trimmed == [[], ["Quiet Harbour"], []]
    assert coded == [["Brisk in"], ["Quiet Harbour"], []]


def test_status_list(spark):
    df = spark.createDataFrame(list(enumerate(STATUS, start=1)), "status_id long, value string")
    delayed = [r["item"] for r in status.delayed_items(df).collect()]
    assert delayed == ["11", "12", "31"]
    entries = [r["entry"] for r in status.expand_status_items(df).collect()]
    assert len(entries) == 9 and entries[:3] == ["11 : Delays", "12 : Delays", "H : Good Service"]


def test_slope_cases(spark):
    years = [2015, 2016, 2017, 2018, 2019]
    cases = [((3, 1, 4, 1, 5), 0.4), ((0, 0, 7, 0, 0), 0.0), ((10, 8, 6, 4, 2), -2.0),
             ((0, 5, 0, 0, 0), -0.5), ((1, 1, 1, 1, 6), 1.0)]
    df = spark.createDataFrame([c for c, _ in cases], ", ".join(f"c{y} bigint" for y in years))
    got = [r[0] for r in df.select(trend_slope([f"c{y}" for y in years], years)).collect()]
    assert [round(g, 9) for g in got] == [s for _, s in cases]


def test_display_names_from_addresses(spark):
    # Names invented for the test, with one, two and three dotted parts.
    domain = "@corvane.example"
    df = spark.createDataFrame([(f"ilse.varga{domain}",), (f"tam.b.okoro{domain}",), (f"runa{domain}",)], "a string")
    assert [r[0] for r in df.select(display_name("a", domain)).collect()] == ["Ilse Varga", "Tam B Okoro", "Runa"]
