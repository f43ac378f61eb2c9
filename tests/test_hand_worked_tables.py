"""A few rows for each table query, with the answers worked out by hand from its rules.

All people, schools, streets, stations and complaints are made up for the tests.
"""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tallyflow.plans import books, complaints, mail, segments, stations, status, tickets, trips
from tallyflow.sources.tables import read_table


def rows_of(df):
    """All rows as sorted tuples, lists as tuples, floats rounded."""
    def plain(value):
        if isinstance(value, list):
            return tuple(map(plain, value))
        return round(value, 9) if isinstance(value, float) else value
    return sorted((tuple(map(plain, row)) for row in df.collect()), key=repr)


def same(df, expected):
    assert rows_of(df) == sorted(expected, key=repr)


# ---- mail -------------------------------------------------------------------

HOUSE = "@corvane.example"
MAIL = [(1, f"ana.b.ruiz{HOUSE}", f"tom.hale{HOUSE};kim{HOUSE}"), (2, f"tom.hale{HOUSE}", f"x@mailhub.example;ANA.b.ruiz{HOUSE};"),
        (3, f"kim{HOUSE}", f"tom.hale{HOUSE};kim{HOUSE}"), (4, f"tom.hale{HOUSE}", f"kim{HOUSE}"), (4, f"tom.hale{HOUSE}", f"kim{HOUSE}"),
        (5, "x@mailhub.example", f"kim{HOUSE}"), (6, f"kim{HOUSE}", None), (7, f"lee{HOUSE.upper()}", f"kim{HOUSE}"),
        (8, f"ana.b.ruiz{HOUSE}", f"pat{HOUSE}")]


@pytest.fixture(scope="module")
def headers(spark):
    return spark.createDataFrame([(datetime(2001, 1, day), *rest) for day, *rest in MAIL], "sent_at timestamp, sender string, recipients string")


def test_mail_edges(headers):
    found = headers.transform(mail.mail_edges).selectExpr("day(sent_at)", "recipient", "position", "sender_name", "recipient_name")
    ana, tom, kim = "Ana B Ruiz", "Tom Hale", "Kim"
    same(found, [(1, f"tom.hale{HOUSE}", 1, ana, tom), (1, f"kim{HOUSE}", 2, ana, kim), (2, f"ANA.b.ruiz{HOUSE}", 2, tom, ana),
                 (3, f"tom.hale{HOUSE}", 1, kim, tom), (3, f"kim{HOUSE}", 2, kim, kim), (4, f"kim{HOUSE}", 1, tom, kim),
                 (4, f"kim{HOUSE}", 1, tom, kim), (8, f"pat{HOUSE}", 1, ana, "Pat")])


def test_contacts_and_triangles(headers):
    reciprocal = [("reciprocal", "Ana B Ruiz", "Tom Hale", "Ana B Ruiz : Tom Hale"), ("reciprocal", "Kim", "Tom Hale", "Kim : Tom Hale")]
    same(mail.contact_relations(headers), [*reciprocal, ("directed", "Ana B Ruiz", "Kim", "Ana B Ruiz : Kim"), ("directed", "Ana B Ruiz", "Pat", "Ana B Ruiz : Pat")])
    same(mail.contact_relations(headers, include_directed=False), reciprocal)
    same(mail.contact_triangles(headers), [("Ana B Ruiz", 1, 0, None), ("Kim", 1, 0, None), ("Tom Hale", 2, 0, 0.0)])
    answer = headers.limit(1).selectExpr("sent_at", f"'kim{HOUSE}' AS sender", f"'ana.b.ruiz{HOUSE}' AS recipients")
    same(mail.contact_triangles(headers.union(answer)), [("Ana B Ruiz", 2, 1, 1.0), ("Kim", 2, 1, 1.0), ("Tom Hale", 2, 1, 1.0)])


def test_display_name_collisions(headers):
    same(mail.display_name_collisions(headers), [("Ana B Ruiz", (f"ANA.b.ruiz{HOUSE}", f"ana.b.ruiz{HOUSE}"), 2)])


# ---- schools ----------------------------------------------------------------

SAT = [("a", "Elm Sch  of Art", "10", "400", "500", "450"), ("b", "Oak School,", "30", "410", "401", " 412"), ("c", "Fir", "s", "s", "s", "s"),
       ("d", "Ash", "0", "1", "700", "2"), ("e", "Yew", "5", "9", "300", "9")]
DIRECTORY = [("a", "ELM School of Arts", "Bronx", "501", "B1, B2, B1", "A, C to Kelvo St ; 7"), ("b", "oak school", "Bronx", "600", "B2", "A, C to Kelvo St;7"),
             ("c", "Fir", "Bronx", "900", None, "N/A"), ("d", "Ash", "Queens", "1000", "N/A", None), ("e", "Yew", "Queens", "500", "B2,B3", "7"),
             ("f", "Box", "Queens", "1,200", "B9", "7")]


@pytest.fixture(scope="module")
def school_tables(spark):
    return (spark.createDataFrame(SAT, "dbn string, school_name string, num_test_takers string, reading_avg string, math_avg string, writing_avg string"),
            spark.createDataFrame(DIRECTORY, "dbn string, school_name string, boro string, total_students string, bus string, subway string"))


# ---- tickets and streets ----------------------------------------------------

TICKETS = [(1, "01/02/2015", "MN", " Main\t st ", "11"), (2, "01/02/2015", "NY", "MAIN ST", "11"), (3, "13/45/2019", "NY", "main st", "12"),
           (4, "x/y/2017,z", "K", "Bay Rd", "10-3"), (5, "01/01/2016", "Q", "Lost Way", "5"), (6, "01/01/2014", "Q", "Lost Way", "5"),
           (7, "01/01/2016", "NJ", "Main St", "7"), (8, "01/01/2016", "NY", "Main St", "7A"), (9, None, "NY", "Main St", "7"), (10, "01/01/2018", "NY", "Mian St", "9"),
           (11, "01/01/2018", "NY", "main st", "99"), (12, "01/01/2018", None, "Main St", "9")]
# Main St 1-19 and 2-18 as segment 7, again from 11 as segment 5; Bay Rd with hyphens as segment 9; no usable bounds for 8.
STREETS = [(7, "Main  St", "MAIN ST", 1, "1", "19", "2", "18"), (5, "Main St", None, 1, "11", "15", "40", "42"), (9, None, "bay rd", 3, "10-1", "10-9", "10-2", "10-8"),
           (8, "Main St", None, 1, "12A", "19", None, "60"), (None, "Main St", None, 1, "1", "999", "2", "998")]


@pytest.fixture(scope="module")
def city(spark):
    return (spark.createDataFrame(TICKETS, "summons_number long, issue_date string, violation_county string, street_name string, house_number string"),
            spark.createDataFrame(STREETS, "physical_id long, full_stree string, st_label string, borocode int, l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string"))


def test_ticket_counts(city):
    found, _ = city
    # Kept: 1, 2, 3, 4, 5, 10, 11.
    same(tickets.street_year_trend(found), [("MAIN ST", 1, 2, 0, 0, 1, 1, -0.1), ("BAY RD", 3, 0, 0, 1, 0, 0, 0.0), ("LOST WAY", 4, 0, 1, 0, 0, 0, -0.1),
                                            ("MIAN ST", 1, 0, 0, 0, 1, 0, 0.1)])
    same(tickets.borough_year_pivot(found), [(1, 2, 0, 0, 2, 1, 5), (3, 0, 0, 1, 0, 0, 1), (4, 0, 1, 0, 0, 0, 1)])


def test_ticket_audits(city):
    found, _ = city
    same(tickets.county_code_audit(found), [("MN", 1, 1), ("NY", 6, 1), ("K", 1, 3), ("Q", 2, 4), ("NJ", 1, None), (None, 1, None)])
    same(tickets.house_number_audit(found), [("11", True, (11,), "L", 2), ("12", True, (12,), "R", 1), ("10-3", True, (10, 3), "L", 1), ("5", True, (5,), "L", 2),
                                             ("7", True, (7,), "L", 2), ("7A", False, None, None, 1), ("9", True, (9,), "L", 2), ("99", True, (99,), "L", 1)])
    same(tickets.street_name_variants(found), [("MAIN ST", 4, 8), ("BAY RD", 1, 1), ("LOST WAY", 1, 2), ("MIAN ST", 1, 1)])


def test_street_sides(city):
    same(segments.centerline_sides(city[1]), [
        (7, "MAIN ST", 1, "L", (1,), (19,)), (7, "MAIN ST", 1, "R", (2,), (18,)), (5, "MAIN ST", 1, "L", (11,), (15,)), (5, "MAIN ST", 1, "R", (40,), (42,)),
        (9, "BAY RD", 3, "L", (10, 1), (10, 9)), (9, "BAY RD", 3, "R", (10, 2), (10, 8))])


def test_tickets_on_segments(city):
    # House 11 lies on 5 and 7: the smaller counts. 12 lies on 7, 10-3 on 9, 99 on none.
    counts = {(5, 2015): 2, (7, 2019): 1, (9, 2017): 1}
    same(segments.segment_year_counts(*city), [(i, year, counts.get((i, year), 0)) for i in (5, 7, 8, 9) for year in range(2015, 2020)])
    # Segment 8's right side is open below and ends at 60; its left side has a bad bound. So 12 stays on 7.
    same(segments.segment_violation_trend(*city, bounds="open"), [(5, 2, 0, 0, 0, 0, -0.4), (7, 0, 0, 0, 0, 1, 0.2), (8, 0, 0, 0, 0, 0, 0.0), (9, 0, 0, 1, 0, 0, 0.0)])
    # As coded: 1 and 2 are one address and count for both segments, twice for 7, whose names are equal; K goes nowhere.
    same(segments.segment_violation_trend_coded(*city), [(5, 1, 0, 0, 0, 0, -0.2), (7, 2, 0, 0, 0, 2, 0.0), (8, 0, 0, 0, 0, 0, 0.0), (9, 0, 0, 0, 0, 0, 0.0)])


def test_unplaced_tickets_and_repairs(city):
    same(segments.unplaced_tickets(*city), [("MAIN ST", 1, 4, 1, True), ("LOST WAY", 4, 1, 1, False), ("MIAN ST", 1, 1, 1, False)])
    same(segments.street_name_repairs(*city), [("LOST WAY", 4, 1, None, None), ("MIAN ST", 1, 1, "MAIN ST", 2)])


# ---- bikes ------------------------------------------------------------------

def at(minute, hour=8):
    return datetime(2019, 6, 3, hour, minute)


# bike, start, stop, from, to, user type, gender; 3 June 2019 is a Monday.
TRIPS = [(1, at(0), at(9), "Elm", "Oak", "Subscriber", 1), (1, at(10), at(20), "Oak", "Elm", "Subscriber", 1), (1, at(30), at(40), "Oak", "Oak", "Customer", 1),
         (1, at(30), at(40), "Oak", "Oak", "Customer", 1), (2, at(0, 9), at(5, 9), "Elm", None, "Subscriber", 0), (2, at(7, 9), at(8, 9), "Fir", "Elm", None, 2)]
STATIONS = {"Elm": 10, "Oak": 20, "Fir": 30, None: None}


@pytest.fixture(scope="module")
def rides(spark):
    rows = [(bike, start, stop, STATIONS[a], a, STATIONS[b], b, user, gender) for bike, start, stop, a, b, user, gender in TRIPS]
    return spark.createDataFrame(rows, "bikeid long, starttime timestamp, stoptime timestamp, start_station_id long, start_station_name string, "
                                       "end_station_id long, end_station_name string, usertype string, gender int")


def test_stations(rides):
    same(stations.station_pair_trips(rides), [("Elm", "Oak", 2), ("Oak", "Oak", 2), ("Elm", "Fir", 1)])
    same(stations.busy_stations(rides, above=3), [("Elm", 4), ("Oak", 6)])
    same(stations.busy_stations(rides, above=4), [("Oak", 6)])
    same(stations.top_subscriber_station_by_gender(rides), [("Male", "Elm", 1), ("Unknown", "Elm", 1)])


def test_trips_by_weekday_and_moves(rides):
    same(trips.trips_by_weekday_hour(rides), [(0, 8, 4), (0, 9, 2)])
    # Bike 1 ended at Elm and next starts at Oak; bike 2's first end is unknown.
    same(trips.bike_moves(rides), [(10, 20, 1, 1)])


def test_dock_log_trips(spark):
    log = [(1, 0, 10, "undock"), (1, 5, 30, "dock"), (1, 5, 20, "dock"), (1, 5, 20, "undock"), (1, 6, 20, "undock"), (1, 9, 40, "dock"), (1, 9, 40, "dock"),
           (2, 1, 10, "undock"), (2, 2, 10, "Dock"), (3, 4, 10, "dock")]
    events = spark.createDataFrame([(bike, at(minute), station, event) for bike, minute, station, event in log], "bikeid long, time timestamp, station_id long, event string")
    same(trips.dock_log_trips(events), [(1, at(0), 10, at(5), 20), (1, at(5), 20, None, None), (1, at(6), 20, at(9), 40), (2, at(1), 10, None, None)])


# ---- status feed ------------------------------------------------------------

@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_delay_spells_are_the_same_for_any_block_size(spark, table_dir):
    feed = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], table_dir), "service_status")
    whole = rows_of(status.line_delay_spells(feed, block_days=100_000))
    assert whole
    for days in (1, 2, 7):
        assert rows_of(status.line_delay_spells(feed, block_days=days)) == whole


def test_delay_spells_and_counts(spark):
    posts = [(1, at(0), "4, 5,4 : Delays"), (2, at(5), "4 : Big Delays "), (3, at(7), "4 : delays"), (4, at(7), "5 : Good Service"), (5, at(9), "4 : Delays"),
             (6, at(9), "4 : Good Service"), (7, at(11), "4 : Delays"), (8, at(12), "4 Delays"), (9, at(13), "4 : Delays : Delays"), (10, at(14), None)]
    feed = spark.createDataFrame(posts, "status_id long, posted_at timestamp, value string")
    same(status.line_delay_spells(feed), [("4", at(0), at(7), 2), ("4", at(11), None, 1), ("5", at(0), at(7), 1)])
    same(status.status_item_counts(feed), [("4", "Delays", 4), ("5", "Delays", 1), ("4", "Big Delays", 1), ("4", "delays", 1), ("5", "Good Service", 1), ("4", "Good Service", 1)])


# ---- sales, complaints, books -----------------------------------------------


def test_complaint_tops_and_words(spark):
    rows = [("2019-3-7", "Loan", "Zed", "Don't PAY, don't"), ("2019-03-08", "loan", "Abe", "pay_me ÉTÉ"), ("2019-03-09", "LOAN", "Zed", None),
            ("2019-03-09", "loan", "Abe", None), ("2019-13-09", "card", "Abe", "pay"), ("2018-01-01", "card", "zed", "été"), ("2018-01-01", None, "zed", "pay")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "complaint_id long, date_received string, product string, company string, consumer_narrative string")
    same(complaints.complaint_top_company(table), [("loan", 2019, "Abe", 2, 4), ("card", 2018, "zed", 1, 1)])
    # Two loan and two card narratives.
    same(complaints.telling_words(table), [("loan", "don't", 1, 2.0), ("loan", "pay", 1, 1.0), ("card", "pay", 1, 1.0), ("loan", "pay_me", 1, 2.0),
                                           ("loan", "été", 1, 1.0), ("card", "été", 1, 1.0)])


def test_book_words(spark):
    text = ["  The the\tend.\r", "", "Don't  stop's 12_a", "É é the"]
    lines = spark.createDataFrame([(1, i, line) for i, line in enumerate(text, 1)], "book_id long, line_no long, line string")
    same(books.word_counts_space(lines), [("The", 1), ("the\tend.", 1), ("Don't", 1), ("stop's", 1), ("12_a", 1), ("É é", 1), ("the", 1)])
    same(books.word_counts_whitespace(lines), [("the", 3), ("end.", 1), ("don't", 1), ("stop's", 1), ("12_a", 1), ("é", 2)])
    same(books.word_counts_regex(lines), [("the", 3), ("end", 1), ("don't", 1), ("stop's", 1), ("12_a", 1), ("é", 2)])
    same(books.most_used_word(books.word_counts_regex(lines)), [(3, "the")])
    same(books.most_used_word(books.word_counts_regex(lines.where("line_no = 3"))), [(1, "stop's")])
    same(books.text_totals(lines), [("chars", 15 + 18 + 7), ("words", 9), ("lines", 4)])
    same(books.line_token_profile(lines), [(1, 1, 15, 3, 3), (1, 2, 0, 0, 0), (1, 3, 18, 3, 3), (1, 4, 7, 3, 3)])
