"""Contact ranks against the exact solution of their equations on small networks."""

import random

import numpy as np

from tallyflow.operators.pairs import link_ranks
from tallyflow.plans.mail import contact_rank


def solved(links):
    links = {(a, b) for a, b in links if a is not None and b is not None and a != b}
    ids = sorted({x for link in links for x in link})
    n = len(ids)
    step = np.zeros((n, n))
    for q, name in enumerate(ids):
        to = [ids.index(b) for a, b in links if a == name]
        step[to or slice(None), q] = 1 / (len(to) or n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def close(df, expected, error=1e-4):
    got = {row[0]: row[1] for row in df.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[name] - rank) <= error * rank for name, rank in expected.items())
    assert abs(sum(got.values()) - 1) < error


def test_ranks_solve_their_equations(spark):
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "a"), ("c", "c"), (None, "a"), ("d", None), ("lone", "end")]
    links += [(f"p{i}", "hub") for i in range(40)] + [("hub", "p0"), ("p1", "p2")]
    links += [(str(a), str(b)) for a, b in np.random.default_rng(3).integers(0, 30, (90, 2))]
    random.Random(1).shuffle(links)
    close(link_ranks(spark.createDataFrame(links, "a string, b string"), "a", "b", error=1e-2), solved(links), 1e-2)


def test_no_links_give_no_rows(spark):
    assert link_ranks(spark.createDataFrame([("a", "a")], "a string, b string"), "a", "b").count() == 0


def test_contacts_are_in_house_names(spark):
    # Addresses made up for this test.
    rows = [("ann.lee@corvane.example", "BO.RAY@corvane.example;x@mailhub.example"), ("ann.lee@corvane.example", None),
            ("bo.ray@corvane.example", "Ann.Lee@corvane.example;cy@corvane.example;"), ("cy@corvane.example", "cy@corvane.example")]
    headers = spark.createDataFrame(rows, "sender string, recipients string").selectExpr("current_timestamp() as sent_at", "*")
    close(contact_rank(headers), solved([("Ann Lee", "Bo Ray"), ("Bo Ray", "Ann Lee"), ("Bo Ray", "Cy")]))
