"""Small hand-worked baskets, reviews and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import baskets, complaints, dashboard, reports
from marketlens.operators.status_history import status_periods, statuses_at
from marketlens.sources.schemas import RAW_SCHEMAS


def test_pairs_count_each_basket_once(spark):
    # made-up baskets: "m" lies in every one, and is bought twice in o1
    held = {"o1": "mma", "o2": "mab", "o3": "m", "o4": "mB"}
    lines = [(o, i, p, "s", None, Decimal(1), None) for o, ps in held.items() for i, p in enumerate(ps)]
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in
           baskets.products_bought_together(spark.createDataFrame(lines, RAW_SCHEMAS["order_lines"])).collect()}
    assert got == {("a", "m"): (2, 2, 4, 1.0), ("a", "b"): (1, 2, 1, 2.0), ("b", "m"): (1, 1, 4, 1.0), ("B", "m"): (1, 1, 4, 1.0)}


def test_words_keep_accents_and_count_once_per_review(spark):
    # made-up reviews
    rows = [(1, "Não!", "não veio 2x\r\nruim"), (2, None, "RUIM\U0001f600ruim"), (5, None, "veio"), (4, "12 !", None), (3, "ruim", None), (1, None, None)]
    df = spark.createDataFrame([(str(i), "o", s, t, m, None, None) for i, (s, t, m) in enumerate(rows)], RAW_SCHEMAS["order_reviews"])
    got = {r.word: (r.nb_bad, r.nb_good, r.lift) for r in complaints.complaint_words(df).collect()}
    assert got == {"não": (1, 0, None), "veio": (1, 1, 0.5), "ruim": (2, 0, None), "x": (1, 0, None)}


def test_returning_status_opens_a_new_period(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    orders = spark.createDataFrame([("o1", "c", "shipped", *[None] * 5), ("o2", "c", "created", *[None] * 5)], RAW_SCHEMAS["shop_orders"])
    # made-up reports: one confirms, one arrives twice, two share a time, one belongs to no order
    reports_ = [(1, "o1", "shipped", day(1)), (3, "o1", "delivered", day(2)), (2, "o1", "canceled", day(2)),
                (4, "o1", "shipped", day(5)), (4, "o1", "shipped", day(5)), (5, "o9", "shipped", day(1))]
    history = status_periods(orders, spark.createDataFrame(reports_, RAW_SCHEMAS["order_updates"]))
    got = sorted(tuple(r) for r in history.where("order_id = 'o1'").collect())
    assert [r[1:3] for r in got] == [(1, "shipped"), (2, "canceled"), (3, "delivered"), (4, "shipped")]
    assert [r[3:] for r in got] == [(None, day(2), False), (day(2), day(2), False), (day(2), day(5), False), (day(5), None, True)]
    assert history.where("order_id != 'o1'").count() == 1
    assert {r.order_id: r.order_status for r in statuses_at(history, day(3)).collect()} == {"o1": "delivered", "o2": "created"}


FACTS = "order_id string, customer_id string, order_status string, order_purchased_at timestamp_ntz, total_payment_value decimal(22,2)"
PEOPLE = "customer_id string, customer_unique_id string, customer_city string, customer_state string"


@pytest.fixture
def shop(spark):
    """Made-up orders: one person buys twice, moves and cancels one order; another buys once; the third pays nothing."""
    at = lambda d: dt.datetime(2018, 1, d)
    facts = spark.createDataFrame([("o1", "c1", "delivered", at(1), Decimal(30)), ("o2", "c2", "canceled", at(2), Decimal(10)),
                                   ("o3", "c3", "delivered", at(3), Decimal(20)), ("o4", "c4", "created", at(4), Decimal(0))], FACTS)
    people = spark.createDataFrame([("c1", "ann", "x", "AA"), ("c2", "ann", "y", "BB"), ("c3", "bob", "x", "AA"), ("c4", "cat", "x", None)], PEOPLE)
    return facts, people


def test_revenue_by_customer_type(shop):
    facts, people = shop
    got = {r.customer_type: r.asDict() for r in reports.revenue_by_customer_type(people, facts).collect()}
    assert (got["returning"]["nb_customers"], got["returning"]["revenue"]) == (1, 40.0)
    assert (got["one_time"]["nb_customers"], got["one_time"]["revenue"]) == (2, 20.0)


def test_top_customers(shop):
    facts, people = shop
    got = [(r.customer_unique_id, r.nb_orders, r.revenue) for r in reports.top_customers(people, facts, 2).collect()]
    assert got == [("ann", 2, 40.0), ("bob", 1, 20.0)]


def test_top_sellers(spark):
    # made-up lines: seller s1 sells two lines of one late order and one of a cancelled order, s2 one punctual line
    sellers = spark.createDataFrame([("s1", "x", "AA"), ("s2", "y", "BB")], "seller_id string, seller_city string, seller_state string")
    lines = spark.createDataFrame([("o1", "s1", Decimal(5)), ("o1", "s1", Decimal(5)), ("o2", "s1", Decimal(7)), ("o3", "s2", Decimal(9))],
                                  "order_id string, seller_id string, price decimal(12,2)").selectExpr("*", "price * 0 AS freight_value")
    orders = spark.createDataFrame([("o1", "delivered", True), ("o2", "canceled", None), ("o3", "delivered", False)],
                                   "order_id string, order_status string, is_late_delivery boolean")
    expected = [("s1", "AA", 2, 17.0, 100.0), ("s2", "BB", 1, 9.0, 0.0)]
    assert [tuple(r) for r in reports.top_sellers(sellers, lines, orders).collect()] == expected
    assert [tuple(r) for r in dashboard.seller_leaderboard(sellers, lines, orders, 1).collect()] == expected[:1]


def test_category_score_is_the_mean_over_items(spark):
    # made-up items: two of an order scored 2, one of an order scored 5 and one without a review
    items = spark.createDataFrame([("o1", "p", "delivered", True), ("o1", "p", "delivered", True), ("o2", "p", "delivered", False),
                                   ("o3", "p", "delivered", False), ("o4", "p", "canceled", None)],
                                  "order_id string, product_id string, order_status string, is_late_delivery boolean")
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    scores = spark.createDataFrame([("o1", 2.0, 1), ("o2", 5.0, 1), ("o4", 1.0, 1)], "order_id string, avg_review_score double, nb_reviews long")
    expected = [("toys", 3, 66.67, 3.0)]
    assert [tuple(r) for r in reports.category_delivery(items, products, scores, 2).collect()] == expected
    assert [tuple(r) for r in dashboard.category_delivery_all(items, products, scores, 2).collect()] == expected
