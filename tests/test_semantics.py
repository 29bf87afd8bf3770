"""Small hand-built cases for the rules that are easy to get wrong.

Every frame here is made up for the test; ids are short stand-ins for the
32-character hex ids of real data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from marketlens.functions.expressions import round2
from marketlens.functions.labels import abbreviate, category_label, code_label
from marketlens.operators import dashboard, marts, staging
from marketlens.sources.schemas import RAW_SCHEMAS

T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def order(order_id, purchased, approved=None, carrier=None, delivered=None, estimated=None,
          status="delivered", customer_id=None):
    return (order_id, customer_id or f"c{order_id}", status, purchased, approved, carrier,
            delivered, estimated)


def test_date_flags(spark):
    rows = [
        order("late_noon", T(2018, 1, 1), delivered=T(2018, 1, 10, 12), estimated=T(2018, 1, 10)),
        order("on_time", T(2018, 1, 1), delivered=T(2018, 1, 10), estimated=T(2018, 1, 10)),
        order("no_estimate", T(2018, 1, 1), delivered=T(2018, 1, 5)),
        order("undelivered", T(2018, 1, 1), estimated=T(2018, 1, 10), status="shipped"),
        order("before_purchase", T(2018, 1, 5), delivered=T(2018, 1, 4)),
        order("approved_early", T(2018, 1, 5), approved=T(2018, 1, 4)),
        order("approved_after_delivery", T(2018, 1, 1), approved=T(2018, 1, 6), delivered=T(2018, 1, 5)),
        order("carrier_only", T(2018, 1, 5), carrier=T(2018, 1, 1), status="shipped"),
        order("all_null", T(2018, 1, 5), status="created"),
    ]
    out = {r.order_id: r for r in staging.stg_orders(frame(spark, "shop_orders", rows)).collect()}
    assert out["late_noon"].is_late_delivery is True
    assert out["on_time"].is_late_delivery is False
    assert out["no_estimate"].is_late_delivery is False
    assert out["undelivered"].is_late_delivery is None
    assert out["before_purchase"].has_date_anomaly is True
    assert out["approved_early"].has_date_anomaly is True
    assert out["approved_after_delivery"].has_date_anomaly is True
    assert out["carrier_only"].has_date_anomaly is False
    assert out["all_null"].has_date_anomaly is False
    assert all(r.has_date_anomaly is not None for r in out.values())


def test_delivery_days_count_midnights(spark):
    rows = [order("a", T(2018, 1, 1, 23), delivered=T(2018, 1, 2, 1)),
            order("b", T(2018, 1, 3, 10), delivered=T(2018, 1, 1, 9)),
            order("c", T(2018, 1, 3, 10), status="shipped")]
    o = staging.stg_orders(frame(spark, "shop_orders", rows))
    empty_items = staging.stg_order_items(frame(spark, "order_lines", []))
    empty_pay = staging.stg_payments(frame(spark, "order_payments", []))
    empty_rev = staging.stg_reviews(frame(spark, "order_reviews", []))
    f = {r.order_id: r for r in marts.fct_orders(o, empty_items, empty_pay, empty_rev).collect()}
    assert f["a"].delivery_days == 1
    assert f["b"].delivery_days == -2
    assert f["c"].delivery_days is None
    assert f["a"].nb_items == 0 and f["a"].total_payment_value == Decimal("0.00")
    assert f["a"].avg_review_score is None and f["a"].nb_reviews == 0


def test_children_never_multiply(spark):
    o = staging.stg_orders(frame(spark, "shop_orders", [order("o1", T(2018, 1, 1))]))
    items = staging.stg_order_items(frame(spark, "order_lines", [
        ("o1", 1, "p1", "s1", None, Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "p1", "s1", None, Decimal("10.00"), Decimal("1.00"))]))
    pays = staging.stg_payments(frame(spark, "order_payments", [
        ("o1", 1, "credit_card", 1, Decimal("15.00")), ("o1", 2, "voucher", 1, Decimal("7.00")),
        ("o1", 3, "voucher", 1, Decimal("0.00"))]))
    revs = staging.stg_reviews(frame(spark, "order_reviews", [
        ("r1", "o1", 5, None, None, None, None), ("r2", "o1", 2, None, None, None, None)]))
    row = marts.fct_orders(o, items, pays, revs).collect()[0]
    assert (row.nb_items, row.total_items_price, row.total_freight_value) == (2, Decimal("20.00"), Decimal("2.00"))
    assert (row.nb_payments, row.total_payment_value) == (3, Decimal("22.00"))
    assert (row.nb_reviews, row.avg_review_score) == (2, 3.5)


def test_zero_value_voucher_flag(spark):
    rows = [("o", 1, "voucher", 1, Decimal("0.00")), ("o", 2, "not_defined", 0, Decimal("0.00")),
            ("o", 3, "voucher", 1, Decimal("5.00")), ("o", 4, None, 1, Decimal("0.00")),
            ("o", 5, "voucher", 1, None), ("o", 6, "Voucher", 1, Decimal("0.00"))]
    out = {r.payment_sequential: r.is_zero_value_voucher
           for r in staging.stg_payments(frame(spark, "order_payments", rows)).collect()}
    assert out == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_translation_is_exact_and_keeps_unknown(spark):
    products = frame(spark, "catalog_products", [
        ("p1", "beleza_saude", 1, 1, 1, 1, 1, 1, 1), ("p2", "Beleza_saude", 1, 1, 1, 1, 1, 1, 1),
        ("p3", None, None, None, None, 1, 1, 1, 1), ("p4", "pc_gamer", 1, 1, 1, 1, 1, 1, 1)])
    tr = frame(spark, "category_translation", [("beleza_saude", "health_beauty")])
    out = {r.product_id: r.product_category_name
           for r in staging.stg_products(products, tr).collect()}
    assert out == {"p1": "health_beauty", "p2": "Beleza_saude", "p3": None, "p4": "pc_gamer"}


def test_geolocation_distinct_keeps_spellings_and_nulls(spark):
    rows = [("01001", 1.5, 2.5, "sao paulo", "SP"), ("01001", 1.5, 2.5, "sao paulo", "SP"),
            ("01001", 1.5, 2.5, "são paulo", "SP"), ("01001", 1.5, 2.5, "sao paulo ", "SP"),
            ("01001", None, None, None, "SP"), ("01001", None, None, None, "SP")]
    assert staging.stg_geolocation(frame(spark, "geo_points", rows)).count() == 4


def test_latest_city_and_state_chosen_separately(spark):
    customers = frame(spark, "shop_customers", [
        ("c1", "u1", "01000", "old town", "SP"),
        ("c2", "u1", "02000", None, "RJ"),
        ("c3", "u1", "03000", "tie low", None),
        ("c4", "u1", "03000", "tie high", None),
        ("c5", "u2", "04000", None, None),
        ("c6", "u3", "05000", "nowhere", "MG")])
    orders = frame(spark, "shop_orders", [
        order("o1", T(2018, 1, 1), customer_id="c1"),
        order("o2", T(2018, 2, 1), customer_id="c2"),
        order("o3", T(2018, 1, 15), customer_id="c3"),
        order("o4", T(2018, 1, 15), customer_id="c4"),
        order("o5", T(2018, 1, 1), customer_id="c5")])
    dim = {r.customer_unique_id: r for r in marts.dim_customers(
        staging.stg_customers(customers), staging.stg_orders(orders)).collect()}
    assert set(dim) == {"u1", "u2"}
    assert dim["u1"].customer_city == "tie high"
    assert dim["u1"].customer_state == "RJ"
    assert (dim["u1"].nb_orders, dim["u1"].customer_type) == (4, "returning")
    assert (dim["u2"].customer_city, dim["u2"].customer_state, dim["u2"].customer_type) == (None, None, "one_time")
    assert dim["u1"].first_order_at == T(2018, 1, 1) and dim["u1"].last_order_at == T(2018, 2, 1)


@pytest.mark.parametrize("value,expected", [(1.005, 1.01), (2.675, 2.68), (0.125, 0.13),
                                            (-0.125, -0.13), (12.345, 12.35), (None, None)])
def test_round2_half_away_from_zero(spark, value, expected):
    df = spark.createDataFrame([Row(x=value)], "x double")
    assert df.select(round2("x").alias("r")).collect()[0].r == expected


def test_labels(spark):
    df = spark.createDataFrame([("party_SUPPLIES",), ("health_beauty",), (None,), ("élan_vital",)], "c string")
    out = {r.c: r.label for r in df.select("c", category_label("c", {"health_beauty": "Santé"}).alias("label")).collect()}
    assert out == {"party_SUPPLIES": "Party supplies", "health_beauty": "Santé", None: None,
                   "élan_vital": "Élan vital"}
    codes = spark.createDataFrame([("delivered",), ("lost",), (None,)], "s string")
    keep = {r.s: r.l for r in codes.select("s", code_label("s", {"delivered": "Livrée"}).alias("l")).collect()}
    drop = {r.s: r.l for r in codes.select("s", code_label("s", {"delivered": "Livrée"}, False).alias("l")).collect()}
    assert keep == {"delivered": "Livrée", "lost": "lost", None: None}
    assert drop == {"delivered": "Livrée", "lost": None, None: None}
    ids = spark.createDataFrame([("0123456789abcdef",), ("abc",), (None,)], "i string")
    assert [r.a for r in ids.select(abbreviate("i").alias("a")).collect()] == ["01234567…", "abc…", None]


def test_empty_period_gives_zero_and_nulls(spark):
    o = staging.stg_orders(frame(spark, "shop_orders", [order("o1", T(2018, 1, 1))]))
    empty = {n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in ("order_lines", "order_payments", "order_reviews")}
    fct = marts.fct_orders(o, staging.stg_order_items(empty["order_lines"]),
                           staging.stg_payments(empty["order_payments"]),
                           staging.stg_reviews(empty["order_reviews"]))
    customers = staging.stg_customers(frame(spark, "shop_customers", [("co1", "u1", "1", "x", "SP")]))
    flt = dashboard.PageFilter.of("2019-01-01", "2019-12-31")
    assert tuple(dashboard.overview_kpis(fct, customers, flt).collect()[0]) == (0, None, None, None)
    assert dashboard.loyalty_segments(customers, fct, flt).count() == 0
    one_day = dashboard.PageFilter.of("2018-01-01", "2018-01-01")
    assert dashboard.filter_orders(fct, customers, one_day).count() == 1


def test_whole_end_day_counts(spark):
    rows = [order("in", T(2018, 8, 31, 23, 59, 59)), order("out", T(2018, 9, 1)),
            order("start", T(2017, 1, 1)), order("before", T(2016, 12, 31, 23, 59, 59))]
    o = staging.stg_orders(frame(spark, "shop_orders", rows))
    kept = {r.order_id for r in o.where(dashboard.PageFilter().period()).collect()}
    assert kept == {"in", "start"}


def test_state_filter_uses_order_time_state(spark):
    customers = staging.stg_customers(frame(spark, "shop_customers", [
        ("c1", "u1", "1", "a", "SP"), ("c2", "u1", "2", "b", "RJ")]))
    orders = staging.stg_orders(frame(spark, "shop_orders", [
        order("o1", T(2018, 1, 1), customer_id="c1"), order("o2", T(2018, 2, 1), customer_id="c2")]))
    empty = {n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in ("order_lines", "order_payments", "order_reviews")}
    fct = marts.fct_orders(orders, staging.stg_order_items(empty["order_lines"]),
                           staging.stg_payments(empty["order_payments"]),
                           staging.stg_reviews(empty["order_reviews"]))
    flt = dashboard.PageFilter.of("2017-01-01", "2018-08-31", ["SP"])
    assert [r.order_id for r in dashboard.filter_orders(fct, customers, flt).collect()] == ["o1"]
    top = dashboard.top_customers_filtered(customers, fct, flt).collect()
    # lifetime figures: two orders, latest state RJ, although only the SP order is in the filter
    assert [tuple(r) for r in top] == [(2, "RJ", 0.0)]


def test_period_bounds_ignore_time_zones(spark):
    rows = [order("in", T(2018, 8, 31, 23, 59, 59)), order("out", T(2018, 9, 1))]
    o = staging.stg_orders(frame(spark, "shop_orders", rows))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            kept = {r.order_id for r in o.where(dashboard.PageFilter().period()).collect()}
            assert kept == {"in"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
