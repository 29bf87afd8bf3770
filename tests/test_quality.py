"""Data-quality checks: each kind fails on dirty input, and the full suite's shape.

The dirty rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from marketlens.operators import quality as q
from marketlens.plans.quality import jobs as quality_jobs
from marketlens.sources.schemas import RAW_SCHEMAS


def test_each_check_kind_fails_on_dirty_input(spark):
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", None, Decimal("1.00"), Decimal("0.00")),
        ("o1", 1, "p1", "s1", None, Decimal("1.00"), Decimal("0.00")),
        ("o2", None, "p2", None, None, None, Decimal("0.00")),
        ("o2", None, "p2", "s2", None, Decimal("2.00"), Decimal("0.00")),
        (None, 3, "p3", "s3", None, Decimal("2.00"), Decimal("0.00")),
        ("ghost", 1, "p4", "s4", None, Decimal("2.00"), Decimal("0.00")),
    ], RAW_SCHEMAS["order_lines"])
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    assert q.check_not_null(items, "seller_id").count() == 1
    assert q.check_not_null(items, "order_id").count() == 1
    assert {tuple(r) for r in q.check_unique(items, "order_id").collect()} == {("o1", 2), ("o2", 2)}
    combos = {tuple(r) for r in q.check_unique_combination(items, ["order_id", "order_item_id"]).collect()}
    assert combos == {("o1", 1, 2), ("o2", None, 2)}
    orphans = q.check_relationship(items, "order_id", orders, "order_id").collect()
    assert [r.order_id for r in orphans] == ["ghost"]
    pays = spark.createDataFrame([("o1", 1, "Boleto", 1, Decimal("1")), ("o1", 2, "boleto", 1, Decimal("1")),
                                  ("o1", 3, None, 1, Decimal("1")), ("o1", 4, "pix", 1, Decimal("1")),
                                  ("o1", 5, "pix", 1, Decimal("1"))], RAW_SCHEMAS["order_payments"])
    bad = {tuple(r) for r in q.check_accepted_values(pays, "payment_type", q.PAYMENT_TYPES).collect()}
    assert bad == {("Boleto", 1), ("pix", 2)}


def test_suite_has_fifty_checks_with_two_warnings():
    checks = q.WAREHOUSE_CHECKS
    assert len(checks) == 50
    assert len({(c.model, c.kind, c.label) for c in checks}) == 50
    assert sum(c.model.startswith("stg_") for c in checks) == 29
    assert [c.label for c in checks if c.severity == "warn"] == ["product_category_name", "product_weight_g"]


def test_quality_report_on_snapshot(spark):
    rep = quality_jobs.quality_report(spark, data_dir("sf0.01")).collect()
    assert len(rep) == 50
    by = {(r.model, r.check, r.columns): r for r in rep}
    warn = by[("stg_products", "not_null", "product_category_name")]
    assert warn.failures > 0 and warn.status == "warn"
    assert all(r.status == "pass" for r in rep if r.severity == "error")
    # a review id may cover several orders: the raw column is not unique
    assert quality_jobs.check_unique(spark, data_dir("sf0.01")).count() > 0


def test_report_flags_errors_on_dirty_models(spark):
    good = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    dup = spark.createDataFrame([("o1", "c1"), ("o1", None)], "order_id string, customer_id string")
    checks = [q.Check("orders", "unique", ("order_id",)), q.Check("orders", "not_null", ("customer_id",))]
    ok = q.quality_report({"orders": good}, checks)
    assert not q.has_errors(ok)
    rows = {r.check: (r.failures, r.status) for r in q.quality_report({"orders": dup}, checks).collect()}
    assert rows == {"unique": (1, "error"), "not_null": (1, "error")}
    assert q.has_errors(q.quality_report({"orders": dup}, checks))


def test_business_rules(spark):
    orders = spark.createDataFrame([("o1", "c1", "delivered", dt.datetime(2018, 1, 5), None, None,
                                     dt.datetime(2018, 1, 4), None)], RAW_SCHEMAS["shop_orders"])
    items = spark.createDataFrame([("o1", 1, "p", "s", None, Decimal("-1.00"), None)], RAW_SCHEMAS["order_lines"])
    pays = spark.createDataFrame([("o1", 1, "voucher", 1, Decimal("0.00"))], RAW_SCHEMAS["order_payments"])
    out = {r.rule: (r.failures, r.status) for r in q.business_rule_checks(orders, items, pays).collect()}
    assert out == {"delivery_after_purchase": (1, "error"), "non_negative_item_amounts": (1, "error"),
                   "non_negative_payments": (0, "pass")}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_report_agrees_with_single_checks(spark, snapshot):
    from marketlens.plans.models import Models
    models = Models.from_dir(spark, data_dir(snapshot)).all()
    report = {(r.model, r.check, r.columns): r.failures for r in q.quality_report(models).collect()}
    for check in q.WAREHOUSE_CHECKS:
        assert report[(check.model, check.kind, check.label)] == q.violations(check, models).count(), check
