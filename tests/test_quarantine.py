"""Broken raw rows are set aside with their reasons, and the rest is published."""

from __future__ import annotations

import os

import duckdb

from conftest import data_dir
from marketlens.operators.quality import WAREHOUSE_CHECKS
from marketlens.operators.quarantine import RAW_RULES, RowRules, with_reasons
from marketlens.plans.models import ALL_MODELS, Models
from marketlens.plans.warehouse import jobs as warehouse
from marketlens.plans.warehouse.quarantine import build_with_quarantine


def test_every_reason_is_given(spark):
    rules = RowRules(("id", "parent"), ("id",), {"kind": ("a", "b")}, {"parent": "parents"})
    rows = spark.createDataFrame([(1, 7, "a"), (2, 7, None), (2, 8, "x"), (None, 7, "a"), (None, None, "b"), (3, 8, "b")], "id int, parent int, kind string")
    found = with_reasons(rows, rules, {"parents": spark.createDataFrame([(7,)], "parent int")}).collect()
    assert sorted(map(repr, [(r.id, r.parent, r.kind, r.reasons) for r in found])) == sorted(map(repr, [
        (1, 7, "a", []), (2, 7, None, ["id is repeated"]), (3, 8, "b", ["parent has no sound row in parents"]),
        (2, 8, "x", ["kind is not accepted", "id is repeated", "parent has no sound row in parents"]),
        (None, 7, "a", ["id is missing"]), (None, None, "b", ["id is missing", "parent is missing"])]))


def test_only_keys_are_needed_to_find_broken_rows(spark):
    # made-up rows: a repeated id, and one whose parent is missing
    rows = spark.createDataFrame([(1, 7, "a"), (1, 7, "b"), (2, 8, "c"), (3, None, "d")], "id int, parent int, words string")
    kept = {}

    def keep(name, keys):
        kept[name] = (keys.columns[0], [r[0] for r in keys.collect()], "words" in keys.columns)
        return keys

    found = with_reasons(rows, RowRules(key=("id",), parents={"parent": "parents"}), {"parents": spark.createDataFrame([(7,)], "parent int")}, keep)
    assert kept == {"repeated": ("id", [1], False), "parent": ("parent", [8], False)}
    assert {r.words: len(r.reasons) for r in found.collect()} == {"a": 1, "b": 1, "c": 1, "d": 0}


def test_rules_cover_the_checks_on_staging_models():
    tables = {"stg_customers": "shop_customers", "stg_order_items": "order_lines", "stg_payments": "order_payments",
              "stg_reviews": "order_reviews", "stg_products": "catalog_products", "stg_sellers": "shop_sellers", "fct_orders": "shop_orders"}
    for check in WAREHOUSE_CHECKS:
        rules = RAW_RULES.get(tables.get(check.model))
        if rules is None or check.severity != "error" or check.columns == ("total_payment_value",):
            continue
        held = {"not_null": rules.required, "accepted_values": rules.accepted, "relationships": rules.parents}.get(check.kind, rules.key)
        assert set(check.columns) <= set(held), check


def count_rows(sql: str) -> int:
    return duckdb.sql(f"SELECT count(*) FROM {sql}").fetchall()[0][0]


def test_sound_rows_are_published_as_always(spark, scratch_dir):
    base = data_dir("sf0.001")
    counts = {r.table_name: r for r in build_with_quarantine(spark, base, scratch_dir).collect()}
    assert {name: (r.nb_rows, r.nb_set_aside, r.nb_kept) for name, r in counts.items()} == {
        name: (n := count_rows(f"'{base}/{name}.parquet'"), 0, n) for name in RAW_RULES}
    stored = warehouse.open_warehouse(spark, scratch_dir)
    for name in ALL_MODELS:
        whole = Models.from_dir(spark, base).get(name)
        assert stored.get(name).select(*whole.columns).exceptAll(whole).isEmpty() and stored.get(name).count() == whole.count()


def test_broken_rows_take_what_points_to_them_along(spark, scratch_dir):
    # rows of a snapshot, deliberately broken for the test
    base, dirty = data_dir("sf0.001"), f"{scratch_dir}/raw"
    os.mkdir(dirty)
    product, seller = duckdb.sql(f"SELECT product_id, seller_id FROM '{base}/order_lines.parquet' ORDER BY ALL LIMIT 1").fetchall()[0]
    broken = {
        "shop_customers": "SELECT * REPLACE (CASE WHEN hash(customer_id) % 9 = 0 THEN NULL ELSE customer_unique_id END AS customer_unique_id) FROM t",
        "catalog_products": f"SELECT * FROM t WHERE product_id <> '{product}'",
        "shop_sellers": f"SELECT * FROM t UNION ALL SELECT * FROM t WHERE seller_id = '{seller}'",
        "order_payments": "SELECT * REPLACE (CASE WHEN hash(order_id) % 7 = 0 THEN 'shells' ELSE payment_type END AS payment_type) FROM t",
        "category_translation": "SELECT * FROM t UNION ALL SELECT product_category_name, 'other' FROM (SELECT * FROM t ORDER BY ALL LIMIT 1)",
    }
    for name in RAW_RULES:
        duckdb.sql(f"COPY (WITH t AS (FROM '{base}/{name}.parquet') {broken.get(name, 'FROM t')}) TO '{dirty}/{name}.parquet'")
    counts = {r.table_name: r for r in build_with_quarantine(spark, dirty, f"{scratch_dir}/wh").collect()}

    customers = f"(SELECT customer_id FROM '{dirty}/shop_customers.parquet' WHERE customer_unique_id IS NOT NULL)"
    orders = f"(SELECT order_id FROM '{dirty}/shop_orders.parquet' WHERE customer_id IN {customers})"
    expected = {
        "shop_customers": count_rows(customers), "shop_orders": count_rows(orders),
        "shop_sellers": count_rows(f"'{base}/shop_sellers.parquet'") - 1,
        "category_translation": count_rows(f"'{base}/category_translation.parquet'") - 1,
        "order_payments": count_rows(f"'{dirty}/order_payments.parquet' WHERE payment_type <> 'shells' AND order_id IN {orders}"),
        "order_reviews": count_rows(f"'{dirty}/order_reviews.parquet' WHERE order_id IN {orders}"),
        "order_lines": count_rows(f"'{dirty}/order_lines.parquet' WHERE product_id <> '{product}' AND seller_id <> '{seller}' AND order_id IN {orders}"),
    }
    assert {name: counts[name].nb_kept for name in expected} == expected
    assert all(r.nb_set_aside > 0 for name, r in counts.items() if name in expected)
    stored = warehouse.open_warehouse(spark, f"{scratch_dir}/wh")
    assert stored.fct_orders.count() == expected["shop_orders"] and stored.fct_order_items.count() == expected["order_lines"]
