"""Category late rates against a plain count over the raw tables, with enough categories to reach the limit."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from conftest import data_dir
from marketlens.plans.dashboard import jobs as dashboard
from marketlens.plans.reports import jobs as reports

SNAPSHOT = "sf0.1"


def late_rates(min_orders: int = 100) -> list[tuple[str | None, int, float]]:
    """``(category, delivered orders, late rate)``, the highest rate first, ties by name; products without a category are one."""
    def read(name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{data_dir(SNAPSHOT)}/{name}.parquet")

    orders = read("shop_orders").query("order_status == 'delivered'")
    late = orders["order_delivered_customer_date"] > orders["order_estimated_delivery_date"]
    translated = read("category_translation").set_index("product_category_name")["product_category_name_english"]
    products = read("catalog_products")[["product_id", "product_category_name"]]
    products["category"] = products["product_category_name"].map(translated).fillna(products["product_category_name"])
    items = (read("order_lines")[["order_id", "product_id"]]
             .merge(orders[["order_id"]].assign(late=late), on="order_id")
             .merge(products, on="product_id"))
    out = []
    for name, rows in items.groupby("category", dropna=False):
        n = rows["order_id"].nunique()
        if n > min_orders:
            pct = (Decimal(100 * int(rows["late"].sum())) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.append((None if pd.isna(name) else name, n, float(pct)))
    return sorted(out, key=lambda r: (-r[2], r[0] is None, r[0]))


def test_worst_categories_are_the_first_fifteen_in_order(spark):
    expected = late_rates()
    assert len(expected) > 15
    got = reports.category_delivery(spark, data_dir(SNAPSHOT)).collect()
    assert [(r.product_category_name, r.nb_orders, r.late_pct) for r in got] == expected[:15]
    named = [r for r in expected if r[0] is not None]
    listed = dashboard.worst_late_categories(spark, data_dir(SNAPSHOT)).collect()
    assert [(r.product_category_name, r.late_pct) for r in listed] == sorted(
        ((name, pct) for name, _, pct in named[:15]), key=lambda r: (r[1], r[0]))
