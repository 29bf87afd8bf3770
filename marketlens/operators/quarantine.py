"""Telling raw rows that would fail the warehouse's checks from the others."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quality import PAYMENT_TYPES, REVIEW_SCORES

REASONS = "reasons"


@dataclass(frozen=True)
class RowRules:
    """What a raw row must fulfil: columns with a value, a key no other row has, accepted values, and parent rows.

    ``parents`` names the table that must hold a sound row with the same value of a column.
    """

    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    accepted: Mapping[str, tuple] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


# Parents come before the tables that point to them.
RAW_RULES: dict[str, RowRules] = {
    "shop_customers": RowRules(("customer_id", "customer_unique_id"), ("customer_id",)),
    "catalog_products": RowRules(("product_id",), ("product_id",)),
    "shop_sellers": RowRules(("seller_id",), ("seller_id",)),
    "geo_points": RowRules(("geolocation_zip_code_prefix",)),
    # a second translation of a category would repeat its products
    "category_translation": RowRules(key=("product_category_name",)),
    "shop_orders": RowRules(("order_id", "customer_id"), ("order_id",), parents={"customer_id": "shop_customers"}),
    "order_lines": RowRules(("order_id", "order_item_id", "product_id", "seller_id", "price"), ("order_id", "order_item_id"),
                            parents={"order_id": "shop_orders", "product_id": "catalog_products", "seller_id": "shop_sellers"}),
    "order_payments": RowRules(("order_id", "payment_sequential", "payment_value"), ("order_id", "payment_sequential"),
                               {"payment_type": PAYMENT_TYPES}, {"order_id": "shop_orders"}),
    "order_reviews": RowRules(("review_id", "order_id", "review_score"), ("review_id", "order_id"),
                              {"review_score": REVIEW_SCORES}, {"order_id": "shop_orders"}),
}


def with_reasons(rows: DataFrame, rules: RowRules, sound: Mapping[str, DataFrame],
                 keep: Callable[[str, DataFrame], DataFrame] = lambda name, keys: keys) -> DataFrame:
    """Add ``reasons``: every rule that a row breaks, in words; empty for a sound row.

    ``sound`` holds the sound rows of the parent tables. All rows that share a key
    break its rule. A missing value breaks only the rule that requires it.

    Repeated keys and values without a parent are found from the key columns alone. ``keep`` may store
    them by name: as they are few in most tables, Spark then sends them to the rows instead of shuffling whole rows.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in rules.required]
    reasons += [F.when(~F.col(c).isin(*values), F.lit(f"{c} is not accepted")) for c, values in rules.accepted.items()]
    out = rows
    if rules.key:
        repeated = rows.groupBy(*rules.key).agg(F.count("*").alias("_n")).where("_n > 1")
        out = out.join(keep("repeated", repeated), list(rules.key), "left")
        reasons.append(F.when(F.col("_n").isNotNull(), F.lit(f"{', '.join(rules.key)} is repeated")))
    for column, parent in rules.parents.items():
        alone = f"_{column}_alone"
        orphans = (rows.select(column).where(F.col(column).isNotNull()).distinct()
                   .join(sound[parent].select(column), column, "left_anti").withColumn(alone, F.lit(True)))
        out = out.join(keep(column, orphans), column, "left")
        reasons.append(F.when(F.col(alone), F.lit(f"{column} has no sound row in {parent}")))
    return out.select(*rows.columns, F.array_compact(F.array(*reasons)).alias(REASONS))
