"""Data-quality jobs: single checks on their usual models, the full suite and business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality as q
from marketlens.plans.models import Models
from marketlens.plans.warehouse.jobs import build_models, open_warehouse
from marketlens.session import new_run_folder
from marketlens.sources.raw import RawTables


def _m(spark: SparkSession, base_dir: str) -> Models:
    return Models.from_dir(spark, base_dir)


def check_not_null(spark: SparkSession, base_dir: str, model: str = "stg_products",
                   column: str = "product_category_name") -> DataFrame:
    """Rows of ``model`` with ``column`` NULL (by default products without a category)."""
    return q.check_not_null(_m(spark, base_dir).get(model), column)


def check_unique(spark: SparkSession, base_dir: str, model: str = "stg_reviews",
                 column: str = "review_id") -> DataFrame:
    """Repeated values of ``column`` (by default review ids, which may cover several orders)."""
    return q.check_unique(_m(spark, base_dir).get(model), column)


def check_accepted_values(spark: SparkSession, base_dir: str, model: str = "stg_payments",
                          column: str = "payment_type",
                          values: tuple = q.PAYMENT_TYPES) -> DataFrame:
    """Values of ``column`` outside ``values`` (by default payment types)."""
    return q.check_accepted_values(_m(spark, base_dir).get(model), column, values)


def check_relationship(spark: SparkSession, base_dir: str, child: str = "stg_order_items",
                       column: str = "order_id", parent: str = "stg_orders",
                       field: str = "order_id") -> DataFrame:
    """Child rows pointing to no parent (by default order lines of unknown orders)."""
    m = _m(spark, base_dir)
    return q.check_relationship(m.get(child), column, m.get(parent), field)


def check_unique_combination(spark: SparkSession, base_dir: str, model: str = "stg_order_items",
                             columns: tuple[str, ...] = ("order_id", "order_item_id")) -> DataFrame:
    """Repeated composite keys (by default order line keys)."""
    return q.check_unique_combination(_m(spark, base_dir).get(model), columns)


def quality_report(spark: SparkSession, base_dir: str, out_root: str | None = None,
                   warehouse_root: str | None = None) -> DataFrame:
    """The fifty checks, on the published models of ``warehouse_root`` if given.

    Otherwise the models are built from the raw inputs and stored once under ``out_root``.
    """
    if warehouse_root:
        return q.quality_report(open_warehouse(spark, warehouse_root).all())
    built = build_models(spark, _m(spark, base_dir), out_root or new_run_folder(spark, "checked"))
    return q.quality_report(built)


def business_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two business rules: delivery never precedes purchase; amounts are never negative."""
    r = RawTables(spark, base_dir)
    return q.business_rule_checks(r.shop_orders, r.order_lines, r.order_payments)
