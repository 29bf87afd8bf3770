"""Profiling jobs over the raw inputs of ``base_dir``, and the run of all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import profiling as p
from marketlens.plans.sections import sections
from marketlens.sources.raw import RawTables


def _r(spark: SparkSession, base_dir: str) -> RawTables:
    return RawTables(spark, base_dir)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the seven main raw tables."""
    return p.table_row_counts(_r(spark, base_dir).all())


def customer_key_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows against distinct customer ids and distinct people."""
    return p.customer_key_cardinality(_r(spark, base_dir).shop_customers)


def approx_customer_key_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows with sketch estimates of distinct customer ids and people."""
    return p.approx_customer_key_cardinality(_r(spark, base_dir).shop_customers)


def orders_without_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that no review row refers to."""
    r = _r(spark, base_dir)
    return p.orders_without_review(r.shop_orders, r.order_reviews)


def items_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have one, two or more lines."""
    return p.items_per_order(_r(spark, base_dir).order_lines)


def payments_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have one, two or more payment rows."""
    return p.payments_per_order(_r(spark, base_dir).order_payments)


def orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people have one, two or more customer rows (orders)."""
    return p.orders_per_customer(_r(spark, base_dir).shop_customers)


def most_split_orders(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` orders paid in the most payments, with their total paid."""
    return p.most_split_orders(_r(spark, base_dir).order_payments, n)


def nonpositive_payment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of zero or less, of any type."""
    return p.nonpositive_payment_count(_r(spark, base_dir).order_payments)


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status with their share of all orders."""
    return p.status_distribution(_r(spark, base_dir).shop_orders)


def unreviewed_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without any review, per status."""
    r = _r(spark, base_dir)
    return p.unreviewed_by_status(r.shop_orders, r.order_reviews)


def nonpositive_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment rows of zero or negative value."""
    return p.nonpositive_payments(_r(spark, base_dir).order_payments)


def order_payments_lookup(spark: SparkSession, base_dir: str, order_id: str | None = None) -> DataFrame:
    """Payments of ``order_id``; without one, of the order paid in the most payments.

    The default is found by Spark (a top-1 joined back to the payments), so the
    lookup works on any snapshot without a hard-coded id.
    """
    payments = _r(spark, base_dir).order_payments
    if order_id is not None:
        return p.order_payments_lookup(payments, order_id)
    target = p.most_split_orders(payments, 1).select("order_id")
    return payments.join(target, "order_id", "left_semi").select(
        "order_id", "payment_type", "payment_installments", "payment_value")


def most_frequent_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person with the most customer rows."""
    return p.most_frequent_customer(_r(spark, base_dir).shop_customers)


def product_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in the key product attributes."""
    return p.product_null_profile(_r(spark, base_dir).catalog_products)


def date_anomaly_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose dates are in an impossible order."""
    return p.date_anomaly_count(_r(spark, base_dir).shop_orders)


def late_delivery_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the estimate."""
    return p.late_delivery_rate(_r(spark, base_dir).shop_orders)


def translation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories, how many are translated, and product rows left untranslated."""
    r = _r(spark, base_dir)
    return p.translation_coverage(r.catalog_products, r.category_translation)


def untranslated_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue categories without a translation."""
    r = _r(spark, base_dir)
    return p.untranslated_categories(r.catalog_products, r.category_translation)


def empty_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products lacking category, description length and weight at once."""
    return p.empty_products(_r(spark, base_dir).catalog_products)


def date_anomalies_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with impossible date order, per status."""
    return p.date_anomalies_by_status(_r(spark, base_dir).shop_orders)


def geolocation_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location rows against distinct zip prefixes."""
    return p.geolocation_cardinality(_r(spark, base_dir).geo_points)


def approx_geolocation_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location rows with sketch estimates of distinct prefixes and distinct points."""
    return p.approx_geolocation_cardinality(_r(spark, base_dir).geo_points)


def densest_zip_prefixes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` zip prefixes with the most location rows."""
    return p.densest_zip_prefixes(_r(spark, base_dir).geo_points, n)


def geolocation_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location rows against distinct rows."""
    return p.geolocation_duplicates(_r(spark, base_dir).geo_points)


def exploratory_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twenty-three profiling queries on the raw tables as one result.

    Output: ``section, position, payload`` (one JSON row per result row). The
    plain row list of non-positive payments is left unnumbered.
    """
    r = _r(spark, base_dir)
    o, c, pay, rev = r.shop_orders, r.shop_customers, r.order_payments, r.order_reviews
    prod, tr, geo = r.catalog_products, r.category_translation, r.geo_points
    target = p.most_split_orders(pay, 1).select("order_id")
    lookup = pay.join(target, "order_id", "left_semi").select(
        "order_id", "payment_type", "payment_installments", "payment_value")
    return sections({
        "table_row_counts": (p.table_row_counts(r.all()), ["table_name"]),
        "customer_key_cardinality": (p.customer_key_cardinality(c), []),
        "orders_without_review": (p.orders_without_review(o, rev), []),
        "items_per_order": (p.items_per_order(r.order_lines), ["nb_items"]),
        "payments_per_order": (p.payments_per_order(pay), ["nb_payments"]),
        "orders_per_customer": (p.orders_per_customer(c), ["nb_orders"]),
        "most_split_orders": (p.most_split_orders(pay), [F.desc("nb_payments"), "order_id"]),
        "nonpositive_payment_count": (p.nonpositive_payment_count(pay), []),
        "status_distribution": (p.status_distribution(o),
                                [F.desc("nb_orders"), F.asc_nulls_last("order_status")]),
        "unreviewed_by_status": (p.unreviewed_by_status(o, rev),
                                 [F.desc("nb_orders"), F.asc_nulls_last("order_status")]),
        "nonpositive_payments": (p.nonpositive_payments(pay), None),
        "order_payments_lookup": (lookup, None),
        "most_frequent_customer": (p.most_frequent_customer(c), []),
        "product_null_profile": (p.product_null_profile(prod), []),
        "date_anomaly_count": (p.date_anomaly_count(o), []),
        "late_delivery_rate": (p.late_delivery_rate(o), []),
        "translation_coverage": (p.translation_coverage(prod, tr), []),
        "untranslated_categories": (p.untranslated_categories(prod, tr), ["product_category_name"]),
        "empty_products": (p.empty_products(prod), []),
        "date_anomalies_by_status": (p.date_anomalies_by_status(o),
                                     [F.desc("nb_orders"), F.asc_nulls_last("order_status")]),
        "geolocation_cardinality": (p.geolocation_cardinality(geo), []),
        "densest_zip_prefixes": (p.densest_zip_prefixes(geo), [F.desc("nb_points"), "zip_code_prefix"]),
        "geolocation_duplicates": (p.geolocation_duplicates(geo), []),
    })
