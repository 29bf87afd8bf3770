"""Staging models: one cleaned, renamed projection per raw input.

Staging never drops, fixes or deduplicates a row (except the location points,
whose exact copies collapse); anomalies are flagged in columns instead. Each
function is narrow: a projection with no shuffle, except ``stg_products``
(a lookup join on the small category translation) and ``stg_geolocation``
(a distinct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import date_anomaly, late_delivery


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with their five timestamps renamed ``*_at`` and two date flags.

    ``has_date_anomaly``: delivered before purchase, approved before purchase, or
    delivered before approval (never NULL). ``is_late_delivery``: NULL until
    delivered, then whether delivery came strictly after the estimate.
    """
    o = raw_orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").alias("order_purchased_at"),
        F.col("order_approved_at").alias("order_approved_at"),
        F.col("order_delivered_carrier_date").alias("order_delivered_carrier_at"),
        F.col("order_delivered_customer_date").alias("order_delivered_customer_at"),
        F.col("order_estimated_delivery_date").alias("order_estimated_delivery_at"),
    )
    return o.withColumns({
        "has_date_anomaly": date_anomaly("order_purchased_at", "order_approved_at",
                                         "order_delivered_customer_at"),
        "is_late_delivery": late_delivery("order_delivered_customer_at",
                                          "order_estimated_delivery_at"),
    })


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows, one per order; ``customer_unique_id`` is the person."""
    return raw_customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                "customer_city", "customer_state")


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines; a product bought twice is two lines. Orphans are kept here."""
    return raw_items.select("order_id", "order_item_id", "product_id", "seller_id",
                            F.col("shipping_limit_date").alias("shipping_limit_at"),
                            "price", "freight_value")


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments, with ``is_zero_value_voucher``: a voucher of value 0 (never NULL)."""
    flag = F.coalesce((F.col("payment_value") == 0) & (F.col("payment_type") == F.lit("voucher")),
                      F.lit(False))
    return raw_payments.select("order_id", "payment_sequential", "payment_type",
                               "payment_installments", "payment_value",
                               flag.alias("is_zero_value_voucher"))


def stg_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Review and order pairs; texts are kept byte for byte."""
    return raw_reviews.select("review_id", "order_id", "review_score", "review_comment_title",
                              "review_comment_message",
                              F.col("review_creation_date").alias("review_created_at"),
                              F.col("review_answer_timestamp").alias("review_answered_at"))


def stg_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Products with the category translated to English, else kept as it is.

    The translation is one row per source category, so the left join never
    multiplies products. Spark broadcasts it when its measured size is under
    the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    t = raw_translation.select(F.col("product_category_name").alias("_src_category"),
                               F.col("product_category_name_english").alias("_en_category"))
    p = raw_products.join(t, raw_products["product_category_name"] == t["_src_category"], "left")
    return p.select(
        "product_id",
        F.coalesce("_en_category", raw_products["product_category_name"]).alias("product_category_name"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm")


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with zip prefix, city and state as typed by hand."""
    return raw_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_geolocation(raw_geo: DataFrame) -> DataFrame:
    """Location points renamed, exact duplicate rows collapsed.

    The distinct hashes all five columns, so a zip prefix holding a large share
    of the points still spreads over many tasks, and map-side partial
    aggregation removes most copies before the shuffle.
    """
    return raw_geo.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).distinct()
