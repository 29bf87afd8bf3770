"""Declared column types of the raw marketplace inputs: nine tables and a log of status reports.

Ids, zip prefixes and codes are text (leading zeros matter), timestamps carry no
time zone, money is an exact decimal with two places and counts or sizes are
integers. Every field is nullable: the quality checks, not the reader, decide
what a bad row is. The two ``lenght`` spellings are the source's own.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.StringType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
INT = T.IntegerType()
DOUBLE = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", ID), ("customer_id", ID), ("order_status", TEXT),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "shop_customers": _schema(
        ("customer_id", ID), ("customer_unique_id", ID), ("customer_zip_code_prefix", TEXT),
        ("customer_city", TEXT), ("customer_state", TEXT)),
    "order_lines": _schema(
        ("order_id", ID), ("order_item_id", INT), ("product_id", ID), ("seller_id", ID),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", ID), ("payment_sequential", INT), ("payment_type", TEXT),
        ("payment_installments", INT), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", ID), ("order_id", ID), ("review_score", INT),
        ("review_comment_title", TEXT), ("review_comment_message", TEXT),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "catalog_products": _schema(
        ("product_id", ID), ("product_category_name", TEXT), ("product_name_lenght", INT),
        ("product_description_lenght", INT), ("product_photos_qty", INT),
        ("product_weight_g", INT), ("product_length_cm", INT), ("product_height_cm", INT),
        ("product_width_cm", INT)),
    "shop_sellers": _schema(
        ("seller_id", ID), ("seller_zip_code_prefix", TEXT), ("seller_city", TEXT),
        ("seller_state", TEXT)),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", TEXT), ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE), ("geolocation_city", TEXT), ("geolocation_state", TEXT)),
    "category_translation": _schema(
        ("product_category_name", TEXT), ("product_category_name_english", TEXT)),
    "order_updates": _schema(
        ("update_id", T.LongType()), ("order_id", ID), ("order_status", TEXT), ("updated_at", TS)),
}

# The inputs that the warehouse is built from; order_updates is a log applied on top of them.
RAW_TABLES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "order_updates")

# Review texts may hold quoted line breaks, so their CSV must be parsed record by
# record across lines; the other inputs can be split freely between tasks.
MULTILINE_TABLES = frozenset({"order_reviews"})
