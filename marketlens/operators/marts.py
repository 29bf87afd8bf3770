"""Marts: customer, product and seller dimensions and the order and item facts.

Child tables are always aggregated on the join key before they are joined, so a
child never multiplies another and every join is one-to-one or many-to-one.
Aggregating first also means a hot product, seller or person is reduced by
map-side partial aggregation before any shuffle carries it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, mean_of, sum_money

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchased_at", "order_approved_at",
    "order_delivered_carrier_at", "order_delivered_customer_at", "order_estimated_delivery_at",
    "has_date_anomaly", "is_late_delivery")


def latest_non_null(value: str, ts: str = "order_purchased_at", tie: str = "order_id") -> Column:
    """The ``value`` of the row with the greatest ``(ts, tie)`` among rows where it is not NULL."""
    order_key = F.when(F.col(value).isNotNull(), F.struct(F.col(ts), F.col(tie)))
    return F.max_by(F.col(value), order_key)


def customer_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each order with the customer row it was placed from (inner join on ``customer_id``)."""
    c = stg_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return c.join(stg_orders, "customer_id", "inner")


def person_lifetime_aggs() -> list[Column]:
    """Lifetime figures of a person over ``customer_orders`` rows."""
    return [
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        F.min("order_purchased_at").alias("first_order_at"),
        F.max("order_purchased_at").alias("last_order_at"),
        latest_non_null("customer_city").alias("customer_city"),
        latest_non_null("customer_state").alias("customer_state"),
    ]


def customer_type(nb_orders: str | Column = "nb_orders") -> Column:
    c = F.col(nb_orders) if isinstance(nb_orders, str) else nb_orders
    return F.when(c == 1, F.lit("one_time")).otherwise(F.lit("returning"))


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person with at least one order.

    Order count, first and last purchase, and the city and state of the latest
    order where each is known (chosen separately; ties on the purchase time go
    to the greatest order id), plus ``customer_type``.
    """
    agg = customer_orders(stg_customers, stg_orders).groupBy("customer_unique_id").agg(
        *person_lifetime_aggs())
    return agg.select("customer_unique_id", "nb_orders", "first_order_at", "last_order_at",
                      "customer_city", "customer_state",
                      customer_type().alias("customer_type"))


def product_sales(stg_items: DataFrame) -> DataFrame:
    """Per product: line count, price total and price mean, over every line."""
    return stg_items.groupBy("product_id").agg(
        bigint(F.count(F.lit(1))).alias("_nb"),
        F.sum("price").alias("_rev"),
        F.count("price").alias("_nprice"))


def dim_products(stg_products: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Every catalogue product with its sales count, item revenue and mean price."""
    s = product_sales(stg_items)
    p = stg_products.join(s, "product_id", "left")
    return p.select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty",
        F.coalesce("_nb", F.lit(0).cast("bigint")).alias("nb_times_sold"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        mean_of("_rev", "_nprice").alias("avg_selling_price"))


def seller_sales(stg_items: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders, price and freight totals, over every line."""
    return stg_items.groupBy("seller_id").agg(
        bigint(F.count(F.lit(1))).alias("_nb_items"),
        bigint(F.count_distinct("order_id")).alias("_nb_orders"),
        F.sum("price").alias("_rev"),
        F.sum("freight_value").alias("_freight"))


def dim_sellers(stg_sellers: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Every seller with items sold, distinct orders, item revenue and freight collected."""
    s = seller_sales(stg_items)
    d = stg_sellers.join(s, "seller_id", "left")
    zero = F.lit(0).cast("bigint")
    return d.select(
        "seller_id", "seller_city", "seller_state",
        F.coalesce("_nb_items", zero).alias("nb_items_sold"),
        F.coalesce("_nb_orders", zero).alias("nb_orders"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(F.col("_freight"), F.lit(0)).cast("decimal(22,2)").alias("total_freight_collected"))


def items_per_order_totals(stg_items: DataFrame) -> DataFrame:
    return stg_items.groupBy("order_id").agg(
        bigint(F.count(F.lit(1))).alias("nb_items"),
        sum_money("price").alias("total_items_price"),
        sum_money("freight_value").alias("total_freight_value"))


def payments_per_order_totals(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.groupBy("order_id").agg(
        bigint(F.count(F.lit(1))).alias("nb_payments"),
        sum_money("payment_value").alias("total_payment_value"))


def reviews_per_order_totals(stg_reviews: DataFrame) -> DataFrame:
    return stg_reviews.groupBy("order_id").agg(
        bigint(F.count(F.lit(1))).alias("nb_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))


def fct_orders(stg_orders: DataFrame, stg_items: DataFrame, stg_payments: DataFrame,
               stg_reviews: DataFrame) -> DataFrame:
    """Every order with item, freight, payment and review totals and delivery days.

    Each child is aggregated on ``order_id`` first; the three aggregates come out
    hash-partitioned on that key, so the three left joins share one partitioning
    and the orders are shuffled once. Catalyst drops a child join entirely when
    a report reads none of its columns.
    """
    o = (stg_orders
         .join(items_per_order_totals(stg_items), "order_id", "left")
         .join(payments_per_order_totals(stg_payments), "order_id", "left")
         .join(reviews_per_order_totals(stg_reviews), "order_id", "left"))
    zero = F.lit(0).cast("bigint")
    money0 = F.lit(0).cast("decimal(22,2)")
    return o.select(
        *ORDER_COLUMNS,
        F.coalesce("nb_items", zero).alias("nb_items"),
        F.coalesce("total_items_price", money0).alias("total_items_price"),
        F.coalesce("total_freight_value", money0).alias("total_freight_value"),
        F.coalesce("nb_payments", zero).alias("nb_payments"),
        F.coalesce("total_payment_value", money0).alias("total_payment_value"),
        "avg_review_score",
        F.coalesce("nb_reviews", zero).alias("nb_reviews"),
        bigint(F.datediff(F.to_date("order_delivered_customer_at"),
                          F.to_date("order_purchased_at"))).alias("delivery_days"),
    )


def fct_order_items(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each line of a known order with its order's customer, status, time and flags."""
    o = stg_orders.select("order_id", "customer_id", "order_status", "order_purchased_at",
                          "has_date_anomaly", "is_late_delivery")
    return stg_items.join(o, "order_id", "inner").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "shipping_limit_at", "customer_id", "order_status", "order_purchased_at",
        "has_date_anomaly", "is_late_delivery")
