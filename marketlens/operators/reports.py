"""Business reports on the marts.

Two revenues exist on purpose: order and customer reports sum payments
(``total_payment_value``), product and seller reports sum line prices without
freight. Only the monthly trend drops cancelled and unavailable orders.
Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge, never a full sort; every top-k breaks ties on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    bigint, count_where, is_delivered, is_live, mean_of, month_start, pct, round2, to_double)
from marketlens.operators.marts import customer_orders, customer_type, latest_non_null


def monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Live orders, payment revenue and mean basket per purchase month, ascending."""
    live = fct_orders.where(is_live())
    agg = live.groupBy(month_start("order_purchased_at").alias("month")).agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        F.sum("total_payment_value").alias("_rev"),
        F.count("total_payment_value").alias("_n"))
    return agg.select("month", "nb_orders", to_double("_rev").alias("revenue"),
                      round2(mean_of("_rev", "_n")).alias("avg_basket")).orderBy("month")


def revenue_by_status(fct_orders: DataFrame) -> DataFrame:
    """Orders and payment revenue per status, all statuses, revenue descending."""
    agg = fct_orders.groupBy("order_status").agg(
        bigint(F.count(F.lit(1))).alias("nb_orders"),
        to_double(F.sum("total_payment_value")).alias("revenue"))
    return agg.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("order_status"))


def person_revenue(stg_customers: DataFrame, fct_orders: DataFrame,
                   in_scope: Column | None = None) -> DataFrame:
    """Per person: lifetime order count and latest state, plus revenue of the orders in scope.

    This is the customer dimension joined back to its own orders, computed in
    one aggregation: the orders are joined to their customer row once, then
    grouped by person, so a hot person is pre-aggregated map-side instead of
    being joined row by row. Rows without a person id belong to no person and
    are left out. ``in_scope`` (a predicate on the order) limits the
    revenue (``_rev``) and the count of order rows (``_n_rows``) without
    changing the lifetime figures.
    """
    scope = F.lit(True) if in_scope is None else F.coalesce(in_scope, F.lit(False))
    rows = (customer_orders(stg_customers, fct_orders)
            .where(F.col("customer_unique_id").isNotNull())
            .withColumn("_scope", scope))
    return rows.groupBy("customer_unique_id").agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        latest_non_null("customer_state").alias("customer_state"),
        F.sum(F.when(F.col("_scope"), F.col("total_payment_value"))).alias("_rev"),
        count_where(F.col("_scope")).alias("_n_rows"),
    ).withColumn("customer_type", customer_type())


def revenue_by_customer_type(stg_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """People, payment revenue and mean basket per lifetime loyalty type, all statuses."""
    p = person_revenue(stg_customers, fct_orders)
    agg = p.groupBy("customer_type").agg(
        bigint(F.count(F.lit(1))).alias("nb_customers"),
        F.sum("_rev").alias("_rev"),
        F.sum("_n_rows").alias("_n"))
    return agg.select("customer_type", "nb_customers", to_double("_rev").alias("revenue"),
                      round2(mean_of("_rev", "_n")).alias("avg_basket"))


def top_customers(stg_customers: DataFrame, fct_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` people with the most payment revenue, with lifetime orders and latest state."""
    p = person_revenue(stg_customers, fct_orders)
    return (p.select("customer_unique_id", "nb_orders", "customer_state",
                     to_double("_rev").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_unique_id"))
            .limit(n))


def category_groups(dim_products: DataFrame) -> DataFrame:
    """Per category (NULL is a group): products, units sold and item revenue."""
    return dim_products.groupBy("product_category_name").agg(
        bigint(F.count(F.lit(1))).alias("nb_products"),
        bigint(F.sum("nb_times_sold")).alias("nb_sales"),
        to_double(F.sum("total_revenue")).alias("revenue"))


def top_categories(dim_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most item revenue, NULL category included."""
    return (category_groups(dim_products)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product_category_name"))
            .limit(n))


def unsold_products(dim_products: DataFrame) -> DataFrame:
    """Products never sold and their rounded share of the catalogue."""
    agg = dim_products.agg(count_where(F.col("nb_times_sold") == 0).alias("nb_unsold"),
                           bigint(F.count(F.lit(1))).alias("_n"))
    return agg.select("nb_unsold", round2(pct("nb_unsold", "_n")).alias("catalog_pct"))


def delivered_item_scores(fct_order_items: DataFrame, dim_products: DataFrame,
                          order_scores: DataFrame) -> DataFrame:
    """Delivered items with their product category, lateness and order review score.

    ``order_scores`` has each reviewed order's ``avg_review_score``: the order
    fact, or the review totals alone, which spares reading the orders again.
    Both order-side inputs join on ``order_id`` and share one partitioning. The
    product join is on ``product_id``; a hot product becomes a skewed partition
    there, which adaptive execution splits at run time when the product side is
    too large to broadcast.
    """
    items = fct_order_items.where(F.col("order_status") == F.lit("delivered")).select(
        "order_id", "product_id", "is_late_delivery")
    scores = order_scores.select("order_id", "avg_review_score")
    cats = dim_products.select("product_id", "product_category_name")
    return items.join(scores, "order_id", "left").join(cats, "product_id", "inner")


def category_delivery_stats(items: DataFrame, min_orders: int) -> DataFrame:
    """Per category: distinct orders, late items per order (%), mean item score.

    Only categories with more than ``min_orders`` distinct orders are kept.
    """
    agg = items.groupBy("product_category_name").agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        count_where(F.col("is_late_delivery")).alias("_late"),
        F.avg("avg_review_score").alias("_score"))
    return agg.where(F.col("nb_orders") > F.lit(min_orders)).select(
        "product_category_name", "nb_orders",
        round2(pct("_late", "nb_orders")).alias("late_pct"),
        round2("_score").alias("avg_score"))


def category_delivery(fct_order_items: DataFrame, dim_products: DataFrame,
                      order_scores: DataFrame, min_orders: int = 100, n: int = 15) -> DataFrame:
    """Worst late rates among delivered items by category (NULL category included)."""
    items = delivered_item_scores(fct_order_items, dim_products, order_scores)
    return (category_delivery_stats(items, min_orders)
            .orderBy(F.desc_nulls_last("late_pct"), F.asc_nulls_last("product_category_name"))
            .limit(n))


def seller_delivery(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller over every line: revenue, distinct orders, delivered and late lines.

    One aggregation replaces the seller dimension joined to delivered items:
    lines are joined to their order's status on ``order_id`` (left join, so
    lines of unknown orders still count as sales), then grouped by seller with
    map-side partial aggregation, so the seller holding a large share of the
    lines is reduced before it is shuffled.
    """
    o = stg_orders.select("order_id", "order_status", "is_late_delivery")
    lines = stg_items.select("order_id", "seller_id", "price").join(o, "order_id", "left")
    delivered = is_delivered()
    return lines.groupBy("seller_id").agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("_rev"),
        count_where(delivered).alias("_delivered"),
        count_where(delivered & F.coalesce("is_late_delivery", F.lit(False))).alias("_late"))


def top_sellers(stg_sellers: DataFrame, stg_items: DataFrame, stg_orders: DataFrame,
                n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most item revenue among those with a delivered line."""
    s = seller_delivery(stg_items, stg_orders).where(F.col("_delivered") > 0)
    joined = s.join(stg_sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    return (joined.select("seller_id", "seller_state", "nb_orders",
                          to_double("_rev").alias("total_revenue"),
                          round2(pct("_late", "_delivered")).alias("late_pct"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("seller_id"))
            .limit(n))


def payment_mix(stg_payments: DataFrame) -> DataFrame:
    """Per payment type (NULL is a group): payments, value, share of all value, mean instalments.

    The share is taken over the aggregated rows, one per payment type, so the
    whole-frame window sees a handful of rows.
    """
    agg = stg_payments.groupBy("payment_type").agg(
        bigint(F.count(F.lit(1))).alias("nb_payments"),
        F.sum("payment_value").alias("_value"),
        F.avg("payment_installments").alias("_inst"))
    total = F.sum("_value").over(Window.partitionBy())
    return (agg.select("payment_type", "nb_payments",
                       F.col("_value").cast("double").alias("total_value"),
                       F.round(pct("_value", total), 6).alias("value_pct"),
                       round2("_inst").alias("avg_installments"))
            .orderBy(F.desc_nulls_last("total_value"), F.asc_nulls_last("payment_type")))


def review_response_time(stg_reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per review score: distinct answered reviews, mean and approximate median hours to answer.

    A review covering several orders appears once per order in the source, so
    reviews are first made distinct on (id, score, creation, answer). The
    median comes from a bounded quantile sketch (``percentile_approx``): it is
    a real answer time whose rank is within ``count / accuracy`` of the middle
    (exact while a score has fewer reviews than ``accuracy``), so the most
    common score never has to fit in one task.
    """
    reviews = (stg_reviews
               .where(F.col("review_created_at").isNotNull() & F.col("review_answered_at").isNotNull())
               .select("review_id", "review_score", "review_created_at", "review_answered_at")
               .distinct())
    hours = (F.timestamp_diff("MICROSECOND", F.col("review_created_at"), F.col("review_answered_at"))
             .cast("double") / F.lit(3_600_000_000.0))
    agg = reviews.withColumn("_hours", hours).groupBy("review_score").agg(
        bigint(F.count(F.lit(1))).alias("nb_reviews"),
        F.avg("_hours").alias("_mean"),
        F.percentile_approx("_hours", 0.5, accuracy).alias("_median"))
    return (agg.select("review_score", "nb_reviews", round2("_mean").alias("avg_response_hours"),
                       round2("_median").alias("approx_median_response_hours"))
            .orderBy(F.asc_nulls_last("review_score")))


def reconcile_payments(stg_orders: DataFrame, stg_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items and freight, with the likely reason.

    The three tables meet in one aggregation per order, so lines and payments
    never multiply each other and an order missing from one table still shows.
    """
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(22,2)")
    nothing, status = F.lit(None).cast("decimal(22,2)"), F.lit(None).cast("string").alias("order_status")
    owed = stg_items.select("order_id", status, money(F.col("price") + F.coalesce("freight_value", F.lit(0))).alias("owed"), nothing.alias("paid"))
    paid = stg_payments.select("order_id", status, nothing.alias("owed"), money(F.col("payment_value")).alias("paid"))
    orders = stg_orders.select("order_id", "order_status", nothing.alias("owed"), nothing.alias("paid"))
    sums = orders.unionByName(owed).unionByName(paid).groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.sum("owed").alias("_owed"), F.sum("paid").alias("_paid"))
    sides = sums.select("*", money(F.col("_owed")).alias("owed"), money(F.col("_paid")).alias("paid")).where("owed != paid")
    reason = (F.when(F.col("_owed").isNull(), "no_items").when(F.col("_paid").isNull(), "unpaid")
              .when(F.col("paid") > F.col("owed"), "overpaid").otherwise("underpaid"))
    return sides.select("order_id", "order_status", "owed", "paid",
                        (F.col("paid") - F.col("owed")).cast("decimal(22,2)").alias("difference"), reason.alias("reason"))
