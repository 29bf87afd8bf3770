"""Delivery analyses: delivery time by customer state and by shipping distance.

Distances use the location points: each zip prefix gets a centroid, the median
latitude and longitude of its distinct points. The median comes from a
bounded quantile sketch (``percentile_approx``), so a prefix holding a large
share of the points never has to fit in one task, and the few points far
outside the country do not pull a centroid away. The centroid table has one
row per zip prefix, a set bounded by the postal system rather than by sales,
so joining it to sellers and customers stays cheap at any order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, count_where, is_delivered, mean_of, pct, round2

EARTH_RADIUS_KM = 6371.0

# Upper bounds (km) of the distance bands; the last band is open-ended.
DISTANCE_BANDS_KM = (50, 200, 500, 1000)


def zip_centroids(stg_geolocation: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median latitude and longitude of each zip prefix's distinct points.

    The medians are exact while a prefix has fewer than ``accuracy`` points;
    beyond that they are real coordinates whose rank is within
    ``count / accuracy`` of the middle.
    """
    located = stg_geolocation.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy("zip_code_prefix").agg(
        F.percentile_approx("latitude", 0.5, accuracy).alias("lat"),
        F.percentile_approx("longitude", 0.5, accuracy).alias("lng"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km: Column, bounds: Sequence[int] = DISTANCE_BANDS_KM) -> Column:
    """``0-50``, ``50-200`` ... ``1000+`` km, or ``unknown`` without a distance."""
    expr = F.when(km.isNull(), F.lit("unknown"))
    lo = 0
    for hi in bounds:
        expr = expr.when(km < hi, F.lit(f"{lo}-{hi}"))
        lo = hi
    return expr.otherwise(F.lit(f"{lo}+"))


def delivery_time_by_state(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state at order time: delivered orders, mean delivery days, late rate.

    Delivered orders are those with status ``delivered`` and a customer
    delivery date. Sorted by mean delivery days, slowest first.
    """
    delivered = fct_orders.where((F.col("order_status") == "delivered")
                                 & F.col("order_delivered_customer_at").isNotNull())
    rows = delivered.join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
    agg = rows.groupBy("customer_state").agg(
        bigint(F.count(F.lit(1))).alias("nb_delivered"),
        F.sum("delivery_days").alias("_days"),
        count_where(F.col("is_late_delivery")).alias("_late"))
    return (agg.select("customer_state", "nb_delivered",
                       round2(mean_of("_days", "nb_delivered")).alias("avg_delivery_days"),
                       round2(pct("_late", "nb_delivered")).alias("late_pct"))
            .orderBy(F.desc_nulls_last("avg_delivery_days"), F.asc_nulls_last("customer_state")))


def delivery_by_distance(stg_order_items: DataFrame, fct_orders: DataFrame, stg_sellers: DataFrame,
                         stg_customers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Delivered items by seller-to-customer distance band: orders, items, mean days, late rate.

    Each delivered item is placed from its seller's zip centroid to its
    customer's zip centroid (the customer row of the order); items with a
    missing centroid fall in ``unknown``. ``avg_delivery_days`` is the mean over
    items of their order's delivery days; ``late_pct`` is late items over items.
    """
    cent = zip_centroids(stg_geolocation)
    seller_at = stg_sellers.join(cent, stg_sellers["seller_zip_code_prefix"] == cent["zip_code_prefix"],
                                 "left").select("seller_id", F.col("lat").alias("s_lat"),
                                                F.col("lng").alias("s_lng"))
    customer_at = stg_customers.join(
        cent, stg_customers["customer_zip_code_prefix"] == cent["zip_code_prefix"], "left").select(
        "customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    delivered = fct_orders.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "is_late_delivery", "delivery_days")
    rows = (stg_order_items.select("order_id", "seller_id").join(delivered, "order_id")
            .join(seller_at, "seller_id", "left")
            .join(customer_at, "customer_id", "left"))
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    agg = rows.groupBy(distance_band(km).alias("distance_band")).agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        bigint(F.count(F.lit(1))).alias("nb_items"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_n_days"),
        count_where(F.col("is_late_delivery")).alias("_late"))
    order = F.when(F.col("distance_band") == "unknown", F.lit(1 << 20)).otherwise(
        F.split(F.col("distance_band"), "[-+]").getItem(0).cast("int"))
    return (agg.select("distance_band", "nb_orders", "nb_items",
                       round2(mean_of("_days", "_n_days")).alias("avg_delivery_days"),
                       round2(pct("_late", "nb_items")).alias("late_pct"))
            .orderBy(order))


def late_delivery_causes(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Per seller, how many delivered orders came late, and through whom.

    An order is late by the seller if it was handed over so long after the
    seller's last shipping limit that a punctual handover would have kept the
    promised date, else by the carrier; without a handover time or limit it stays
    unexplained. An order counts once for each of its sellers.
    """
    due = stg_items.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_at").alias("due"))
    sold = due.join(stg_orders.where(is_delivered()), "order_id")
    late = F.coalesce(F.col("order_delivered_customer_at") > F.col("order_estimated_delivery_at"), F.lit(False))
    delay = F.col("order_delivered_customer_at") - F.col("order_estimated_delivery_at")
    handover = F.col("order_delivered_carrier_at") - F.col("due")
    return sold.groupBy("seller_id").agg(
        bigint(F.count("*")).alias("nb_orders"), count_where(late).alias("nb_late"),
        count_where(late & (handover >= delay)).alias("nb_late_by_seller"),
        count_where(late & (handover < delay)).alias("nb_late_by_carrier"),
        count_where(late & handover.isNull()).alias("nb_late_unexplained"))
