"""Profiling queries on the raw tables, built from a few generic helpers.

The helpers take a frame and column names: row counts, cardinality, group-size
histograms, largest groups, null profiles, missing children and duplicate
counts. Every one is a single aggregation (two stacked ones for histograms), so
each runs as one job with map-side partial aggregation; none brings rows to the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, count_where, date_anomaly, pct, round2
from marketlens.sources.raw import row_count_frame

# ---------------------------------------------------------------- generic helpers


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, nb_rows`` for each named frame, as one union."""
    return row_count_frame(dict(tables))


def cardinality(df: DataFrame, columns: Mapping[str, str], rows_as: str = "nb_rows") -> DataFrame:
    """Row count and exact distinct non-NULL count per column, in one row.

    ``columns`` maps output name -> input column.
    """
    return df.agg(bigint(F.count(F.lit(1))).alias(rows_as),
                  *[bigint(F.count_distinct(c)).alias(out) for out, c in columns.items()])


def tuple_key(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a tuple of columns that tells NULL apart from any value.

    Spark's hash skips NULL inputs, so ``(NULL, 'a')`` and ``('a', NULL)`` would
    collide; a bit mask of the NULL positions is hashed along with the values.
    """
    mask = sum(F.col(c).isNull().cast("int") * F.lit(1 << i) for i, c in enumerate(columns))
    return F.xxhash64(*[F.col(c) for c in columns], mask)


def approx_cardinality(df: DataFrame, columns: Mapping[str, object], rows_as: str = "nb_rows",
                       lg_k: int = 14) -> DataFrame:
    """Row count and HyperLogLog distinct estimates, in one pass.

    Uses DataSketches HLL sketches with ``2**lg_k`` buckets (relative standard
    error about 0.8% at the default 14). The sketch is a fixed-size object
    merged map-side, so the cost is one scan with a few kilobytes of state per
    task whatever the cardinality. A value of ``columns`` is either a column
    name (NULLs are not counted) or a list of names, counted as distinct tuples
    where NULL is a value of its own.
    """
    exprs = []
    for out, c in columns.items():
        e = F.col(c) if isinstance(c, str) else tuple_key(list(c))
        exprs.append(F.hll_sketch_estimate(F.hll_sketch_agg(e, lg_k)).cast("double").alias(out))
    return df.agg(bigint(F.count(F.lit(1))).alias(rows_as), *exprs)


def group_size_histogram(df: DataFrame, key: str, size_as: str, count_as: str) -> DataFrame:
    """How many groups of ``key`` have each size, ascending by size."""
    sizes = df.groupBy(key).agg(bigint(F.count(F.lit(1))).alias(size_as))
    return (sizes.groupBy(size_as).agg(bigint(F.count(F.lit(1))).alias(count_as))
            .orderBy(size_as))


def largest_groups(df: DataFrame, key: str, count_as: str, n: int, key_as: str | None = None,
                   extra: Sequence = ()) -> DataFrame:
    """The ``n`` largest groups of ``key``, ties by key ascending."""
    g = df.groupBy(F.col(key).alias(key_as or key)).agg(
        bigint(F.count(F.lit(1))).alias(count_as), *extra)
    return g.orderBy(F.desc(count_as), F.asc_nulls_last(key_as or key)).limit(n)


def null_profile(df: DataFrame, columns: Mapping[str, str], rows_as: str = "nb_rows") -> DataFrame:
    """Row count and NULL count per column, in one row."""
    return df.agg(bigint(F.count(F.lit(1))).alias(rows_as),
                  *[count_where(F.col(c).isNull()).alias(out) for out, c in columns.items()])


def missing_children(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows with no child row on ``key`` (a left anti join)."""
    return parent.join(child.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def duplicate_count(df: DataFrame, columns: Sequence[str], distinct_as: str = "nb_distinct",
                    rows_as: str = "nb_rows") -> DataFrame:
    """Rows against distinct tuples of ``columns``, NULL counting as a value."""
    return df.agg(bigint(F.count(F.lit(1))).alias(rows_as),
                  bigint(F.count_distinct(F.struct(*columns))).alias(distinct_as))


def count_rows(df: DataFrame, as_: str) -> DataFrame:
    return df.agg(bigint(F.count(F.lit(1))).alias(as_))


# ---------------------------------------------------------------- profiling queries

MAIN_TABLES = ("shop_orders", "shop_customers", "order_lines", "order_payments",
               "order_reviews", "catalog_products", "shop_sellers")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the seven main raw tables."""
    return row_counts({name: tables[name] for name in MAIN_TABLES})


def customer_key_cardinality(customers: DataFrame) -> DataFrame:
    return cardinality(customers, {"nb_customer_ids": "customer_id",
                                   "nb_people": "customer_unique_id"})


def approx_customer_key_cardinality(customers: DataFrame, lg_k: int = 14) -> DataFrame:
    return approx_cardinality(customers, {"approx_customer_ids": "customer_id",
                                          "approx_people": "customer_unique_id"}, lg_k=lg_k)


def orders_without_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return count_rows(missing_children(orders, reviews, "order_id"), "nb_orders")


def items_per_order(items: DataFrame) -> DataFrame:
    return group_size_histogram(items, "order_id", "nb_items", "nb_orders")


def payments_per_order(payments: DataFrame) -> DataFrame:
    return group_size_histogram(payments, "order_id", "nb_payments", "nb_orders")


def orders_per_customer(customers: DataFrame) -> DataFrame:
    return group_size_histogram(customers, "customer_unique_id", "nb_orders", "nb_customers")


def most_split_orders(payments: DataFrame, n: int = 5) -> DataFrame:
    return largest_groups(payments, "order_id", "nb_payments", n,
                          extra=[F.sum("payment_value").cast("decimal(22,2)").alias("total_paid")])


def nonpositive_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("payment_value") <= 0).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def nonpositive_payment_count(payments: DataFrame) -> DataFrame:
    return count_rows(nonpositive_payments(payments), "nb_payments")


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status and their share of all orders; the window runs over the few status rows."""
    g = orders.groupBy("order_status").agg(bigint(F.count(F.lit(1))).alias("nb_orders"))
    share = round2(pct("nb_orders", F.sum("nb_orders").over(Window.partitionBy())))
    return (g.withColumn("pct", share)
            .orderBy(F.desc("nb_orders"), F.asc_nulls_last("order_status")))


def unreviewed_by_status(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    g = missing_children(orders, reviews, "order_id").groupBy("order_status").agg(
        bigint(F.count(F.lit(1))).alias("nb_orders"))
    return g.orderBy(F.desc("nb_orders"), F.asc_nulls_last("order_status"))


def order_payments_lookup(payments: DataFrame, order_id: str) -> DataFrame:
    return payments.where(F.col("order_id") == F.lit(order_id)).select(
        "order_id", "payment_type", "payment_installments", "payment_value")


def most_frequent_customer(customers: DataFrame) -> DataFrame:
    known = customers.where(F.col("customer_unique_id").isNotNull())
    return largest_groups(known, "customer_unique_id", "nb_orders", 1)


def product_null_profile(products: DataFrame) -> DataFrame:
    return null_profile(products, {"nulls_category": "product_category_name",
                                   "nulls_weight": "product_weight_g",
                                   "nulls_length": "product_length_cm",
                                   "nulls_description": "product_description_lenght"})


def _raw_date_anomaly() -> Column:
    return date_anomaly("order_purchase_timestamp", "order_approved_at",
                        "order_delivered_customer_date")


def date_anomaly_count(orders: DataFrame) -> DataFrame:
    return orders.agg(count_where(_raw_date_anomaly()).alias("nb_orders"))


def date_anomalies_by_status(orders: DataFrame) -> DataFrame:
    return (orders.where(_raw_date_anomaly()).groupBy("order_status")
            .agg(bigint(F.count(F.lit(1))).alias("nb_orders"))
            .orderBy(F.desc("nb_orders"), F.asc_nulls_last("order_status")))


def late_delivery_rate(orders: DataFrame) -> DataFrame:
    delivered = orders.where(F.col("order_status") == F.lit("delivered"))
    agg = delivered.agg(
        bigint(F.count(F.lit(1))).alias("nb_delivered"),
        count_where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .alias("nb_late"))
    return agg.select("nb_delivered", "nb_late", round2(pct("nb_late", "nb_delivered")).alias("late_pct"))


def _translated_flag(products: DataFrame, translation: DataFrame) -> DataFrame:
    keys = translation.select(F.col("product_category_name").alias("_key")).distinct()
    p = products.select("product_category_name")
    return p.join(keys, p["product_category_name"] == keys["_key"], "left").select(
        "product_category_name", F.col("_key").isNotNull().alias("_translated"))


def translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct categories, how many are translated, and product rows left untranslated."""
    f = _translated_flag(products, translation)
    return f.agg(
        bigint(F.count_distinct("product_category_name")).alias("nb_categories"),
        bigint(F.count_distinct(F.when(F.col("_translated"), F.col("product_category_name"))))
        .alias("nb_translated"),
        count_where(~F.col("_translated")).alias("nb_untranslated_products"))


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    p = products.where(F.col("product_category_name").isNotNull()).select("product_category_name")
    return (p.join(translation.select("product_category_name"), "product_category_name", "left_anti")
            .distinct().orderBy("product_category_name"))


def empty_products(products: DataFrame) -> DataFrame:
    cond = (F.col("product_category_name").isNull() & F.col("product_description_lenght").isNull()
            & F.col("product_weight_g").isNull())
    return products.agg(count_where(cond).alias("nb_products"))


GEO_COLUMNS = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
               "geolocation_city", "geolocation_state")


def geolocation_cardinality(geo: DataFrame) -> DataFrame:
    return cardinality(geo, {"nb_zip_prefixes": "geolocation_zip_code_prefix"})


def approx_geolocation_cardinality(geo: DataFrame, lg_k: int = 14) -> DataFrame:
    return approx_cardinality(geo, {"approx_zip_prefixes": "geolocation_zip_code_prefix",
                                    "approx_distinct_points": list(GEO_COLUMNS)}, lg_k=lg_k)


def densest_zip_prefixes(geo: DataFrame, n: int = 10) -> DataFrame:
    return largest_groups(geo, "geolocation_zip_code_prefix", "nb_points", n,
                          key_as="zip_code_prefix")


def geolocation_duplicates(geo: DataFrame) -> DataFrame:
    return duplicate_count(geo, GEO_COLUMNS)
