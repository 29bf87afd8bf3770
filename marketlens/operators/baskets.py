"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, to_double


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance they do.

    A basket is the set of products of one order. Orders are small, so each
    basket forms its own pairs in place and only counts travel on: a product that lies in
    a third of all baskets is added up where its pairs arise, not in one task.
    ``lift`` compares the shared baskets with those expected if the two were
    bought independently.
    """
    baskets = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))
    sales = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(bigint(F.count("*")).alias("n"))
    total = baskets.agg(F.count("*").alias("nb_baskets"))
    first = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
    shared = pairs.groupBy("product_a", "product_b").agg(bigint(F.count("*")).alias("nb_orders"))
    known = (shared.join(sales.select(F.col("product").alias("product_a"), F.col("n").alias("nb_orders_a")), "product_a")
             .join(sales.select(F.col("product").alias("product_b"), F.col("n").alias("nb_orders_b")), "product_b")
             .crossJoin(F.broadcast(total)))
    expected = to_double("nb_orders_a") * to_double("nb_orders_b")
    return known.select("product_a", "product_b", "nb_orders", "nb_orders_a", "nb_orders_b",
                        (to_double("nb_orders") * F.col("nb_baskets") / expected).alias("lift"))
