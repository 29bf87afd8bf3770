"""Expected sales per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import month_start, ntz_literal

#: Months of sales that a forecast learns from; a whole year evens out the seasons.
MONTHS_LEARNED = 12
MONTHS_AHEAD = 3


def category_sales_forecast(fct_order_items: DataFrame, dim_products: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Units that each category will sell in the three months from ``cutoff`` (the start of a month) on.

    A straight line through the shop's monthly units of the last year gives the
    expected total, and each category gets its share of that year's units: most
    categories sell too few units a month for a trend of their own. Categories
    without a sale are expected to sell nothing.
    """
    start = F.lit(cutoff.date())
    bought = F.col("order_purchased_at")
    age = F.months_between(start, month_start(bought)).cast("long")  # 1 is the last month before the cutoff
    sold = fct_order_items.where((bought < ntz_literal(cutoff)) & (age <= MONTHS_LEARNED)).groupBy("product_id", age.alias("age")).agg(
        F.count("*").alias("n"))
    named = dim_products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    units = named.join(sold, "product_id", "left").groupBy("product_category_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("y"), F.coalesce(F.sum(F.col("n") * F.col("age")), F.lit(0)).alias("xy"), F.max("age").alias("k"))

    # least squares over ages 1 to k, where months without a sale count as 0
    total = units.agg(F.sum("y").alias("sum_y"), F.sum("xy").alias("sum_xy"), F.max("k").alias("months"))
    middle = (F.col("months") + 1) / 2
    spread = F.col("months") * (F.col("months") * F.col("months") - 1) / 12
    trend = total.select("sum_y", middle.alias("middle"), (F.col("sum_y") / F.col("months")).alias("mean"),
                         F.coalesce(F.try_divide(F.col("sum_xy") - middle * F.col("sum_y"), spread), F.lit(0.0)).alias("slope"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTHS_AHEAD - 1))).alias("ahead")
    level = F.greatest(F.col("mean") + F.col("slope") * (-F.col("ahead") - F.col("middle")), F.lit(0.0))
    # the trend is a single row
    return units.crossJoin(F.broadcast(trend)).select("*", ahead).select(
        "product_category_name", F.add_months(start, F.col("ahead")).alias("month"),
        F.coalesce(F.try_divide(F.col("y"), F.col("sum_y")) * level, F.lit(0.0)).alias("expected_units"))
