"""Reports that follow people, categories and orders over the months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, is_live, month_start, pct, to_double
from marketlens.operators.marts import customer_orders
from marketlens.operators.status_history import status_periods


def customer_cohorts(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Returning people, their orders and what they paid, per month of first purchase and months since.

    Orders of every status count. They are first added up per person and month,
    so even a person with very many orders moves as a few rows.
    """
    visits = customer_orders(stg_customers, fct_orders).where("customer_unique_id IS NOT NULL").groupBy(
        "customer_unique_id", month_start("order_purchased_at").alias("month")).agg(
        F.count("*").alias("n"), F.sum("total_payment_value").alias("paid"))
    first = visits.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    cohorts = visits.join(first, "customer_unique_id").groupBy("cohort_month", months.alias("months_since")).agg(
        bigint(F.count("*")).alias("nb_customers"), bigint(F.sum("n")).alias("nb_orders"), to_double(F.sum("paid")).alias("revenue"))
    # everyone in a cohort ordered in its first month
    sizes = cohorts.where("months_since = 0").select("cohort_month", F.col("nb_customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "nb_customers", "nb_orders", "revenue",
        pct("nb_customers", "cohort_size").alias("retention_pct"))


def category_monthly_revenue(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item revenue and lines sold per named category and purchase month.

    Lines are added up per product and month before they meet the products, so a
    product that sells very often costs no more to join than any other.
    """
    sold = fct_order_items.groupBy("product_id", month_start("order_purchased_at").alias("month")).agg(
        F.sum("price").alias("revenue"), F.count("*").alias("n"))
    named = dim_products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    return sold.join(named, "product_id").groupBy("product_category_name", "month").agg(
        to_double(F.sum("revenue")).alias("revenue"), bigint(F.sum("n")).alias("nb_sales"))


def revenue_restatements(fct_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Each purchase month's live orders and revenue as they stood at the start of every later month.

    ``as_of`` runs up to the first month start after every purchase and status
    report. Orders are first added up per purchase month and the stretch of
    month starts at which one status held, so what is spread over the month
    starts does not grow with the number of orders.
    """
    end = fct_orders.select(F.col("order_purchased_at").alias("at")).unionByName(
        updates.select(F.col("updated_at").alias("at"))).agg(F.add_months(month_start(F.max("at")), 1).alias("end"))
    periods = status_periods(fct_orders, updates).where(F.coalesce(is_live(), F.lit(False)))
    orders = fct_orders.select("order_id", month_start("order_purchased_at").alias("month"), "total_payment_value")
    # a report counts from the first month start after it
    live = periods.join(orders, "order_id").select(
        "month", F.add_months(month_start("valid_from"), 1).alias("begins"),
        F.add_months(month_start("valid_to"), 1).alias("ends"), F.lit(1).alias("n"), "total_payment_value")
    # one empty row per month, as months without a live order are shown too
    months = orders.select("month", F.lit(None).cast("date").alias("begins"), F.lit(None).cast("date").alias("ends"),
                           F.lit(0).alias("n"), F.lit(0).cast("decimal(22,2)").alias("total_payment_value")).distinct()
    sums = live.unionByName(months).groupBy("month", "begins", "ends").agg(
        F.sum("n").alias("n"), F.sum("total_payment_value").alias("paid"))
    first, last = F.greatest("begins", F.add_months("month", 1)), F.coalesce(F.add_months("ends", -1), "end")
    spread = sums.crossJoin(F.broadcast(end)).where(first <= last).select(
        "month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "n", "paid")
    return spread.groupBy("month", "as_of").agg(bigint(F.sum("n")).alias("nb_orders"), to_double(F.sum("paid")).alias("revenue"))
