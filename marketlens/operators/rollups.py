"""A daily order rollup that answers the overview page without touching the facts.

The overview page filters orders by purchase day and by the state of the
order's own customer row, then counts orders, sums payments, and counts late
and delivered orders. All of these add up across days, states and statuses,
so one row per (purchase day, state, status) holds everything the page needs.
The rollup's size is bounded by calendar days x states x statuses, not by
the number of orders, so serving the page from it costs the same at any
volume. Order counts add up because every order lies in exactly one group
(order ids are unique); revenue is an exact decimal sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    DEAD_STATUSES, bigint, count_where, is_delivered, mean_of, month_start, pct, round2, to_double)
from marketlens.operators.dashboard import PageFilter


def daily_order_rollup(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One row per (purchase_date, customer_state, order_status) with additive order figures.

    ``customer_state`` is the state of the order's own customer row (NULL when
    the row or its state is missing). Columns: ``nb_orders``, ``revenue``
    (decimal sum of payments), ``nb_late`` (orders flagged late) and
    ``nb_delivered`` (orders with status delivered).
    """
    states = stg_customers.select("customer_id", "customer_state")
    rows = fct_orders.select("customer_id", "order_status", "order_purchased_at", "total_payment_value",
                             "is_late_delivery").join(states, "customer_id", "left")
    return rows.groupBy(F.to_date("order_purchased_at").alias("purchase_date"), "customer_state",
                        "order_status").agg(
        bigint(F.count(F.lit(1))).alias("nb_orders"),
        F.sum("total_payment_value").cast("decimal(22,2)").alias("revenue"),
        count_where(F.coalesce("is_late_delivery", F.lit(False))).alias("nb_late"),
        count_where(is_delivered()).alias("nb_delivered"))


def _in_filter(rollup: DataFrame, flt: PageFilter) -> DataFrame:
    out = rollup.where((F.col("purchase_date") >= F.lit(flt.start)) & (F.col("purchase_date") <= F.lit(flt.end)))
    if flt.states:
        out = out.where(F.col("customer_state").isin(*flt.states))
    return out


def _live(rollup: DataFrame) -> DataFrame:
    return rollup.where(~F.col("order_status").isin(*DEAD_STATUSES))


def overview_kpis(rollup: DataFrame, flt: PageFilter = PageFilter()) -> DataFrame:
    """Headline figures of the overview page, from the rollup."""
    agg = _live(_in_filter(rollup, flt)).agg(
        F.coalesce(F.sum("nb_orders"), F.lit(0)).cast("bigint").alias("nb_orders"),
        F.sum("revenue").alias("_rev"),
        F.sum("nb_late").alias("_late"),
        F.sum("nb_delivered").alias("_delivered"))
    return agg.select("nb_orders", to_double("_rev").alias("revenue"),
                      round2(mean_of("_rev", "nb_orders")).alias("avg_basket"),
                      round2(pct("_late", "_delivered")).alias("late_pct"))


def monthly_trend(rollup: DataFrame, flt: PageFilter = PageFilter()) -> DataFrame:
    """Live orders and payment revenue per purchase month, from the rollup."""
    return (_live(_in_filter(rollup, flt)).groupBy(month_start("purchase_date").alias("month"))
            .agg(bigint(F.sum("nb_orders")).alias("nb_orders"), to_double(F.sum("revenue")).alias("revenue"))
            .orderBy("month"))


def status_breakdown(rollup: DataFrame, flt: PageFilter = PageFilter()) -> DataFrame:
    """Orders and payment revenue per status, cancelled included, from the rollup."""
    return (_in_filter(rollup, flt).groupBy("order_status")
            .agg(bigint(F.sum("nb_orders")).alias("nb_orders"), to_double(F.sum("revenue")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("order_status")))
