"""Dashboard queries and their shared period and state filter.

The overview and loyalty pages take a ``PageFilter``: a purchase period (both
end days included) and an optional list of states. The state filter looks at
the state of the order's own customer row, i.e. the address used for that
order, while people are shown with their latest state, so a top customer can
show a state outside the filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    as_date, bigint, count_where, is_delivered, is_live, mean_of, month_start, pct,
    purchase_period, round2, to_double)
from marketlens.operators import reports
from marketlens.sources.warehouse import PARTITION_COLUMN


@dataclass(frozen=True)
class PageFilter:
    """Purchase period ``[start, end]`` (whole days) and states (empty = all)."""

    start: dt.date = dt.date(2017, 1, 1)
    end: dt.date = dt.date(2018, 8, 31)
    states: tuple[str, ...] = field(default_factory=tuple)

    @classmethod
    def of(cls, start: dt.date | str = dt.date(2017, 1, 1), end: dt.date | str = dt.date(2018, 8, 31),
           states: Sequence[str] = ()) -> PageFilter:
        return cls(as_date(start), as_date(end), tuple(states))

    def period(self, ts: str = "order_purchased_at") -> Column:
        return purchase_period(ts, self.start, self.end)

    def months(self, month_column: str = PARTITION_COLUMN) -> Column:
        """The period on a ``yyyy-MM`` month column, for pruning month partitions."""
        c = F.col(month_column)
        return (c >= F.lit(f"{self.start:%Y-%m}")) & (c <= F.lit(f"{self.end:%Y-%m}"))


def filter_orders(fct_orders: DataFrame, stg_customers: DataFrame,
                  flt: PageFilter = PageFilter()) -> DataFrame:
    """Order facts purchased in the period and, with states, placed from one of them.

    The period is a plain range on the purchase time, pushed into the scan;
    on a stored fact that carries its ``purchase_month`` partition column the
    same period also prunes month folders. The state test is a left semi join
    with the matching customer rows, so an order is never duplicated and its
    columns stay as they are.
    """
    out = fct_orders.where(flt.period())
    if PARTITION_COLUMN in fct_orders.columns:
        out = out.where(flt.months())
    if flt.states:
        chosen = stg_customers.where(F.col("customer_state").isin(*flt.states)).select("customer_id")
        out = out.join(chosen, "customer_id", "left_semi")
    return out.select(fct_orders.columns)


def in_filter(stg_customers_state: Column, flt: PageFilter) -> Column:
    """The page filter as a predicate over ``customer_orders`` rows."""
    cond = flt.period()
    if flt.states:
        cond = cond & stg_customers_state.isin(*flt.states)
    return cond


def customer_states(dim_customers: DataFrame) -> DataFrame:
    """Distinct known latest states, ascending: the choices of the state filter."""
    return (dim_customers.where(F.col("customer_state").isNotNull())
            .select("customer_state").distinct().orderBy("customer_state"))


def overview_kpis(fct_orders: DataFrame, stg_customers: DataFrame,
                  flt: PageFilter = PageFilter()) -> DataFrame:
    """One row: live orders, payment revenue, mean basket and late rate under the filter.

    ``late_pct`` puts late orders of any live status over delivered orders, so it
    can differ from the rate among delivered orders; NULL with none delivered.
    """
    live = filter_orders(fct_orders, stg_customers, flt).where(is_live())
    agg = live.agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        F.sum("total_payment_value").alias("_rev"),
        F.count("total_payment_value").alias("_n"),
        count_where(F.coalesce("is_late_delivery", F.lit(False))).alias("_late"),
        count_where(is_delivered()).alias("_delivered"))
    return agg.select("nb_orders", to_double("_rev").alias("revenue"),
                      round2(mean_of("_rev", "_n")).alias("avg_basket"),
                      round2(pct("_late", "_delivered")).alias("late_pct"))


def monthly_trend(fct_orders: DataFrame, stg_customers: DataFrame,
                  flt: PageFilter = PageFilter()) -> DataFrame:
    """Live orders and payment revenue per purchase month under the filter."""
    live = filter_orders(fct_orders, stg_customers, flt).where(is_live())
    agg = live.groupBy(month_start("order_purchased_at").alias("month")).agg(
        bigint(F.count_distinct("order_id")).alias("nb_orders"),
        to_double(F.sum("total_payment_value")).alias("revenue"))
    return agg.orderBy("month")


def status_breakdown(fct_orders: DataFrame, stg_customers: DataFrame,
                     flt: PageFilter = PageFilter()) -> DataFrame:
    """Orders and payment revenue per status under the filter, cancelled included."""
    return reports.revenue_by_status(filter_orders(fct_orders, stg_customers, flt))


def filtered_people(stg_customers: DataFrame, fct_orders: DataFrame, flt: PageFilter) -> DataFrame:
    """People with at least one order in the filter, their filtered revenue and lifetime figures."""
    people = reports.person_revenue(stg_customers, fct_orders, in_filter(F.col("customer_state"), flt))
    return people.where(F.col("_n_rows") > 0)


def loyalty_segments(stg_customers: DataFrame, fct_orders: DataFrame,
                     flt: PageFilter = PageFilter()) -> DataFrame:
    """People and filtered payment revenue per lifetime loyalty type."""
    p = filtered_people(stg_customers, fct_orders, flt)
    return p.groupBy("customer_type").agg(
        bigint(F.count(F.lit(1))).alias("nb_customers"),
        to_double(F.sum("_rev")).alias("revenue"))


def top_customers_ranked(stg_customers: DataFrame, fct_orders: DataFrame,
                         flt: PageFilter = PageFilter(), n: int = 10) -> DataFrame:
    """The ``n`` people with the most filtered revenue, with their ids, best first."""
    p = filtered_people(stg_customers, fct_orders, flt)
    return (p.select("customer_unique_id", "nb_orders", "customer_state",
                     to_double(F.coalesce("_rev", F.lit(0))).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_unique_id"))
            .limit(n))


def top_customers_filtered(stg_customers: DataFrame, fct_orders: DataFrame,
                           flt: PageFilter = PageFilter(), n: int = 10) -> DataFrame:
    """As ``top_customers_ranked`` but without the person id, in the same order."""
    return top_customers_ranked(stg_customers, fct_orders, flt, n).select(
        "nb_orders", "customer_state", "revenue")


def customers_by_state(dim_customers: DataFrame, states: Sequence[str] = ()) -> DataFrame:
    """People per latest state, most first; follows the state list, not the period."""
    d = dim_customers
    if states:
        d = d.where(F.col("customer_state").isin(*states))
    return (d.groupBy("customer_state").agg(bigint(F.count(F.lit(1))).alias("nb_customers"))
            .orderBy(F.desc("nb_customers"), F.asc_nulls_last("customer_state")))


def category_revenue(dim_products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` named categories with the most item revenue."""
    named = dim_products.where(F.col("product_category_name").isNotNull())
    return (named.groupBy("product_category_name")
            .agg(to_double(F.sum("total_revenue")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc("product_category_name"))
            .limit(n))


def catalog_totals(dim_products: DataFrame) -> DataFrame:
    """Item revenue and product count over the whole catalogue."""
    return dim_products.agg(to_double(F.sum("total_revenue")).alias("revenue"),
                            bigint(F.count(F.lit(1))).alias("nb_products"))


def top_products(dim_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most item revenue, with category and units sold."""
    return (dim_products.select("product_id", "product_category_name", "nb_times_sold",
                                to_double("total_revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"))
            .limit(n))


def category_delivery_all(fct_order_items: DataFrame, dim_products: DataFrame,
                          order_scores: DataFrame, min_orders: int = 100) -> DataFrame:
    """Late rate and score of every named category with enough delivered orders."""
    items = reports.delivered_item_scores(fct_order_items, dim_products, order_scores)
    items = items.where(F.col("product_category_name").isNotNull())
    return (reports.category_delivery_stats(items, min_orders)
            .orderBy(F.desc_nulls_last("late_pct"), F.asc("product_category_name")))


def review_distribution(stg_reviews: DataFrame) -> DataFrame:
    """Review and order pairs per score, ascending."""
    return (stg_reviews.groupBy("review_score").agg(bigint(F.count(F.lit(1))).alias("nb_reviews"))
            .orderBy(F.asc_nulls_last("review_score")))


def seller_leaderboard(stg_sellers: DataFrame, stg_items: DataFrame, stg_orders: DataFrame,
                       n: int = 10) -> DataFrame:
    """The sellers page's top list: the same result as ``top_sellers``."""
    return reports.top_sellers(stg_sellers, stg_items, stg_orders, n)


def sellers_by_state(dim_sellers: DataFrame) -> DataFrame:
    """Sellers and their item revenue per state, revenue descending."""
    return (dim_sellers.groupBy("seller_state").agg(
        bigint(F.count(F.lit(1))).alias("nb_sellers"),
        to_double(F.sum("total_revenue")).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("seller_state")))
