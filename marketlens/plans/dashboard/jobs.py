"""Dashboard jobs: every query of the five pages, and each page as one result.

Queries take the page filter's defaults (2017-01-01 to 2018-08-31, all states)
unless given ``start``, ``end`` and ``states``. Given ``warehouse_root``, a query
reads the published models there instead of planning them from raw inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.operators import dashboard as d
from marketlens.operators import insights, rollups
from marketlens.operators.marts import reviews_per_order_totals
from marketlens.plans.models import Models
from marketlens.plans.sections import sections
from marketlens.plans.warehouse.jobs import open_daily_rollup, open_warehouse

DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2018, 8, 31)


def _m(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> Models:
    """Models of the published warehouse at ``warehouse_root`` if given, else planned from raw inputs."""
    if warehouse_root:
        return open_warehouse(spark, warehouse_root)
    return Models.from_dir(spark, base_dir)


def _flt(start, end, states) -> d.PageFilter:
    return d.PageFilter.of(start, end, states)


def filter_orders(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """Order facts purchased in the period (both end days included).

    With ``states``, only orders whose own customer row lies in one of them.
    """
    m = _m(spark, base_dir, warehouse_root)
    return d.filter_orders(m.fct_orders, m.stg_customers, _flt(start, end, states))


def customer_states(spark: SparkSession, base_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """The latest known customer states, ascending: the choices of the state filter."""
    return d.customer_states(_m(spark, base_dir, warehouse_root).dim_customers)


def overview_kpis(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """Live orders, payment revenue, mean basket and late rate under the page filter."""
    m = _m(spark, base_dir, warehouse_root)
    return d.overview_kpis(m.fct_orders, m.stg_customers, _flt(start, end, states))


def monthly_trend(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """Live orders and payment revenue per purchase month under the page filter."""
    m = _m(spark, base_dir, warehouse_root)
    return d.monthly_trend(m.fct_orders, m.stg_customers, _flt(start, end, states))


def status_breakdown(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                     states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """Orders and payment revenue per status under the page filter."""
    m = _m(spark, base_dir, warehouse_root)
    return d.status_breakdown(m.fct_orders, m.stg_customers, _flt(start, end, states))


def loyalty_segments(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                     states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """People and payment revenue per lifetime loyalty type under the page filter."""
    m = _m(spark, base_dir, warehouse_root)
    return d.loyalty_segments(m.stg_customers, m.fct_orders, _flt(start, end, states))


def top_customers_filtered(spark: SparkSession, base_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END, states: Sequence[str] = (), n: int = 10,
                           warehouse_root: str | None = None) -> DataFrame:
    """Lifetime orders, latest state and filtered revenue of the ``n`` best people, ids hidden."""
    m = _m(spark, base_dir, warehouse_root)
    return d.top_customers_filtered(m.stg_customers, m.fct_orders, _flt(start, end, states), n)


def customers_by_state(spark: SparkSession, base_dir: str, states: Sequence[str] = (),
                       warehouse_root: str | None = None) -> DataFrame:
    """People per latest state, following ``states`` but not the period."""
    return d.customers_by_state(_m(spark, base_dir, warehouse_root).dim_customers, states)


def category_revenue(spark: SparkSession, base_dir: str, n: int = 15,
                     warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` named categories with the most item revenue."""
    return d.category_revenue(_m(spark, base_dir, warehouse_root).dim_products, n)


def catalog_totals(spark: SparkSession, base_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Item revenue and product count of the whole catalogue."""
    return d.catalog_totals(_m(spark, base_dir, warehouse_root).dim_products)


def top_products(spark: SparkSession, base_dir: str, n: int = 10,
                 warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` products with the most item revenue."""
    return d.top_products(_m(spark, base_dir, warehouse_root).dim_products, n)


def category_delivery_all(spark: SparkSession, base_dir: str, min_orders: int = 100,
                          warehouse_root: str | None = None) -> DataFrame:
    """Late rate and mean score of every named category with more than ``min_orders`` delivered orders."""
    m = _m(spark, base_dir, warehouse_root)
    return d.category_delivery_all(m.fct_order_items, m.dim_products, reviews_per_order_totals(m.stg_reviews), min_orders)


def review_distribution(spark: SparkSession, base_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Review and order pairs per review score."""
    return d.review_distribution(_m(spark, base_dir, warehouse_root).stg_reviews)


def seller_leaderboard(spark: SparkSession, base_dir: str, n: int = 10,
                       warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` sellers with the most item revenue, with their late rate over delivered lines."""
    m = _m(spark, base_dir, warehouse_root)
    return d.seller_leaderboard(m.stg_sellers, m.stg_order_items, m.stg_orders, n)


def daily_order_rollup(spark: SparkSession, base_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Orders, payment revenue, late and delivered orders per purchase day, order-time state and status."""
    m = _m(spark, base_dir, warehouse_root)
    return rollups.daily_order_rollup(m.fct_orders, m.stg_customers)


def sellers_by_state(spark: SparkSession, base_dir: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Sellers and their item revenue per seller state."""
    return d.sellers_by_state(_m(spark, base_dir, warehouse_root).dim_sellers)


# ---------------------------------------------------------------- derived metrics and labels


def segment_shares(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                   states: Sequence[str] = (), warehouse_root: str | None = None) -> DataFrame:
    """Each loyalty segment's share of people and of revenue under the page filter."""
    return insights.segment_shares(loyalty_segments(spark, base_dir, start, end, states, warehouse_root=warehouse_root))


def ranked_customers(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                     states: Sequence[str] = (), n: int = 10,
                     warehouse_root: str | None = None) -> DataFrame:
    """The filtered top customers numbered 1, 2, 3 ... without shared ranks."""
    m = _m(spark, base_dir, warehouse_root)
    top = d.top_customers_ranked(m.stg_customers, m.fct_orders, _flt(start, end, states), n)
    return insights.ranked_customers(top)


def top_category_share(spark: SparkSession, base_dir: str, k: int = 3,
                       warehouse_root: str | None = None) -> DataFrame:
    """Share of all item revenue taken by the ``k`` best named categories."""
    products = _m(spark, base_dir, warehouse_root).dim_products
    return insights.top_category_share(d.category_revenue(products, k), d.catalog_totals(products), k)


def worst_late_categories(spark: SparkSession, base_dir: str, n: int = 15,
                          warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` highest category late rates, listed in ascending order."""
    return insights.worst_late_categories(category_delivery_all(spark, base_dir, warehouse_root=warehouse_root), n)


def top_seller_state(spark: SparkSession, base_dir: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """The most common state among the top sellers and how many are based there."""
    return insights.top_seller_state(seller_leaderboard(spark, base_dir, warehouse_root=warehouse_root))


def leading_state_share(spark: SparkSession, base_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """The seller state with the most item revenue and its share of all seller revenue."""
    return insights.leading_state_share(sellers_by_state(spark, base_dir, warehouse_root=warehouse_root))


def late_score_correlation(spark: SparkSession, base_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Correlation of category late rate and score, with a verdict."""
    return insights.late_score_correlation(category_delivery_all(spark, base_dir, warehouse_root=warehouse_root))


def label_categories(spark: SparkSession, base_dir: str,
                     mapping: Mapping[str, str] | None = None,
                     warehouse_root: str | None = None) -> DataFrame:
    """Display label of every category of the product dimension (caller's labels, default none)."""
    return labels.label_categories(_m(spark, base_dir, warehouse_root).dim_products, "product_category_name",
                                   mapping or {})


def label_codes(spark: SparkSession, base_dir: str,
                mapping: Mapping[str, str] = labels.STATUS_LABELS,
                keep_unknown: bool = True, warehouse_root: str | None = None) -> DataFrame:
    """Display label of every order status (unknown codes pass through by default)."""
    return labels.label_codes(_m(spark, base_dir, warehouse_root).stg_orders, "order_status", mapping, keep_unknown)


def abbreviate_ids(spark: SparkSession, base_dir: str, width: int = 8,
                   warehouse_root: str | None = None) -> DataFrame:
    """The seller leaderboard with seller ids shortened for display."""
    return labels.abbreviate_ids(seller_leaderboard(spark, base_dir, warehouse_root=warehouse_root), "seller_id", width)


# ---------------------------------------------------------------- whole pages


def dashboard_overview_page(spark: SparkSession, base_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END, states: Sequence[str] = (),
                            warehouse_root: str | None = None) -> DataFrame:
    """Headline figures, monthly trend and revenue by labelled status for the filter.

    Each page reads the published warehouse at ``warehouse_root`` when given;
    this one then answers from the stored daily order rollup, whose size does
    not grow with the number of orders.
    """
    f = _flt(start, end, states)
    if warehouse_root:
        daily = open_daily_rollup(spark, warehouse_root)
        kpis, trend = rollups.overview_kpis(daily, f), rollups.monthly_trend(daily, f)
        by_status = rollups.status_breakdown(daily, f)
    else:
        m = _m(spark, base_dir)
        kpis, trend = d.overview_kpis(m.fct_orders, m.stg_customers, f), d.monthly_trend(m.fct_orders, m.stg_customers, f)
        by_status = d.status_breakdown(m.fct_orders, m.stg_customers, f)
    by_status = by_status.withColumn("status_label",
                                     labels.code_label("order_status", labels.STATUS_LABELS))
    return sections({
        "kpis": (kpis, []),
        "monthly_trend": (trend, ["month"]),
        "status_breakdown": (by_status, [F.desc("revenue"), F.asc_nulls_last("order_status")]),
    })


def dashboard_loyalty_page(spark: SparkSession, base_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END, states: Sequence[str] = (),
                           warehouse_root: str | None = None) -> DataFrame:
    """Segment counts and shares, the headline, ranked top customers and people per state."""
    m, f = _m(spark, base_dir, warehouse_root), _flt(start, end, states)
    segments = d.loyalty_segments(m.stg_customers, m.fct_orders, f)
    shares = insights.segment_shares(segments).withColumn(
        "label", labels.readable_code("customer_type"))
    ranked = insights.ranked_customers(d.top_customers_ranked(m.stg_customers, m.fct_orders, f))
    return sections({
        "segments": (segments, ["customer_type"]),
        "segment_shares": (shares, ["customer_type"]),
        "one_time_share": (insights.one_time_share(shares), []),
        "ranked_customers": (ranked, ["rank"]),
        "customers_by_state": (d.customers_by_state(m.dim_customers, f.states),
                               [F.desc("nb_customers"), F.asc_nulls_last("customer_state")]),
    })


def dashboard_products_page(spark: SparkSession, base_dir: str,
                            warehouse_root: str | None = None,
                            category_labels: Mapping[str, str] | None = None) -> DataFrame:
    """Top categories with labels, catalogue totals, the top-three share and the best products."""
    products = _m(spark, base_dir, warehouse_root).dim_products
    cats = d.category_revenue(products)
    cats_labelled = cats.withColumn("label", labels.category_label("product_category_name",
                                                                     category_labels))
    totals = d.catalog_totals(products)
    best = labels.abbreviate_ids(d.top_products(products), "product_id")
    best = best.withColumn("category_label", labels.category_label("product_category_name",
                                                                   category_labels))
    return sections({
        "category_revenue": (cats_labelled, [F.desc("revenue"), "product_category_name"]),
        "catalog_totals": (totals, []),
        "top_category_share": (insights.top_category_share(cats, totals), []),
        "top_products": (best, [F.desc("total_revenue"), "product_id"]),
    })


def dashboard_delivery_page(spark: SparkSession, base_dir: str,
                            warehouse_root: str | None = None,
                            category_labels: Mapping[str, str] | None = None) -> DataFrame:
    """Late rate and score per category, the worst fifteen, their correlation and the scores."""
    m = _m(spark, base_dir, warehouse_root)
    per_category = d.category_delivery_all(m.fct_order_items, m.dim_products, reviews_per_order_totals(m.stg_reviews))
    worst = insights.worst_late_categories(per_category).withColumn(
        "label", labels.category_label("product_category_name", category_labels))
    return sections({
        "category_delivery": (per_category, [F.desc("late_pct"), "product_category_name"]),
        "worst_late_categories": (worst, ["late_pct", "product_category_name"]),
        "late_score_correlation": (insights.late_score_correlation(per_category), []),
        "review_distribution": (d.review_distribution(m.stg_reviews),
                                [F.asc_nulls_last("review_score")]),
    })


def dashboard_sellers_page(spark: SparkSession, base_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Top sellers with shortened ids, their most common state, and revenue per state."""
    m = _m(spark, base_dir, warehouse_root)
    board = d.seller_leaderboard(m.stg_sellers, m.stg_order_items, m.stg_orders)
    per_state = d.sellers_by_state(m.dim_sellers)
    return sections({
        "seller_leaderboard": (labels.abbreviate_ids(board, "seller_id"),
                               [F.desc("total_revenue"), "seller_id"]),
        "top_seller_state": (insights.top_seller_state(board), []),
        "sellers_by_state": (per_state, [F.desc("revenue"), F.asc_nulls_last("seller_state")]),
        "leading_state_share": (insights.leading_state_share(per_state), []),
    })
