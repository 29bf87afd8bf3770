"""Business report jobs: each reads the raw inputs of ``base_dir`` and returns one report.

Given ``warehouse_root``, a report reads the published models there instead.

``business_analysis_run`` runs all eight at once on the published (stored)
marts, as a batch would after the warehouse build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import ntz_literal
from marketlens.operators import baskets, complaints, delivery_risk, forecast, logistics, reports, trends
from marketlens.operators.marts import reviews_per_order_totals
from marketlens.plans.models import Models
from marketlens.plans.sections import sections
from marketlens.plans.warehouse.jobs import open_warehouse
from marketlens.session import new_run_folder
from marketlens.sources.raw import RawTables


def _m(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> Models:
    """Models of the published warehouse at ``warehouse_root`` if given, else planned from raw inputs."""
    return open_warehouse(spark, warehouse_root) if warehouse_root else Models.from_dir(spark, base_dir)


def monthly_revenue(spark: SparkSession, base_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Live orders, payment revenue and mean basket per purchase month."""
    return reports.monthly_revenue(_m(spark, base_dir, warehouse_root).fct_orders)


def revenue_by_status(spark: SparkSession, base_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Orders and payment revenue per order status."""
    return reports.revenue_by_status(_m(spark, base_dir, warehouse_root).fct_orders)


def revenue_by_customer_type(spark: SparkSession, base_dir: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """People, payment revenue and mean basket per lifetime loyalty type."""
    m = _m(spark, base_dir, warehouse_root)
    return reports.revenue_by_customer_type(m.stg_customers, m.fct_orders)


def top_customers(spark: SparkSession, base_dir: str, n: int = 10,
                  warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` people with the most payment revenue."""
    m = _m(spark, base_dir, warehouse_root)
    return reports.top_customers(m.stg_customers, m.fct_orders, n)


def top_categories(spark: SparkSession, base_dir: str, n: int = 10,
                   warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` categories with the most item revenue."""
    return reports.top_categories(_m(spark, base_dir, warehouse_root).dim_products, n)


def unsold_products(spark: SparkSession, base_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Products never sold and their share of the catalogue."""
    return reports.unsold_products(_m(spark, base_dir, warehouse_root).dim_products)


def category_delivery(spark: SparkSession, base_dir: str, min_orders: int = 100,
                      n: int = 15, warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` worst category late rates among delivered items."""
    m = _m(spark, base_dir, warehouse_root)
    return reports.category_delivery(m.fct_order_items, m.dim_products,
                                     reviews_per_order_totals(m.stg_reviews), min_orders, n)


def top_sellers(spark: SparkSession, base_dir: str, n: int = 10,
                warehouse_root: str | None = None) -> DataFrame:
    """The ``n`` sellers with the most item revenue and their late rate."""
    m = _m(spark, base_dir, warehouse_root)
    return reports.top_sellers(m.stg_sellers, m.stg_order_items, m.stg_orders, n)


def business_reports(m: Models) -> dict[str, tuple[DataFrame, list]]:
    """The eight business reports over ``m``, each with the columns that order its rows."""
    return {
        "monthly_revenue": (reports.monthly_revenue(m.fct_orders), ["month"]),
        "revenue_by_status": (reports.revenue_by_status(m.fct_orders),
                              [F.desc("revenue"), F.asc_nulls_last("order_status")]),
        "revenue_by_customer_type": (reports.revenue_by_customer_type(m.stg_customers, m.fct_orders),
                                     ["customer_type"]),
        "top_customers": (reports.top_customers(m.stg_customers, m.fct_orders),
                          [F.desc("revenue"), "customer_unique_id"]),
        "top_categories": (reports.top_categories(m.dim_products),
                           [F.desc("revenue"), F.asc_nulls_last("product_category_name")]),
        "unsold_products": (reports.unsold_products(m.dim_products), []),
        "category_delivery": (reports.category_delivery(m.fct_order_items, m.dim_products,
                                                        reviews_per_order_totals(m.stg_reviews)),
                              [F.desc("late_pct"), F.asc_nulls_last("product_category_name")]),
        "top_sellers": (reports.top_sellers(m.stg_sellers, m.stg_order_items, m.stg_orders),
                        [F.desc("total_revenue"), "seller_id"]),
    }


def business_analysis_run(spark: SparkSession, base_dir: str,
                          warehouse_root: str | None = None) -> DataFrame:
    """The eight business reports in one result: ``section, position, payload``.

    With ``warehouse_root`` the reports read the published marts there;
    otherwise the marts they share are built from the raw inputs of ``base_dir``
    and stored once for this run. ``position`` numbers each report's rows in its
    own order; ``payload`` is the row as JSON.
    """
    if warehouse_root:
        return sections(business_reports(open_warehouse(spark, warehouse_root)))
    return sections(business_reports(_with_stored_marts(spark, Models.from_dir(spark, base_dir))))


def _with_stored_marts(spark: SparkSession, m: Models) -> Models:
    """``m`` with the marts that several reports read written to the shared folder and read from there."""
    folder = new_run_folder(spark, "business_analysis_run")
    tables = m.all()
    for name in ("fct_orders", "fct_order_items", "dim_products"):
        tables[name].write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")
    return Models.from_tables(tables)


def payment_mix(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Payments, value, value share and mean instalments per payment type."""
    return reports.payment_mix(_m(spark, base_dir, warehouse_root).stg_payments)


def delivery_time_by_state(spark: SparkSession, base_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Delivered orders, mean delivery days and late rate per customer state at order time."""
    m = _m(spark, base_dir, warehouse_root)
    return logistics.delivery_time_by_state(m.fct_orders, m.stg_customers)


def delivery_by_distance(spark: SparkSession, base_dir: str,
                         warehouse_root: str | None = None) -> DataFrame:
    """Delivered items by seller-to-customer distance band, with delivery days and late rate."""
    m = _m(spark, base_dir, warehouse_root)
    return logistics.delivery_by_distance(m.stg_order_items, m.fct_orders, m.stg_sellers,
                                          m.stg_customers, m.stg_geolocation)


def review_response_time(spark: SparkSession, base_dir: str,
                         warehouse_root: str | None = None) -> DataFrame:
    """Distinct answered reviews and mean and approximate median hours to answer, per review score."""
    return reports.review_response_time(_m(spark, base_dir, warehouse_root).stg_reviews)


def category_monthly_revenue(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Item revenue and units sold per named category and purchase month."""
    m = _m(spark, base_dir, warehouse_root)
    return trends.category_monthly_revenue(m.fct_order_items, m.dim_products)


def customer_cohorts(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """How many people come back, when, and what they spend, per month of first purchase."""
    m = _m(spark, base_dir, warehouse_root)
    return trends.customer_cohorts(m.fct_orders, m.stg_customers)


def products_bought_together(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance."""
    return baskets.products_bought_together(_m(spark, base_dir, warehouse_root).stg_order_items)


def complaint_words(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """In how many bad and good reviews each word stands."""
    return complaints.complaint_words(_m(spark, base_dir, warehouse_root).stg_reviews)


def reconcile_payments(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Orders whose payments differ from their items and freight."""
    m = _m(spark, base_dir, warehouse_root)
    return reports.reconcile_payments(m.stg_orders, m.stg_order_items, m.stg_payments)


def late_delivery_causes(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Per seller, late deliveries caused by a late handover and by the carrier."""
    m = _m(spark, base_dir, warehouse_root)
    return logistics.late_delivery_causes(m.stg_orders, m.stg_order_items)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase month's revenue as it stood at each later month start."""
    return trends.revenue_restatements(_m(spark, base_dir).fct_orders, RawTables(spark, base_dir).order_updates)


RISK_CUTOFF = dt.datetime(2018, 7, 1)


def late_delivery_risk(spark: SparkSession, base_dir: str, cutoff: dt.datetime | str = RISK_CUTOFF,
                       model_path: str | None = None) -> DataFrame:
    """How likely each order purchased from ``cutoff`` on is to arrive after its promised date.

    Learns from the orders delivered before ``cutoff`` and stores the model at
    ``model_path``; ``score_late_delivery_risk`` applies it to other orders.
    """
    cutoff = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    raw = RawTables(spark, base_dir)
    path = model_path or new_run_folder(spark, "late_delivery_risk")
    features = _order_features(raw, raw.shop_orders.where(F.col("order_purchase_timestamp") < ntz_literal(cutoff)))
    delivery_risk.fit_delivery_risk(features, delivery_risk.delivered_by(raw.shop_orders, cutoff)).write().overwrite().save(path)
    return score_late_delivery_risk(spark, base_dir, path, cutoff)


def score_late_delivery_risk(spark: SparkSession, base_dir: str, model_path: str,
                             since: dt.datetime = RISK_CUTOFF) -> DataFrame:
    """The risk of every order purchased from ``since`` on, by the model stored at ``model_path``."""
    raw = RawTables(spark, base_dir)
    orders = raw.shop_orders.where(F.col("order_purchase_timestamp") >= ntz_literal(since))
    return delivery_risk.delivery_risk(PipelineModel.load(model_path), _order_features(raw, orders))


def _order_features(raw: RawTables, orders: DataFrame) -> DataFrame:
    return delivery_risk.purchase_features(orders, raw.shop_customers, raw.order_lines.join(orders, "order_id", "left_semi"),
                                           raw.catalog_products, raw.shop_sellers)


def category_sales_forecast(spark: SparkSession, base_dir: str, cutoff: dt.datetime | str = dt.datetime(2018, 7, 1),
                            warehouse_root: str | None = None) -> DataFrame:
    """Units each category is expected to sell in the three months from ``cutoff`` on, learned from earlier orders only."""
    m = _m(spark, base_dir, warehouse_root)
    cutoff = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    return forecast.category_sales_forecast(m.fct_order_items, m.dim_products, cutoff)
