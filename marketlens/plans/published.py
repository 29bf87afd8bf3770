"""Answering reports and dashboard queries from one published build.

The build is opened once per run and handed to every query, so all answers
describe the same data even if a newer version is published meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.dashboard import jobs as dashboard
from marketlens.plans.models import Models
from marketlens.plans.reports import jobs as reports
from marketlens.plans.warehouse.jobs import attempt_build, open_warehouse
from marketlens.session import new_run_folder
from marketlens.sources.raw import RawTables, row_count_frame

REPORTS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in (
    reports.monthly_revenue, reports.revenue_by_status, reports.revenue_by_customer_type, reports.top_customers,
    reports.top_categories, reports.unsold_products, reports.category_delivery, reports.top_sellers,
    dashboard.customer_states, dashboard.overview_kpis, dashboard.monthly_trend, dashboard.status_breakdown,
    dashboard.loyalty_segments, dashboard.top_customers_filtered, dashboard.customers_by_state, dashboard.category_revenue,
    dashboard.catalog_totals, dashboard.top_products, dashboard.category_delivery_all, dashboard.review_distribution,
    dashboard.seller_leaderboard, dashboard.sellers_by_state)}


def published_report(spark: SparkSession, build: str | Models, name: str, **parameters) -> DataFrame:
    """One of ``REPORTS`` from a published build, with the caller's own parameters.

    ``build`` is a warehouse folder, whose newest version is read, or what
    ``open_warehouse`` returned for it earlier in the run.
    """
    return REPORTS[name](spark, "", warehouse_root=build, **parameters)


def reports_from_published_build(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run every report on one published build: ``report, nb_rows``.

    Without ``warehouse_root`` the warehouse is first built from ``base_dir``; the
    result is empty if its checks reject it.
    """
    if warehouse_root is None:
        warehouse_root = new_run_folder(spark, "warehouse")
        if attempt_build(spark, Models(RawTables(spark, base_dir)), warehouse_root)[1] is None:
            return spark.createDataFrame([], "report string, nb_rows bigint")
    build = open_warehouse(spark, warehouse_root)
    answers = {name: published_report(spark, build, name) for name in REPORTS}
    return row_count_frame(answers).withColumnRenamed("table_name", "report")
