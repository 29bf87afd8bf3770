"""Plan shape: no Python in the row path, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from marketlens.operators import dashboard
from marketlens.plans.dashboard import jobs as dashboard_jobs
from marketlens.plans.models import Models
from marketlens.plans.profiling import jobs as profiling_jobs
from marketlens.plans.reports import jobs as report_jobs
from marketlens.plans.warehouse import jobs as warehouse_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [report_jobs.monthly_revenue, report_jobs.top_customers, report_jobs.category_delivery,
        report_jobs.top_sellers, report_jobs.business_analysis_run, dashboard_jobs.overview_kpis,
        dashboard_jobs.ranked_customers, dashboard_jobs.top_category_share,
        dashboard_jobs.late_score_correlation, dashboard_jobs.dashboard_products_page,
        dashboard_jobs.label_categories, profiling_jobs.exploratory_analysis_run,
        profiling_jobs.approx_geolocation_cardinality, warehouse_jobs.stg_geolocation,
        dashboard_jobs.daily_order_rollup, report_jobs.delivery_by_distance,
        report_jobs.review_response_time, report_jobs.payment_mix, report_jobs.delivery_time_by_state]


def plan_text(df) -> str:
    """The physical plan, with scan metadata (pushed and partition filters) printed in full."""
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [w for w in FORBIDDEN if w in text]


def test_unused_children_are_pruned(spark):
    text = plan_text(report_jobs.monthly_revenue(spark, data_dir("sf0.001")))
    assert "order_payments" in text
    assert "order_lines" not in text and "order_reviews" not in text


def test_distance_report_reads_orders_once(spark):
    text = plan_text(report_jobs.delivery_by_distance(spark, data_dir("sf0.001")))
    assert text.count("shop_orders.parquet") == 1


def test_period_filter_reaches_stored_fact(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    warehouse_jobs.build_warehouse(spark, data_dir("sf0.001"), root)
    stored = warehouse_jobs.open_warehouse(spark, root)
    flt = dashboard.PageFilter.of(dt.date(2017, 1, 1), dt.date(2017, 3, 31))
    text = plan_text(dashboard.filter_orders(stored.fct_orders, stored.stg_customers, flt))
    assert "PushedFilters: [IsNotNull(order_purchased_at), GreaterThanOrEqual(order_purchased_at" in text
    assert "PartitionFilters: [isnotnull(purchase_month" in text
    assert "(purchase_month#" in text and ">= 2017-01)" in text and "<= 2017-03)" in text


def test_projection_is_pruned_at_scan(spark):
    m = Models.from_dir(spark, data_dir("sf0.001"))
    text = plan_text(m.fct_orders.select("order_id", "total_payment_value"))
    assert "ReadSchema: struct<order_id:string>" in text
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(12,2)>" in text
