"""Building, checking and publishing the warehouse, and invariants between models."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketlens.plans.models import ALL_MODELS, Models
from marketlens.plans.warehouse import jobs as warehouse
from marketlens.sources import warehouse as wh
from marketlens.sources.schemas import RAW_TABLES

SNAPSHOT = "sf0.001"


def test_build_publishes_every_model(spark, scratch_dir):
    out = f"{scratch_dir}/wh"
    counts = {r.model: r.nb_rows for r in warehouse.build_warehouse(spark, data_dir(SNAPSHOT), out).collect()}
    assert set(counts) == set(ALL_MODELS)
    lazy = Models.from_dir(spark, data_dir(SNAPSHOT))
    for name in ALL_MODELS:
        assert counts[name] == lazy.get(name).count(), name
    stored = warehouse.open_warehouse(spark, out, register_views=True)
    assert stored.fct_orders.columns == lazy.fct_orders.columns + ["purchase_month"]
    assert spark.sql("SELECT COUNT(*) AS n FROM fct_orders").collect()[0].n == counts["fct_orders"]
    version = wh.current_version(spark, out)
    months = [d for d in os.listdir(f"{out}/versions/{version}/fct_orders") if d.startswith("purchase_month=")]
    assert len(months) > 1
    # a rerun publishes a new version whole; readers switch to it
    warehouse.build_warehouse(spark, data_dir(SNAPSHOT), out)
    assert wh.current_version(spark, out) != version


def test_failed_error_check_publishes_nothing(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    os.makedirs(raw)
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir(SNAPSHOT)}/{name}.parquet", f"{raw}/{name}.parquet")
    lines = pq.read_table(f"{raw}/order_lines.parquet")
    # a made-up line pointing to an order that does not exist
    orphan = lines.slice(0, 1).set_column(0, "order_id", pa.array(["0" * 32]))
    pq.write_table(pa.concat_tables([lines, orphan]), f"{raw}/order_lines.parquet")
    out = f"{scratch_dir}/wh"
    assert warehouse.build_warehouse(spark, raw, out).count() == 0
    with pytest.raises(Exception):
        wh.current_version(spark, out)
    # the stored report names the failed check without another build
    failed = warehouse.open_check_reports(spark, out).where("status = 'error'").collect()
    assert failed and all(r.version for r in failed)


def test_invariants_between_models(spark):
    m = Models.from_dir(spark, data_dir("sf0.01"))
    n_orders = m.stg_orders.count()
    assert m.fct_orders.count() == n_orders
    assert m.fct_orders.select("order_id").distinct().count() == n_orders
    pay_total = m.stg_payments.agg(F.sum("payment_value")).collect()[0][0]
    assert m.fct_orders.agg(F.sum("total_payment_value")).collect()[0][0] == pay_total
    item_revenue = m.stg_order_items.agg(F.sum("price")).collect()[0][0]
    for df, col in ((m.dim_products, "total_revenue"), (m.dim_sellers, "total_revenue"),
                    (m.fct_orders, "total_items_price"), (m.fct_order_items, "price")):
        assert df.agg(F.sum(col)).collect()[0][0] == item_revenue
    assert m.dim_customers.agg(F.sum("nb_orders")).collect()[0][0] == n_orders


def test_reports_on_published_warehouse_match_lazy_models(spark, scratch_dir):
    from marketlens.plans.reports import jobs as report_jobs
    out = f"{scratch_dir}/wh"
    warehouse.build_warehouse(spark, data_dir("sf0.01"), out)
    lazy = report_jobs.business_analysis_run(spark, data_dir("sf0.01")).collect()
    stored = report_jobs.business_analysis_run(spark, data_dir("sf0.01"), warehouse_root=out).collect()
    assert sorted(map(tuple, lazy)) == sorted(map(tuple, stored))
    from marketlens.plans.dashboard import jobs as dashboard_jobs
    for page in ("dashboard_overview_page", "dashboard_loyalty_page", "dashboard_products_page",
                 "dashboard_delivery_page", "dashboard_sellers_page"):
        job = getattr(dashboard_jobs, page)
        lazy = job(spark, data_dir("sf0.01")).collect()
        stored = job(spark, data_dir("sf0.01"), warehouse_root=out).collect()
        assert sorted(map(tuple, lazy)) == sorted(map(tuple, stored)), page


def test_fact_files_are_written_per_month(spark, scratch_dir):
    root = f"{scratch_dir}/marts"
    warehouse.fct_orders(spark, data_dir("sf0.01"), root)
    months = [d for d in os.listdir(f"{root}/fct_orders") if d.startswith("purchase_month=")]
    files = {m: [f for f in os.listdir(f"{root}/fct_orders/{m}") if f.endswith(".parquet")] for m in months}
    assert len(months) > 12
    # a rebalance on the month gives each month its own task(s), not one file per task per month
    assert sum(len(v) for v in files.values()) <= 2 * len(months)


def test_single_queries_read_the_published_warehouse(spark, scratch_dir):
    from marketlens.plans.dashboard import jobs as dashboard_jobs
    from marketlens.plans.reports import jobs as report_jobs
    base, out = data_dir("sf0.01"), f"{scratch_dir}/wh"
    warehouse.build_warehouse(spark, base, out)
    spark.createDataFrame([(1,)], "kept int").createOrReplaceTempView("fct_orders")
    for job in (dashboard_jobs.overview_kpis, dashboard_jobs.segment_shares, dashboard_jobs.late_score_correlation,
                report_jobs.category_delivery, report_jobs.top_sellers, warehouse.run_ad_hoc_sql):
        served = job(spark, base, warehouse_root=out)
        assert all(f"{out}/versions/" in path for path in served.inputFiles()), job.__name__
        assert sorted(served.collect(), key=str) == sorted(job(spark, base).collect(), key=str), job.__name__
    assert spark.table("fct_orders").columns == ["kept"]
    spark.catalog.dropTempView("fct_orders")


def test_category_delivery_reads_orders_once(spark):
    from marketlens.plans.reports import jobs as report_jobs
    plan = report_jobs.category_delivery(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sf0.01/shop_orders.parquet") == 1
