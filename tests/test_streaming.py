"""The monthly revenue stream equals the batch report however rows arrive."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from conftest import data_dir
from marketlens.operators import reports
from marketlens.plans.models import Models
from marketlens.plans.streaming import jobs as streaming_jobs
from marketlens.streaming.freshness import freshness_check
from marketlens.streaming.monthly_revenue import MonthlyRevenueTable, monthly_changes, run_monthly_revenue
from marketlens.sources.raw import RawTables

SNAPSHOT = "sf0.001"


def expected_monthly(spark, snapshot=SNAPSHOT):
    m = Models.from_dir(spark, data_dir(snapshot))
    return sorted((r.month, r.nb_orders, round(r.revenue, 2))
                  for r in reports.monthly_revenue(m.fct_orders).collect())


def as_rows(df):
    return sorted((r.month, r.nb_orders, round(r.revenue, 2)) for r in df.collect())


def split(name: str, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Write a raw table as ``parts`` files in stored row order (optionally last part first)."""
    table = pq.read_table(f"{data_dir(SNAPSHOT)}/{name}.parquet")
    n = table.num_rows
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, (lo, hi) in enumerate(bounds):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("snapshot", [SNAPSHOT, "odd"])
def test_stream_job_equals_batch(spark, snapshot):
    out = streaming_jobs.stream_monthly_revenue(spark, data_dir(snapshot))
    assert as_rows(out) == expected_monthly(spark, snapshot)


def test_out_of_order_batches_and_restart(spark, scratch_dir):
    orders_dir, pays_dir = f"{scratch_dir}/orders", f"{scratch_dir}/payments"
    staged_o, staged_p = f"{scratch_dir}/staged_o", f"{scratch_dir}/staged_p"
    # orders arrive newest part first, payments oldest first: many payments precede their order
    o_parts = split("shop_orders", 4, staged_o, reverse=True)
    p_parts = split("order_payments", 4, staged_p)
    os.makedirs(orders_dir)
    os.makedirs(pays_dir)
    for path in o_parts[:2]:
        os.link(path, f"{orders_dir}/{os.path.basename(path)}")
    for path in p_parts[:3]:
        os.link(path, f"{pays_dir}/{os.path.basename(path)}")
    state_root = f"{scratch_dir}/state"
    first = as_rows(run_monthly_revenue(spark, orders_dir, pays_dir, state_root, max_files_per_trigger=1))
    assert first != expected_monthly(spark)
    for path in o_parts[2:]:
        os.link(path, f"{orders_dir}/{os.path.basename(path)}")
    for path in p_parts[3:]:
        os.link(path, f"{pays_dir}/{os.path.basename(path)}")
    resumed = run_monthly_revenue(spark, orders_dir, pays_dir, state_root, max_files_per_trigger=1)
    assert as_rows(resumed) == expected_monthly(spark)


def test_changes_count_each_payment_once_per_order(spark):
    # made-up rows: a payment repeated twice and an order row repeated twice; the repeated
    # payment counts twice, the repeated order row neither adds an order nor multiplies payments
    from marketlens.sources.schemas import RAW_SCHEMAS
    may = dt.datetime(2018, 5, 3)
    orders = spark.createDataFrame([("o1", "c1", "delivered", may, None, None, None, None)] * 2
                                   + [("o2", "c2", "canceled", may, None, None, None, None)],
                                   RAW_SCHEMAS["shop_orders"])
    pays = spark.createDataFrame([("o1", 1, "boleto", 1, Decimal("10.00"))] * 2
                                 + [("o2", 1, "boleto", 1, Decimal("99.00")),
                                    ("o9", 1, "boleto", 1, Decimal("5.00"))], RAW_SCHEMAS["order_payments"])
    got = monthly_changes(orders, pays).groupBy("month").agg(F.sum("d_orders"), F.sum("d_cents")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2018, 5, 1), 1, 2000)]


def test_retried_batch_is_not_counted_twice(spark, scratch_dir):
    table = MonthlyRevenueTable(spark, scratch_dir)
    table.initialise()
    may = dt.date(2018, 5, 1)
    changes = spark.createDataFrame([(may, 1, 1000), (may, 0, 250)], "month date, d_orders long, d_cents long")
    table.add_changes(changes, 0)
    table.add_changes(changes, 1)
    table.add_changes(changes, 1)
    assert [tuple(r) for r in table.current().collect()] == [(may, 2, 25.0)]


@pytest.mark.parametrize("as_of,statuses", [
    (dt.datetime(2018, 10, 1), None),
    (dt.datetime(2030, 1, 1), {"shop_orders": "error", "order_reviews": "error"}),
    ("latest+30h", {"shop_orders": "warn"}),
    ("latest+1h", {"shop_orders": "pass"}),
])
def test_freshness(spark, as_of, statuses):
    raw = RawTables(spark, data_dir(SNAPSHOT))
    if isinstance(as_of, str):
        newest = max(r.order_purchase_timestamp for r in raw.shop_orders.collect())
        as_of = newest + dt.timedelta(hours=int(as_of.split("+")[1][:-1]))
    out = {r.table_name: r for r in freshness_check(
        {"shop_orders": (raw.shop_orders, "order_purchase_timestamp"),
         "order_reviews": (raw.order_reviews, "review_creation_date")}, as_of, 24, 72).collect()}
    latest = max(r.order_purchase_timestamp for r in raw.shop_orders.collect())
    assert out["shop_orders"].latest_at == latest
    assert out["shop_orders"].age_hours == pytest.approx((as_of - latest).total_seconds() / 3600)
    if statuses:
        assert {k: out[k].status for k in statuses} == statuses
