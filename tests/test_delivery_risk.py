"""Late orders rank above punctual ones, the mean risk fits, and later columns change nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import data_dir
from marketlens.plans.reports import jobs as reports
from marketlens.sources.schemas import RAW_SCHEMAS

CUTOFF = dt.datetime(2018, 7, 1)


def ranked_rightly(late: list[float], punctual: list[float]) -> float:
    """Share of (late, punctual) pairs in which the late order has the higher risk; ties count half."""
    return sum((a > b) + (a == b) / 2 for a in late for b in punctual) / (len(late) * len(punctual))


def test_risk_ranks_late_orders_first_and_fits_their_share(spark):
    base = data_dir("sf0.1")
    risk = {r.order_id: r.late_risk for r in reports.late_delivery_risk(spark, base).collect()}
    orders = pq.read_table(f"{base}/shop_orders.parquet").to_pylist()
    assert set(risk) == {o["order_id"] for o in orders if o["order_purchase_timestamp"] >= CUTOFF}
    assert all(0 <= r <= 1 for r in risk.values())
    done = [o for o in orders if o["order_id"] in risk and o["order_status"] == "delivered"
            and o["order_delivered_customer_date"] and o["order_estimated_delivery_date"]]
    late = [risk[o["order_id"]] for o in done if o["order_delivered_customer_date"] > o["order_estimated_delivery_date"]]
    punctual = [risk[o["order_id"]] for o in done if o["order_delivered_customer_date"] <= o["order_estimated_delivery_date"]]
    assert len(late) >= 100
    assert ranked_rightly(late, punctual) >= 0.7
    assert abs(sum(late + punctual) / len(done) - len(late) / len(done)) <= 0.03


def test_only_values_known_at_purchase_count(spark, scratch_dir):
    base, raw, model = data_dir("sf0.01"), f"{scratch_dir}/raw", f"{scratch_dir}/model"
    before = {r.order_id: r.late_risk for r in reports.late_delivery_risk(spark, base, model_path=model).collect()}
    os.makedirs(raw)
    for name in RAW_SCHEMAS:
        shutil.copyfile(f"{base}/{name}.parquet", f"{raw}/{name}.parquet")
    orders = pq.read_table(f"{raw}/shop_orders.parquet")
    rows = orders.to_pylist()
    for row in rows:
        if row["order_purchase_timestamp"] >= CUTOFF:
            # made-up outcome: every scored order is cancelled and loses its later dates
            row |= {"order_status": "canceled", "order_approved_at": None, "order_delivered_carrier_date": None,
                    "order_delivered_customer_date": None}
    rows[-1]["order_estimated_delivery_date"] = None
    pq.write_table(pa.Table.from_pylist(rows, orders.schema), f"{raw}/shop_orders.parquet")
    after = {r.order_id: r.late_risk for r in reports.late_delivery_risk(spark, raw).collect()}
    last = rows[-1]["order_id"]
    assert 0 <= after.pop(last) <= 1
    assert after == {k: v for k, v in before.items() if k != last}
    scored = {r.order_id: r.late_risk for r in reports.score_late_delivery_risk(spark, base, model).collect()}
    assert scored == before
