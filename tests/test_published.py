"""Reports answered from one published build, and the kept check results of every build."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from marketlens.plans import published
from marketlens.plans.warehouse import jobs as warehouse
from marketlens.sources.schemas import RAW_TABLES

SNAPSHOT = "sf0.001"


@pytest.fixture
def growing_inputs(scratch_dir):
    """A copy of the inputs, and a function that adds one made-up payment row of a given type to it."""
    raw = f"{scratch_dir}/raw"
    os.makedirs(raw)
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir(SNAPSHOT)}/{name}.parquet", f"{raw}/{name}.parquet")

    def pay(kind: str) -> None:
        table = pq.read_table(f"{raw}/order_payments.parquet")
        row = table.slice(0, 1).to_pylist()[0] | {"payment_sequential": 99, "payment_type": kind}
        pq.write_table(pa.concat_tables([table, pa.Table.from_pylist([row], table.schema)]), f"{raw}/order_payments.parquet")
    return raw, pay


def test_answers_stay_those_of_the_pinned_build(spark, scratch_dir, growing_inputs):
    raw, pay = growing_inputs
    root = f"{scratch_dir}/wh"
    warehouse.build_warehouse(spark, raw, root)
    counts = {r.report: r.nb_rows for r in published.reports_from_published_build(spark, "", root).collect()}
    assert set(counts) == set(published.REPORTS) and len(counts) == 22
    build = warehouse.open_warehouse(spark, root)
    before = published.published_report(spark, build, "monthly_revenue").collect()
    assert before == published.REPORTS["monthly_revenue"](spark, raw).collect()
    assert counts["monthly_revenue"] == len(before)
    pay("voucher")
    warehouse.build_warehouse(spark, raw, root)  # published during the run
    assert published.published_report(spark, build, "monthly_revenue").collect() == before
    assert published.published_report(spark, root, "monthly_revenue").collect() != before
    assert published.published_report(spark, build, "top_products", n=3).count() == 3


def test_results_of_a_rejected_build_are_kept(spark, scratch_dir, growing_inputs):
    raw, pay = growing_inputs
    root = f"{scratch_dir}/wh"
    good = warehouse.build_check_results(spark, raw, root).collect()
    assert len(good) == 50 and all(r.published for r in good)
    pay("pebbles")
    bad = warehouse.build_check_results(spark, raw, root).collect()
    assert len(bad) == 50 and not any(r.published for r in bad)
    assert [(r.model, r.columns, r.failures) for r in bad if r.status == "error"] == [("stg_payments", "payment_type", 1)]
    kept = warehouse.open_check_reports(spark, root)
    assert kept.count() == 100 and kept.where("published").drop("version").count() == 50
