"""The command line runs a job by name with keyword arguments."""

from __future__ import annotations

import pyarrow.parquet as pq

from conftest import data_dir
from marketlens import cli
from marketlens.plans.dashboard import jobs as dashboard


def test_job_lookup_and_arguments():
    assert cli.find_job("overview_kpis") is dashboard.overview_kpis
    assert cli.parse_args(["states=PR,MG", "n=5", "start=2017-06-01"]) == {
        "states": ["PR", "MG"], "n": 5, "start": "2017-06-01"}


def test_cli_writes_result(spark, scratch_dir):
    out = f"{scratch_dir}/kpis"
    cli.main(["overview_kpis", "--base-dir", data_dir("sf0.001"), "--output", out,
              "--arg", "start=2017-01-01", "--arg", "end=2017-12-31"])
    table = pq.read_table(out)
    assert table.column_names == ["nb_orders", "revenue", "avg_basket", "late_pct"]
    assert table.num_rows == 1


def test_jobs_outside_the_main_modules_are_found():
    assert {cli.find_job(name).__name__ for name in ("refresh_warehouse", "build_with_quarantine")} == {"refresh_warehouse", "build_with_quarantine"}
