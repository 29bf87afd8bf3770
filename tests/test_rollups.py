"""The daily rollup answers the overview queries exactly as the order facts do."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from conftest import data_dir
from marketlens.operators import dashboard, rollups
from marketlens.plans.models import Models

FILTERS = [
    dashboard.PageFilter(),
    dashboard.PageFilter.of(dt.date(2017, 6, 1), dt.date(2017, 12, 31), ["PR"]),
    dashboard.PageFilter.of(dt.date(2016, 1, 1), dt.date(2019, 1, 1), ["JK", "MG", "XX"]),
    dashboard.PageFilter.of(dt.date(2030, 1, 1), dt.date(2030, 12, 31)),
]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_rollup_matches_facts(spark, snapshot):
    m = Models.from_dir(spark, data_dir(snapshot))
    daily = rollups.daily_order_rollup(m.fct_orders, m.stg_customers).cache()
    for flt in FILTERS:
        for name in ("overview_kpis", "monthly_trend", "status_breakdown"):
            from_facts = getattr(dashboard, name)(m.fct_orders, m.stg_customers, flt)
            from_rollup = getattr(rollups, name)(daily, flt)
            assert from_rollup.columns == from_facts.columns
            assert_same_rows([tuple(r) for r in from_rollup.collect()],
                             [tuple(r) for r in from_facts.collect()])
    daily.unpersist()
