"""Runs and pages: every section equals the standalone query it packages."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from marketlens.plans.dashboard import jobs as dashboard
from marketlens.plans.profiling import jobs as profiling
from marketlens.plans.reports import jobs as reports

SNAPSHOT = "sf0.01"


def sections_of(df) -> dict[str, list[dict]]:
    out: dict[str, list] = {}
    for r in df.orderBy("section", "position").collect():
        out.setdefault(r.section, []).append((r.position, json.loads(r.payload)))
    return out


def as_json_rows(df) -> list[dict]:
    return [json.loads(r[0]) for r in df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).collect()]


def same_rows(section_rows, standalone_rows):
    """Same rows as the standalone query; numbered sections count 1, 2, 3 ..."""
    positions = [p for p, _ in section_rows]
    assert positions == list(range(1, len(positions) + 1)) or set(positions) == {None}
    got = [json.dumps(row, sort_keys=True) for _, row in section_rows]
    assert sorted(got) == sorted(json.dumps(row, sort_keys=True) for row in standalone_rows)


def test_exploratory_run_sections_equal_queries(spark):
    base = data_dir(SNAPSHOT)
    secs = sections_of(profiling.exploratory_analysis_run(spark, base))
    assert len(secs) == 23
    for name, rows in secs.items():
        standalone = as_json_rows(getattr(profiling, name)(spark, base))
        same_rows(rows, standalone)


def test_business_run_sections_equal_reports(spark):
    base = data_dir(SNAPSHOT)
    secs = sections_of(reports.business_analysis_run(spark, base))
    assert len(secs) == 8
    for name, rows in secs.items():
        same_rows(rows, as_json_rows(getattr(reports, name)(spark, base)))


@pytest.mark.parametrize("page,parts", [
    ("dashboard_overview_page", {"kpis": "overview_kpis", "monthly_trend": "monthly_trend"}),
    ("dashboard_loyalty_page", {"segments": "loyalty_segments", "ranked_customers": "ranked_customers",
                                "customers_by_state": "customers_by_state"}),
    ("dashboard_products_page", {"catalog_totals": "catalog_totals",
                                 "top_category_share": "top_category_share"}),
    ("dashboard_delivery_page", {"category_delivery": "category_delivery_all",
                                 "late_score_correlation": "late_score_correlation",
                                 "review_distribution": "review_distribution"}),
    ("dashboard_sellers_page", {"top_seller_state": "top_seller_state",
                                "sellers_by_state": "sellers_by_state",
                                "leading_state_share": "leading_state_share"}),
])
def test_page_sections_equal_queries(spark, page, parts):
    base = data_dir(SNAPSHOT)
    secs = sections_of(getattr(dashboard, page)(spark, base))
    for section, query in parts.items():
        same_rows(secs[section], as_json_rows(getattr(dashboard, query)(spark, base)))
