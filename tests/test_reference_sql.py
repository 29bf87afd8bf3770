"""Every query that has reference SQL returns what the SQL returns, on two snapshots.

The SQL is run by DuckDB over the raw tables, independently of Spark. The
``odd`` snapshot adds NULLs, repeated rows and repeated keys. Where a statement
ends with an order, the rows must come in that order.
"""

from __future__ import annotations

import re

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from marketlens.plans.dashboard import jobs as dashboard
from marketlens.plans.profiling import jobs as profiling
from marketlens.plans.quality import jobs as quality
from marketlens.plans.reference_sql import reference_sql
from marketlens.plans.reports import jobs as reports
from marketlens.plans.streaming import jobs as streaming
from marketlens.plans.warehouse import jobs as warehouse

JOB_MODULES = (warehouse, reports, dashboard, profiling, quality, streaming)
SQL = reference_sql()
#: An order of the whole result, not one inside a subquery or window.
FINAL_ORDER = re.compile(r"\bORDER BY[^()]*$", re.IGNORECASE)


def job_for(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, snapshot):
    base = data_dir(snapshot)
    df = job_for(name)(spark, base)
    cols, expected = duckdb_rows(base, SQL[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=bool(FINAL_ORDER.search(SQL[name])))
