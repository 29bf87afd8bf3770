"""Property checks: column expressions against plain-Python versions on random rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.labels import category_label
from marketlens.operators import staging
from marketlens.sources.schemas import RAW_SCHEMAS

stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2016, 1, 1), max_value=dt.datetime(2019, 1, 1)))


def python_flags(purchased, approved, delivered, estimated):
    def lt(a, b):
        return a is not None and b is not None and a < b
    anomaly = lt(delivered, purchased) or lt(approved, purchased) or lt(delivered, approved)
    late = None if delivered is None else (estimated is not None and delivered > estimated)
    return anomaly, late


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(stamps, stamps, stamps, stamps), min_size=1, max_size=30))
def test_order_flags_match_python(spark, rows):
    data = [(f"o{i}", "c", "delivered", p, a, None, d, e) for i, (p, a, d, e) in enumerate(rows)]
    got = {r.order_id: (r.has_date_anomaly, r.is_late_delivery)
           for r in staging.stg_orders(spark.createDataFrame(data, RAW_SCHEMAS["shop_orders"])).collect()}
    for i, (p, a, d, e) in enumerate(rows):
        assert got[f"o{i}"] == python_flags(p, a, d, e)


codes = st.one_of(st.none(), st.text(alphabet="abcxyzÉéçÀ_ ", max_size=12))


@settings(max_examples=15, deadline=None)
@given(st.lists(codes, min_size=1, max_size=30))
def test_readable_label_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = {r.i: r.label for r in df.select("i", category_label("c").alias("label")).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else v.replace("_", " ")[:1].upper() + v.replace("_", " ")[1:].lower()
        assert got[i] == expected
