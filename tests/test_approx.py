"""Sketch-based distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import pytest

from conftest import data_dir
from marketlens.plans.profiling import jobs as profiling


@pytest.mark.parametrize("snapshot", ["sf0.01", "sf0.1", "odd"])
def test_approx_customer_keys(spark, snapshot):
    exact = profiling.customer_key_cardinality(spark, data_dir(snapshot)).collect()[0]
    approx = profiling.approx_customer_key_cardinality(spark, data_dir(snapshot)).collect()[0]
    assert approx.nb_rows == exact.nb_rows
    assert approx.approx_customer_ids == pytest.approx(exact.nb_customer_ids, rel=0.05)
    assert approx.approx_people == pytest.approx(exact.nb_people, rel=0.05)


@pytest.mark.parametrize("snapshot", ["sf0.01", "sf0.1", "odd"])
def test_approx_geolocation(spark, snapshot):
    base = data_dir(snapshot)
    card = profiling.geolocation_cardinality(spark, base).collect()[0]
    dups = profiling.geolocation_duplicates(spark, base).collect()[0]
    approx = profiling.approx_geolocation_cardinality(spark, base).collect()[0]
    assert approx.nb_rows == card.nb_rows
    assert approx.approx_zip_prefixes == pytest.approx(card.nb_zip_prefixes, rel=0.05)
    assert approx.approx_distinct_points == pytest.approx(dups.nb_distinct, rel=0.05)


def test_tuple_key_tells_nulls_apart(spark):
    from marketlens.operators.profiling import approx_cardinality
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None), ("a", None)], "x string, y string")
    assert approx_cardinality(df, {"n": ["x", "y"]}).collect()[0].n == 3.0
