"""Sales forecasts on held-out months, and medians of large groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketlens.operators.forecast import category_sales_forecast
from marketlens.plans.reports import jobs as reports


@pytest.mark.parametrize("cutoff", [dt.datetime(2018, 4, 1), dt.datetime(2018, 7, 1)])
def test_forecast_beats_the_last_month(spark, cutoff):
    base = data_dir("sf0.1")
    sold = reports.category_monthly_revenue(spark, base).toPandas().pivot(index="product_category_name", columns="month", values="nb_sales").fillna(0)
    expected = reports.category_sales_forecast(spark, base, cutoff).toPandas().pivot(index="product_category_name", columns="month", values="expected_units")
    months = list(expected.columns)
    actual = sold.reindex(expected.index, fill_value=0)
    last = actual[(cutoff - dt.timedelta(days=1)).date().replace(day=1)]
    assert len(months) == 3 and months[0] == cutoff.date() and (expected >= 0).all().all()
    assert abs(expected.sum().sum() / actual[months].sum().sum() - 1) < 0.1
    assert (expected - actual[months]).abs().sum().sum() < sum((last - actual[m]).abs().sum() for m in months)


def test_forecast_follows_a_line_and_ignores_later_orders(spark):
    # 3, 6 and 9 units in the months before the cutoff, a third of them in category b; c never sold
    lines = [("a" if i % 3 else "b", dt.datetime(2018, m, 5)) for m, n in ((4, 3), (5, 6), (6, 9)) for i in range(n)]
    products = spark.createDataFrame([("a", "a"), ("b", "b"), ("c", "c"), ("d", None)], "product_id string, product_category_name string")
    schema = "product_id string, order_purchased_at timestamp_ntz"
    for later in ([], [("c", dt.datetime(2018, 7, 1)), ("a", None)]):
        rows = category_sales_forecast(spark.createDataFrame(lines + later, schema), products, dt.datetime(2018, 7, 1)).collect()
        found = {(r.product_category_name, r.month.month): round(r.expected_units, 6) for r in rows}
        assert found == {(c, 7 + k): round(share * (12 + 3 * k), 6) for c, share in (("a", 2 / 3), ("b", 1 / 3), ("c", 0)) for k in range(3)}
    empty = category_sales_forecast(spark.createDataFrame([], schema), products, dt.datetime(2018, 7, 1)).collect()
    assert len(empty) == 9 and not any(r.expected_units for r in empty)
