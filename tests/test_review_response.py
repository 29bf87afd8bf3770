"""Review response times against a brute-force pandas computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from marketlens.plans.reports import jobs as reports


@pytest.mark.parametrize("snapshot", ["sf0.01", "sf0.1", "odd"])
def test_review_response_time(spark, snapshot):
    r = pd.read_parquet(f"{data_dir(snapshot)}/order_reviews.parquet")
    r = r.dropna(subset=["review_creation_date", "review_answer_timestamp"])
    r = r[["review_id", "review_score", "review_creation_date", "review_answer_timestamp"]].drop_duplicates()
    r["hours"] = (r.review_answer_timestamp - r.review_creation_date) / pd.Timedelta(hours=1)
    got = {row.review_score: row for row in reports.review_response_time(spark, data_dir(snapshot)).collect()}
    assert set(got) == set(r.review_score.dropna().astype(int)) | ({None} if r.review_score.isna().any() else set())
    for score, group in r.groupby("review_score"):
        row = got[int(score)]
        hours = np.sort(group.hours.to_numpy())
        n = len(hours)
        assert row.nb_reviews == n
        assert row.avg_response_hours == pytest.approx(round(hours.mean(), 2), abs=0.011)
        # the sketch returns a real value whose rank is within n / 10000 of the middle
        target = math.ceil(0.5 * n) - 1
        slack = math.ceil(n / 10000)
        lo, hi = hours[max(0, target - slack)], hours[min(n - 1, target + slack)]
        assert round(lo, 2) - 0.01 <= row.approx_median_response_hours <= round(hi, 2) + 0.01
