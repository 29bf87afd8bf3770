"""Dashboard filters with states and other periods, against a brute-force pandas version."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from conftest import data_dir
from marketlens.plans.dashboard import jobs as dashboard

SNAPSHOTS = ["sf0.01", "odd"]


def raw(snapshot: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(snapshot)}/{name}.parquet")


def brute_force_filter(snapshot: str, start: dt.date, end: dt.date, states: list[str]) -> set[str]:
    o, c = raw(snapshot, "shop_orders"), raw(snapshot, "shop_customers")
    lo, hi = pd.Timestamp(start), pd.Timestamp(end) + pd.Timedelta(days=1)
    keep = o[(o.order_purchase_timestamp >= lo) & (o.order_purchase_timestamp < hi)]
    if states:
        ok = set(c[c.customer_state.isin(states)].customer_id)
        keep = keep[keep.customer_id.isin(ok)]
    return set(keep.order_id)


def revenue_per_order(snapshot: str) -> pd.Series:
    p = raw(snapshot, "order_payments")
    return p.groupby("order_id").payment_value.sum().astype(float)


CASES = [
    (dt.date(2017, 1, 1), dt.date(2018, 8, 31), []),
    (dt.date(2017, 6, 1), dt.date(2017, 12, 31), ["PR"]),
    (dt.date(2016, 1, 1), dt.date(2019, 1, 1), ["JK", "MG", "XX"]),
    (dt.date(2030, 1, 1), dt.date(2030, 12, 31), []),
]


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("start,end,states", CASES)
def test_filter_orders(spark, snapshot, start, end, states):
    got = {r.order_id for r in dashboard.filter_orders(spark, data_dir(snapshot), start, end, states)
           .select("order_id").collect()}
    assert got == brute_force_filter(snapshot, start, end, states)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("start,end,states", CASES)
def test_status_breakdown_and_loyalty(spark, snapshot, start, end, states):
    ids = brute_force_filter(snapshot, start, end, states)
    o = raw(snapshot, "shop_orders").set_index("order_id")
    rev = revenue_per_order(snapshot)
    sel = o.loc[sorted(ids)] if ids else o.iloc[0:0]
    expected = {}
    for oid, row in sel.iterrows():
        n, r = expected.get(row.order_status, (0, 0.0))
        expected[row.order_status] = (n + 1, r + float(rev.get(oid, 0.0)))
    got = {r.order_status: (r.nb_orders, r.revenue)
           for r in dashboard.status_breakdown(spark, data_dir(snapshot), start, end, states).collect()}
    assert set(got) == set(expected)
    for k, (n, r) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(r)

    c = raw(snapshot, "shop_customers").set_index("customer_id")
    all_orders = raw(snapshot, "shop_orders")
    person_of = c.customer_unique_id
    lifetime = all_orders.assign(p=all_orders.customer_id.map(person_of)).dropna(subset=["p"])
    lifetime_n = lifetime.groupby("p").order_id.nunique()
    people = {}
    for oid in ids:
        p = person_of.get(o.loc[oid].customer_id)
        if p is None:
            continue
        kind = "one_time" if lifetime_n[p] == 1 else "returning"
        ppl, r = people.get(kind, (set(), 0.0))
        ppl.add(p)
        people[kind] = (ppl, r + float(rev.get(oid, 0.0)))
    seg = {r.customer_type: (r.nb_customers, r.revenue)
           for r in dashboard.loyalty_segments(spark, data_dir(snapshot), start, end, states).collect()}
    assert set(seg) == set(people)
    for k, (ppl, r) in people.items():
        assert seg[k][0] == len(ppl) and seg[k][1] == pytest.approx(r)


def test_customers_by_state_follows_state_list(spark):
    got = {r.customer_state: r.nb_customers
           for r in dashboard.customers_by_state(spark, data_dir("sf0.01"), ["PR", "MG"]).collect()}
    assert set(got) == {"PR", "MG"} and sum(got.values()) > 0
