"""A refreshed warehouse equals one built anew, and only changed months are written."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketlens.operators.changes import count_differences
from marketlens.plans.models import ALL_MODELS, Models
from marketlens.plans.warehouse import jobs as warehouse
from marketlens.plans.warehouse.refresh import refresh_warehouse
from marketlens.sources import warehouse as wh
from marketlens.sources.schemas import RAW_SCHEMAS

SNAPSHOT = "sf0.001"


def newest_status(updates: list[dict]) -> dict[str, str]:
    """Each order's newest status, by a plain loop."""
    found = {}
    for u in sorted(updates, key=lambda u: (u["updated_at"], u["update_id"])):
        found[u["order_id"]] = u["order_status"]
    return found


def inputs_with_newest_statuses(folder: str, source: str) -> str:
    """A copy of the inputs in which ``shop_orders`` already holds the newest statuses."""
    os.makedirs(folder)
    for name in RAW_SCHEMAS:
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    newest = newest_status(pq.read_table(f"{source}/order_updates.parquet").to_pylist())
    orders = pq.read_table(f"{source}/shop_orders.parquet")
    statuses = [newest.get(i, s) for i, s in zip(orders["order_id"].to_pylist(), orders["order_status"].to_pylist())]
    place = orders.column_names.index("order_status")
    pq.write_table(orders.set_column(place, "order_status", pa.array(statuses, pa.string())), f"{folder}/shop_orders.parquet")
    return folder


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """A warehouse refreshed once, its result, and the version published before."""
    root = str(tmp_path_factory.mktemp("refresh") / "wh")
    rows = {r.model: r for r in refresh_warehouse(spark, data_dir(SNAPSHOT), root).collect()}
    versions = [r.version for r in wh.published_versions(spark, root).orderBy("published_at").collect()]
    return root, rows, versions


def test_equals_a_full_build(spark, refreshed, scratch_dir):
    root, rows, _ = refreshed
    full = Models.from_dir(spark, inputs_with_newest_statuses(f"{scratch_dir}/raw", data_dir(SNAPSHOT)))
    stored = warehouse.open_warehouse(spark, root)
    for name in ALL_MODELS:
        expected = full.get(name)
        found = stored.get(name).select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name
        assert rows[name].nb_rows == expected.count(), name


def test_counts_new_and_changed_rows(spark, refreshed):
    _, rows, _ = refreshed
    source = data_dir(SNAPSHOT)
    orders = pq.read_table(f"{source}/shop_orders.parquet").to_pylist()
    newest = newest_status(pq.read_table(f"{source}/order_updates.parquet").to_pylist())
    early = [o for o in orders if o["order_purchase_timestamp"] < dt.datetime(2018, 9, 1)]
    changed = {o["order_id"] for o in early if newest.get(o["order_id"], o["order_status"]) != o["order_status"]}
    lines = pq.read_table(f"{source}/order_lines.parquet").to_pylist()
    early_ids = {o["order_id"] for o in early}
    assert changed and len(early) < len(orders)
    for name in ("stg_orders", "fct_orders"):
        assert (rows[name].nb_added, rows[name].nb_changed) == (len(orders) - len(early), len(changed)), name
    assert rows["fct_order_items"].nb_added == sum(x["order_id"] not in early_ids for x in lines)
    assert rows["fct_order_items"].nb_changed == sum(x["order_id"] in changed for x in lines)
    assert (rows["stg_order_items"].nb_added, rows["stg_order_items"].nb_changed) == (rows["fct_order_items"].nb_added, 0)
    assert (rows["stg_geolocation"].nb_added, rows["stg_products"].nb_added) == (0, 0)


def test_second_refresh_changes_nothing(spark, refreshed):
    root, rows, versions = refreshed
    again = refresh_warehouse(spark, data_dir(SNAPSHOT), root).collect()
    assert {(r.model, r.nb_rows, r.nb_added, r.nb_changed) for r in again} == {(m, r.nb_rows, 0, 0) for m, r in rows.items()}
    assert wh.published_versions(spark, root).count() == len(versions)


def test_writes_only_months_with_new_or_changed_orders(spark, scratch_dir):
    source, raw, root = data_dir(SNAPSHOT), f"{scratch_dir}/raw", f"{scratch_dir}/wh"
    os.makedirs(raw)
    for name in RAW_SCHEMAS:
        shutil.copyfile(f"{source}/{name}.parquet", f"{raw}/{name}.parquet")
    updates = pq.read_table(f"{source}/order_updates.parquet")
    pq.write_table(updates.slice(0, 0), f"{raw}/order_updates.parquet")
    warehouse.build_warehouse(spark, raw, root)
    order = pq.read_table(f"{source}/shop_orders.parquet").to_pylist()[100]
    # a made-up report that cancels one order
    pq.write_table(pa.Table.from_pylist([{"update_id": 1, "order_id": order["order_id"], "order_status": "lost",
                                          "updated_at": dt.datetime(2019, 1, 1)}], updates.schema), f"{raw}/order_updates.parquet")
    rows = {r.model: (r.nb_added, r.nb_changed) for r in refresh_warehouse(spark, raw, root).collect()}
    assert rows["fct_orders"] == rows["stg_orders"] == (0, 1) and rows["dim_customers"] == (0, 0)
    folder = wh.version_root(root, wh.current_version(spark, root))
    month = f"purchase_month={order['order_purchase_timestamp']:%Y-%m}"
    for name in ("stg_orders", "fct_orders", "fct_order_items"):
        assert [d for d in os.listdir(f"{folder}/{name}") if d.startswith("purchase_month")] == [month]
    assert not os.path.exists(f"{folder}/dim_customers")
    found = warehouse.open_warehouse(spark, root).fct_orders.where(F.col("order_status") == "lost").collect()
    assert [r.order_id for r in found] == [order["order_id"]]


def test_rejected_refresh_keeps_the_old_version(spark, refreshed, scratch_dir):
    root, _, _ = refreshed
    before = wh.current_version(spark, root)
    raw = f"{scratch_dir}/raw"
    os.makedirs(raw)
    for name in RAW_SCHEMAS:
        shutil.copyfile(f"{data_dir(SNAPSHOT)}/{name}.parquet", f"{raw}/{name}.parquet")
    lines = pq.read_table(f"{raw}/order_lines.parquet")
    # a made-up line pointing to an order that does not exist
    orphan = lines.slice(0, 1).set_column(0, "order_id", pa.array(["0" * 32]))
    pq.write_table(pa.concat_tables([lines, orphan]), f"{raw}/order_lines.parquet")
    assert refresh_warehouse(spark, raw, root).isEmpty()
    assert wh.current_version(spark, root) == before


def test_differences_are_found_without_shuffling_whole_rows(spark, capsys):
    schema = "id string, a string, b string"
    before = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), (None, "x", "y"), ("4", None, None)], schema)
    after = spark.createDataFrame([("1", None, "x"), ("2", "x", "y"), (None, "x", "z"), ("4", None, None), ("5", "x", "y")], schema)
    found = count_differences(before, after, ("id",))
    assert tuple(found.first()) == (1, 2)
    found.explain()
    # both sides of the join carry fingerprints in place of the values
    assert capsys.readouterr().out.count("xxhash64") >= 2
