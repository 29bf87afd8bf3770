"""Monthly live and lost revenue comes out the same however rows arrive."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from marketlens.plans.reference_sql import reference_sql
from marketlens.streaming.revenue_with_updates import run_revenue_with_updates

SNAPSHOT = "sf0.001"
TABLES = ("shop_orders", "order_payments", "order_updates")


def test_shuffled_input_and_restart_give_the_same_table(spark, scratch_dir):
    draw = random.Random(5)
    waiting = []
    for name in TABLES:
        table = pq.read_table(f"{data_dir(SNAPSHOT)}/{name}.parquet")
        order = draw.sample(range(table.num_rows), table.num_rows)
        os.makedirs(f"{scratch_dir}/{name}")
        waiting += [(name, part, table.take(order[part::3])) for part in range(3)]
    draw.shuffle(waiting)
    paths = {name: f"{scratch_dir}/{name}" for name in TABLES}
    _, expected = duckdb_rows(data_dir(SNAPSHOT), reference_sql()["stream_revenue_with_updates"])
    seen = []
    for half in (waiting[:5], waiting[5:]):  # the second call resumes where the first one stopped
        for name, part, rows in half:
            pq.write_table(rows, f"{scratch_dir}/{name}/part-{part}.parquet")
        seen = [tuple(r) for r in run_revenue_with_updates(spark, paths, f"{scratch_dir}/state", max_files_per_trigger=1).collect()]
    assert_same_rows(seen, expected, ordered=True)
    # nothing new: the table stays as it is
    again = run_revenue_with_updates(spark, paths, f"{scratch_dir}/state").collect()
    assert [tuple(r) for r in again] == seen
