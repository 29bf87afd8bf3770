"""Bringing a published warehouse up to date without building it all again.

The inputs only ever gain rows, and statuses change through the log of status
reports. A refresh therefore looks for rows whose keys are not published yet and
for orders whose status differs, and then writes

* the new rows of customers, lines, payments, reviews, products and sellers, beside the old ones;
* the purchase months that hold a new or changed order, for orders and facts;
* the dimensions whose inputs gained rows.

Everything else is read from where earlier versions stored it. In a month that is
written again, facts of untouched orders are copied and only the others are
computed, so the children of old orders are not aggregated again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import ntz_literal
from marketlens.operators.changes import count_differences, missing_rows
from marketlens.operators.staging import stg_orders
from marketlens.operators.status_history import with_latest_status
from marketlens.plans.concurrency import run_all
from marketlens.plans.models import ALL_MODELS, MART_MODELS, STAGING_MODELS, Models
from marketlens.plans.warehouse.jobs import publish_checked, store_models
from marketlens.session import new_run_folder
from marketlens.sources import warehouse as wh
from marketlens.sources.raw import RawTables, row_count_frame

DEFAULT_SINCE = dt.datetime(2018, 9, 1)

# What identifies a row of each model that a refresh can change.
KEYS = {
    "stg_orders": ("order_id",), "stg_customers": ("customer_id",), "stg_order_items": ("order_id", "order_item_id"),
    "stg_payments": ("order_id", "payment_sequential"), "stg_reviews": ("review_id", "order_id"),
    "stg_products": ("product_id",), "stg_sellers": ("seller_id",), "dim_customers": ("customer_unique_id",),
    "dim_products": ("product_id",), "dim_sellers": ("seller_id",), "fct_orders": ("order_id",),
    "fct_order_items": ("order_id", "order_item_id"),
}
# Models whose published rows never change: new rows are stored beside them.
GROWING = ("stg_customers", "stg_order_items", "stg_payments", "stg_reviews", "stg_products", "stg_sellers")
# Rows of these belong to an order, whose facts they change.
ORDER_CHILDREN = ("stg_order_items", "stg_payments", "stg_reviews")
# Which models' new rows change each dimension.
DIMENSION_INPUTS = {"dim_customers": ("stg_customers", "stg_orders"), "dim_products": ("stg_products", "stg_order_items"),
                    "dim_sellers": ("stg_sellers", "stg_order_items")}

REFRESH_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("nb_rows", T.LongType()),
                               T.StructField("nb_added", T.LongType()), T.StructField("nb_changed", T.LongType())])


def purchased_before(raw: RawTables, since: dt.datetime) -> RawTables:
    """The inputs without orders purchased at or after ``since`` and without the rows that belong to none of the others."""
    orders = raw.shop_orders.where(F.col("order_purchase_timestamp") < ntz_literal(since))
    tables = raw.all() | {"shop_orders": orders, "shop_customers": raw.shop_customers.join(orders, "customer_id", "left_semi")}
    for name in ("order_lines", "order_payments", "order_reviews"):
        tables[name] = raw.table(name).join(orders, "order_id", "left_semi").select(*raw.table(name).columns)
    return RawTables(raw.spark, raw.base_dir, tables)


def build_before(spark: SparkSession, raw: RawTables, root: str, since: dt.datetime) -> bool:
    """Build and publish the orders purchased before ``since``; false when the checks rejected them.

    The marts read the stored staging models, so the rows of later orders are sorted out only once.
    """
    version = wh.new_version()
    folder, early = wh.version_root(root, version), Models(purchased_before(raw, since))
    staged = store_models(spark, {name: early.get(name) for name in STAGING_MODELS}, folder)
    marts = Models.from_tables(staged)
    built = staged | store_models(spark, {name: marts.get(name) for name in MART_MODELS}, folder)
    return publish_checked(spark, built, root, version)


class Refresh:
    """One attempt to publish a new version of ``root`` that holds all rows of the inputs."""

    def __init__(self, spark: SparkSession, raw: RawTables, root: str):
        self.spark, self.root = spark, root
        published, parts = wh.newest_published(spark, root)
        self.parts = {name: parts.get(name, [wh.Part(published)]) for name in ALL_MODELS}
        self.before = {name: self.read(name) for name in ALL_MODELS}
        self.incoming = Models(raw, {"stg_orders": with_latest_status(stg_orders(raw.shop_orders), raw.order_updates)})
        self.version = wh.new_version()
        self.folder = wh.version_root(root, self.version)
        self.changes: dict[str, tuple[int, int]] = dict.fromkeys(ALL_MODELS, (0, 0))

    def read(self, name: str) -> DataFrame:
        return wh.read_parts(self.spark, self.root, name, self.parts[name])

    def own_rows(self, name: str) -> DataFrame:
        """The rows of a model that this refresh wrote."""
        return wh.read_parts(self.spark, self.root, name, [wh.Part(self.version)])

    def add_rows(self, name: str) -> None:
        """Store the incoming rows of a growing model whose keys are not published yet."""
        rows = missing_rows(self.incoming.get(name), self.before[name], KEYS[name])
        if not rows.isEmpty():
            wh.write_model(self.spark, name, rows, self.folder)
            self.parts[name] = [*self.parts[name], wh.Part(self.version)]
            self.changes[name] = (self.own_rows(name).count(), 0)

    def touched_orders(self) -> DataFrame:
        """``order_id, purchase_month`` of the orders that are new, have another status or gained rows."""
        orders = self.incoming.stg_orders.select(
            "order_id", "order_status", F.date_format("order_purchased_at", "yyyy-MM").alias(wh.PARTITION_COLUMN))
        known = self.before["stg_orders"].select("order_id", "order_status")
        gained = [self.own_rows(name).select("order_id") for name in ORDER_CHILDREN if self.changes[name][0]]
        if gained:
            known = known.join(reduce(DataFrame.union, gained).distinct(), "order_id", "left_anti")
        touched = missing_rows(orders, known, ("order_id", "order_status"))
        path = wh.model_path(self.folder, "touched_orders")
        wh.write_table(touched.select("order_id", wh.PARTITION_COLUMN).distinct(), path)
        return self.spark.read.parquet(path)

    def replace_months(self, name: str, rows: DataFrame, months: list[str | None]) -> None:
        """Store ``rows`` as all there is of a model in ``months``; other months stay where they are."""
        wh.write_model(self.spark, name, rows, self.folder)
        kept = []
        for part in self.parts[name]:
            held = part.months
            if held is None:
                held = [r[0] for r in wh.read_parts(self.spark, self.root, name, [part]).select(wh.PARTITION_COLUMN).distinct().collect()]
            kept.append(wh.Part(part.version, tuple(m for m in held if m not in months)))
        self.parts[name] = [p for p in kept if p.months] + [wh.Part(self.version, tuple(months))]
        self.compare(name, self.before[name].where(wh.in_months(months)))

    def compare(self, name: str, before: DataFrame) -> None:
        self.changes[name] = tuple(count_differences(before, self.own_rows(name), KEYS[name]).first())

    def rebuild(self, name: str, models: Models) -> None:
        """Store a dimension anew."""
        wh.write_model(self.spark, name, models.get(name), self.folder)
        self.parts[name] = [wh.Part(self.version)]
        self.compare(name, self.before[name])

    def refresh_facts(self, touched: DataFrame, months: list[str | None]) -> None:
        """Write the months of the touched orders again in both facts."""
        ids = touched.select("order_id")
        fresh = Models.from_tables({name: self.read(name).join(ids, "order_id", "left_semi")
                                    for name in ("stg_orders", *ORDER_CHILDREN)})

        def months_of(name: str) -> None:
            new = fresh.get(name)
            copied = self.before[name].where(wh.in_months(months)).join(ids, "order_id", "left_anti").select(*new.columns)
            self.replace_months(name, copied.unionByName(new), months)

        run_all({name: (lambda n=name: months_of(n)) for name in ("fct_orders", "fct_order_items")})

    def run(self) -> bool:
        """Write and publish what changed; false when the checks rejected it. Without a change nothing is published."""
        run_all({name: (lambda n=name: self.add_rows(n)) for name in GROWING})
        touched = self.touched_orders()
        months = [r[0] for r in touched.select(wh.PARTITION_COLUMN).distinct().collect()]
        if months:
            orders = self.incoming.stg_orders.where(
                F.coalesce(F.date_format("order_purchased_at", "yyyy-MM"), F.lit("")).isin([m or "" for m in months]))
            self.replace_months("stg_orders", orders, months)
            self.refresh_facts(touched, months)
        staged = Models.from_tables({name: self.read(name) for name in ALL_MODELS if name not in DIMENSION_INPUTS})
        run_all({name: (lambda n=name: self.rebuild(n, staged)) for name, inputs in DIMENSION_INPUTS.items()
                 if any(self.changes[i][0] for i in inputs)})
        if not months and not any(added for added, _ in self.changes.values()):
            return True
        return publish_checked(self.spark, {name: self.read(name) for name in ALL_MODELS}, self.root, self.version, self.parts)


def refresh_warehouse(spark: SparkSession, base_dir: str, warehouse_root: str | None = None,
                      since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Add new orders and later statuses to the published warehouse at ``warehouse_root``.

    Where nothing is published yet, the orders purchased before ``since`` are built
    and published first, with the rows that belong to them. Afterwards every
    model equals a full build over all rows of ``base_dir`` in which each order has
    the status of its newest report. Location points and category names are taken over as
    published; a full build reads them again.

    One row per model: its rows, how many keys are new, and how many rows with a
    known key have another value. A refresh that finds nothing new publishes
    nothing. If an error-severity check fails, the old version stays and the result is empty.
    """
    raw = RawTables(spark, base_dir)
    root = warehouse_root or new_run_folder(spark, "warehouse")
    if wh.published_versions(spark, root).isEmpty():
        start = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
        if not build_before(spark, raw, root, start):
            return spark.createDataFrame([], REFRESH_SCHEMA)
    refresh = Refresh(spark, raw, root)
    if not refresh.run():
        return spark.createDataFrame([], REFRESH_SCHEMA)
    changes = spark.createDataFrame([(name, *found) for name, found in refresh.changes.items()],
                                    "model string, nb_added bigint, nb_changed bigint")
    rows = row_count_frame({name: refresh.read(name) for name in ALL_MODELS}).withColumnRenamed("table_name", "model")
    return rows.join(F.broadcast(changes), "model").select("model", "nb_rows", "nb_added", "nb_changed")
