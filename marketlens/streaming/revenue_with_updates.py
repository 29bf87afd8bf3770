"""Monthly live and lost revenue while orders, payments and status reports stream in.

The three streams become one stream of order events, gathered per order in
Spark's state store. An order has a few dozen events at most, so its state stays
small, and a batch looks up only the orders it brings news of. Each event carries
the time of the batch that read it. So the order's events tell both what the order
added to its month before this batch and what it adds now; the difference goes
into the monthly table. An order that is cancelled thereby leaves the revenue, and
returns if it is revived.

There is no watermark: a payment or report may come weeks before or after its
order. A retried batch keeps its time, its rows and the state it started from, so
it yields the same difference again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_live, month_start
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming.monthly_table import MonthlyTable, finished, state_in_rocksdb

FIGURES = ("nb_orders", "cents", "nb_lost_orders", "lost_cents")
EVENT = {"month": "date", "order_status": "string", "updated_at": "timestamp_ntz", "update_id": "bigint", "cents": "bigint"}


def order_events(orders: DataFrame, payments: DataFrame, updates: DataFrame) -> DataFrame:
    """``order_id, event`` of all three inputs; fields that an input does not have are NULL."""
    def events(rows: DataFrame, **fields: Column | str) -> DataFrame:
        values = [F.col(f) if isinstance(f, str) else f for f in (fields.get(name, F.lit(None)) for name in EVENT)]
        return rows.where(F.col("order_id").isNotNull()).select("order_id", F.struct(
            F.current_timestamp().alias("read_at"),
            *[v.cast(t).alias(name) for v, (name, t) in zip(values, EVENT.items(), strict=True)]).alias("event"))

    return (events(orders, month=month_start("order_purchase_timestamp"), order_status="order_status")
            .unionByName(events(payments, cents=F.coalesce("payment_value", F.lit(0)) * 100))
            .unionByName(events(updates, order_status="order_status", updated_at="updated_at", update_id="update_id")))


def contribution(events: Column, sign: int) -> Column:
    """What an order with these events adds to its month, times ``sign``; the month is NULL before its own row came."""
    # an order's own row has no updated_at, so any report comes after it
    statuses = F.transform(F.filter(events, lambda e: e["order_status"].isNotNull()),
                           lambda e: F.struct(e["updated_at"], e["update_id"], e["order_status"]))
    live = F.coalesce(is_live(F.array_max(statuses)["order_status"]), F.lit(False))
    cents = F.aggregate(events, F.lit(0).cast("bigint"), lambda total, e: total + F.coalesce(e["cents"], F.lit(0)))
    zero = F.lit(0).cast("bigint")
    return F.struct(F.array_max(F.transform(events, lambda e: e["month"])).alias("month"),
                    F.when(live, F.lit(sign)).otherwise(zero).alias("nb_orders"),
                    F.when(live, cents * sign).otherwise(zero).alias("cents"),
                    F.when(live, zero).otherwise(F.lit(sign)).alias("nb_lost_orders"),
                    F.when(live, zero).otherwise(cents * sign).alias("lost_cents"))


def monthly_differences(gathered: DataFrame) -> DataFrame:
    """Per month, what the latest batch changed, from each of its orders' ``earlier`` and ``events``."""
    parts = gathered.select(F.explode(F.array(contribution(F.col("events"), 1), contribution(F.col("earlier"), -1))).alias("c"))
    return parts.select("c.*").where(F.col("month").isNotNull()).groupBy("month").agg(*[F.sum(f).alias(f) for f in FIGURES])


def current_revenue(table: MonthlyTable) -> DataFrame:
    """``month, nb_orders, revenue, nb_lost_orders, lost_revenue`` of every month with an order."""
    return table.newest().select(
        "month", "nb_orders", (F.col("cents") / F.lit(100.0)).alias("revenue"),
        "nb_lost_orders", (F.col("lost_cents") / F.lit(100.0)).alias("lost_revenue")).orderBy("month")


def run_revenue_with_updates(spark: SparkSession, paths: Mapping[str, str], state_root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now present and return the monthly result.

    ``paths`` names the Parquet files of ``shop_orders``, ``order_payments`` and
    ``order_updates``. The table and the stream's progress are kept below ``state_root``.
    """
    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(paths[name])

    table = MonthlyTable(spark, state_root, FIGURES)
    table.initialise()
    events = order_events(stream("shop_orders"), stream("order_payments"), stream("order_updates"))
    gathered = events.groupBy("order_id").agg(F.collect_list("event").alias("events")).withColumn(
        "earlier", F.filter("events", lambda e: e["read_at"] != F.current_timestamp()))
    with state_in_rocksdb(spark):
        query = (gathered.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: table.add_changes(monthly_differences(df), batch_id))
                 .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
                 .trigger(availableNow=True).start())
    finished(query)
    return current_revenue(table)
