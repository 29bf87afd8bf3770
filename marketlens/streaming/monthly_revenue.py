"""Monthly live-order revenue kept current while orders and payments stream in.

Orders and payments arrive as two streams in any relative order: a payment can
come before its order, and orders can be weeks late. A watermark would drop
late rows, so none is used; both stateful steps below keep their state in
Spark's state store, keyed by ``order_id``, and look up only the keys of each
micro-batch, so a batch costs work in proportion to its own rows:

1. ``dropDuplicates`` on live order ids emits each order once, in the batch
   where it first arrives; it adds one order to its month.
2. An inner stream-stream join of those orders with payments emits every
   (order, payment) pair exactly once, in the batch where the later of the two
   arrives; each pair adds the payment's value to the order's month. As the
   orders are unique, this is one row per payment: a repeated order row can
   never multiply its payments.

Both change streams are unioned and a ``foreachBatch`` sink adds the batch's
changes, summed per month, to the previous monthly table, writing the result
as a new version ``monthly/batch_id=N``; the current result is the newest
version. Every payment row counts, as often as it occurs.

Spark commits the state and the source offsets together with the batch. A
batch that is retried (same id, same rows, same starting state) rewrites only
its own version folder, so no row is lost or counted twice, and a restart from
the checkpoint resumes after the last committed batch. The join and
deduplication state lives in RocksDB on local disk rather than in executor
memory, unless ``rocksdb_state=False`` is given.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import is_live, month_start
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming.monthly_table import MonthlyTable, finished, state_in_rocksdb

def live_orders(orders: DataFrame) -> DataFrame:
    """Live raw order rows with an id, as ``order_id, month`` (the month of purchase)."""
    return (orders.where(F.coalesce(is_live(), F.lit(False)) & F.col("order_id").isNotNull())
            .select("order_id", month_start("order_purchase_timestamp").alias("month")))


def payment_cents(payments: DataFrame) -> DataFrame:
    """Raw payment rows as ``order_id, cents`` (the exact value in cents)."""
    return payments.select("order_id", F.coalesce((F.col("payment_value") * 100).cast("long"),
                                                  F.lit(0).cast("long")).alias("cents"))


def monthly_changes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per-month changes ``month, d_orders, d_cents`` produced by new order and payment rows.

    Works on streaming and static frames alike; on streams each output row is
    produced once, in the batch where it becomes known.
    """
    live = live_orders(orders).dropDuplicates(["order_id"])
    paid = live.join(payment_cents(payments), "order_id", "inner").select(
        "month", F.lit(0).cast("long").alias("d_orders"), F.col("cents").alias("d_cents"))
    counted = live.select(
        "month", F.lit(1).cast("long").alias("d_orders"), F.lit(0).cast("long").alias("d_cents"))
    return paid.unionByName(counted)


class MonthlyRevenueTable(MonthlyTable):
    """Live orders and their payments per month, in versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ("nb_orders", "cents"))

    def add_changes(self, changes: DataFrame, batch_id: int) -> None:
        super().add_changes(changes.withColumnsRenamed({"d_orders": "nb_orders", "d_cents": "cents"}), batch_id)

    def current(self) -> DataFrame:
        """``month, nb_orders, revenue`` of live orders, by month, as of the newest version."""
        return (self.newest().where(F.col("nb_orders") > 0)
                .select("month", "nb_orders", (F.col("cents") / F.lit(100.0)).alias("revenue"))
                .orderBy("month"))


def start_monthly_revenue(orders_stream: DataFrame, payments_stream: DataFrame, state_root: str,
                          available_now: bool = False, processing_time: str | None = None,
                          rocksdb_state: bool = True) -> tuple[StreamingQuery, MonthlyRevenueTable]:
    """Start the stream; returns the query and the table whose ``current()`` is the result.

    ``orders_stream`` and ``payments_stream`` are streaming frames with the raw
    ``shop_orders`` and ``order_payments`` columns. ``available_now`` processes
    what is there and stops; otherwise ``processing_time`` (for example
    ``"1 minute"``) sets the trigger interval.
    """
    spark = orders_stream.sparkSession
    table = MonthlyRevenueTable(spark, state_root)
    table.initialise()
    changes = monthly_changes(orders_stream, payments_stream)
    writer = (changes.writeStream.outputMode("append")
              .foreachBatch(lambda df, batch_id: table.add_changes(df, batch_id))
              .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_in_rocksdb(spark) if rocksdb_state else nullcontext():
        return writer.start(), table


def read_streams(spark: SparkSession, orders_path: str, payments_path: str,
                 max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Streaming readers of raw order and payment Parquet files, with declared types."""
    def reader(name: str, path: str) -> DataFrame:
        r = spark.readStream.schema(RAW_SCHEMAS[name])
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)
    return reader("shop_orders", orders_path), reader("order_payments", payments_path)


def run_monthly_revenue(spark: SparkSession, orders_path: str, payments_path: str, state_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now present under the two paths and return the monthly result."""
    orders, payments = read_streams(spark, orders_path, payments_path, max_files_per_trigger)
    query, table = start_monthly_revenue(orders, payments, state_root, available_now=True)
    finished(query)
    return table.current()
