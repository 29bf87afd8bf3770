"""Order statuses over time, from the orders and the log of status reports that follow them.

The log may repeat a report, confirm a status that already holds, or arrive out
of order; what counts is ``updated_at``, then ``update_id``. An order has a few
dozen reports at most, so each order's reports fit one window easily, and the
orders and the log meet in a single shuffle on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, ntz_literal


def latest_statuses(updates: DataFrame) -> DataFrame:
    """``order_id, latest_status``: the status of each order's newest report."""
    return updates.groupBy("order_id").agg(
        F.max_by("order_status", F.struct("updated_at", "update_id")).alias("latest_status"))


def with_latest_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``orders`` with the status of the newest report, where an order has one."""
    latest = latest_statuses(updates)
    status = F.coalesce("latest_status", "order_status")
    return orders.join(latest, "order_id", "left").withColumn("order_status", status).select(*orders.columns)


def status_periods(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order and unbroken stretch of one status.

    Period 1 starts with the status in ``orders`` at an unknown time
    (``valid_from`` is NULL); every report that changes the status opens the
    next one. The last period is current and has no ``valid_to``. Reports of
    unknown orders are left out.
    """
    first = orders.select("order_id", "order_status", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(None).cast("bigint").alias("update_id"), F.lit(True).alias("is_first"))
    later = updates.select("order_id", "order_status", F.col("updated_at").alias("valid_from"),
                           "update_id", F.lit(False).alias("is_first"))
    reported = Window.partitionBy("order_id").orderBy(F.desc("is_first"), "valid_from", "update_id")
    statuses = first.unionByName(later).select(
        "*", F.lag("order_status").over(reported).alias("before"),
        F.first("is_first").over(reported).alias("is_known"))
    opening = statuses.where(F.col("is_known") & (F.col("is_first") | ~F.col("order_status").eqNullSafe(F.col("before"))))
    return opening.select(
        "order_id", bigint(F.row_number().over(reported)).alias("period_no"), "order_status", "valid_from",
        F.lead("valid_from").over(reported).alias("valid_to"),
        F.lead("order_id").over(reported).isNull().alias("is_current"))


def statuses_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """``order_id, order_status`` as they stood at ``at``, from the rows of ``status_periods``."""
    moment = ntz_literal(at)
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("order_id", "order_status")
