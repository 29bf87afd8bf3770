"""Freshness of continuously fed raw tables.

A table is stale when its newest event time is too old compared with a
reference time. The newest time is the maximum of the event column, so a late
row carrying an old timestamp never makes a table look fresher. Each table is
reduced to one value by a global ``max``, which Spark computes as per-task
partial maxima merged in one small final step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import ntz_literal

MICROS_PER_HOUR = 3_600_000_000.0


def latest_event(df: DataFrame, table_name: str, ts_column: str) -> DataFrame:
    return df.agg(F.max(ts_column).alias("latest_at")).select(
        F.lit(table_name).alias("table_name"), "latest_at")


def freshness_check(tables: Mapping[str, tuple[DataFrame, str]], as_of: dt.datetime,
                    warn_after_hours: float, error_after_hours: float) -> DataFrame:
    """One row per table: ``table_name, latest_at, age_hours, status``.

    ``tables`` maps a name to ``(frame, event time column)``. ``status`` is
    ``error`` when the age exceeds ``error_after_hours`` or the table has no
    event time at all, ``warn`` when it exceeds ``warn_after_hours``, else
    ``pass``.
    """
    parts = [latest_event(df, name, ts) for name, (df, ts) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ref = ntz_literal(as_of)
    age = F.timestamp_diff("MICROSECOND", F.col("latest_at"), ref).cast("double") / MICROS_PER_HOUR
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("latest_at").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
              .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return out.withColumn("status", status)
