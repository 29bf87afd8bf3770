"""Persisting and publishing models.

Models are stored as Parquet, one folder per model; the two facts are
partitioned by purchase month so period filters prune whole folders.

A warehouse folder holds versions: every build writes all its models below
``versions/<version>/`` and, once they pass their checks, appends one row to
``published``. Readers open the newest published version. Publishing is thus a
single small append made after every table is complete, so a build that stops
half way leaves the previous version in service, and a rerun publishes a whole
new set of tables without copying any of them. Old versions are left in place
for the owner of the folder to remove.

A refresh writes only what changed. Its published row lists the ``Part`` folders
that make up each model, so months and rows stored by earlier versions are read
from where they are. A full build starts anew with one part per model.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "purchase_month"

# Orders and facts are partitioned by the month of this timestamp column.
MONTH_PARTITIONS = dict.fromkeys(("stg_orders", "fct_orders", "fct_order_items"), "order_purchased_at")


class Part(NamedTuple):
    """Rows of one model stored by one version: all of them, or those of some purchase months."""

    version: str
    months: tuple[str | None, ...] | None = None


def in_months(months: Sequence[str | None]) -> Column:
    """Whether a stored row lies in one of the purchase months; None stands for an unknown month."""
    return F.coalesce(F.col(PARTITION_COLUMN), F.lit("")).isin([m or "" for m in months])


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_ts: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``partition_ts`` the rows are stored by ``purchase_month``
    (``yyyy-MM`` of that timestamp) and first go through a ``rebalance`` on
    it: adaptive execution gives each task one month, splitting a busy month
    over several tasks and merging quiet ones, so every task writes a few
    well-sized files instead of one small file per month. Unpartitioned models
    are written as their last stage left them (scan splits or adaptively
    coalesced shuffle partitions), which avoids a shuffle only for file sizes.
    """
    writer_df = df
    if partition_ts:
        writer_df = (df.withColumn(PARTITION_COLUMN, F.date_format(F.col(partition_ts), "yyyy-MM"))
                     .hint("rebalance", F.col(PARTITION_COLUMN))
                     .sortWithinPartitions(PARTITION_COLUMN))
    w = writer_df.write.mode("overwrite")
    if partition_ts:
        w = w.partitionBy(PARTITION_COLUMN)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored model; ``columns`` drops the partition column and fixes the order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_model(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Store one model under ``root`` and return it read back from storage.

    The read uses the schema the model was written with, so no job has to
    open the new files' footers to learn it.
    """
    path = model_path(root, name)
    partition_ts = MONTH_PARTITIONS.get(name)
    write_table(df, path, partition_ts)
    fields = list(df.schema.fields)
    if partition_ts:
        fields.append(T.StructField(PARTITION_COLUMN, T.StringType(), True))
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*df.columns)


def publish_views(models: Mapping[str, DataFrame]) -> None:
    """Register each model as a temporary view under its name."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def run_sql_on(spark: SparkSession, models: Mapping[str, DataFrame], text: str,
               args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL on ``models`` by name; views that already had these names are put back."""
    before = {name: spark.table(name) for name in models
              if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    publish_views(models)
    try:
        return run_sql(spark, text, args)
    finally:
        for name in models:
            spark.catalog.dropTempView(name)
        publish_views(before)


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run an analyst's SQL on the published views; ``args`` fills named ``:markers``."""
    return spark.sql(text, args=dict(args) if args else None)


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("parts", T.MapType(T.StringType(), T.ArrayType(T.StructType([
        T.StructField("version", T.StringType()), T.StructField("months", T.ArrayType(T.StringType()))]))))])


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_root(warehouse_root: str, version: str) -> str:
    return f"{warehouse_root.rstrip('/')}/versions/{version}"


def mark_published(spark: SparkSession, warehouse_root: str, version: str,
                   parts: Mapping[str, Sequence[Part]] | None = None) -> None:
    """Append the version to the folder's publish record; readers switch to it at once.

    Models not named in ``parts`` are stored whole in the version's own folder.
    """
    row = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), {k: list(v) for k, v in (parts or {}).items()})]
    spark.createDataFrame(row, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{warehouse_root.rstrip('/')}/published")


def published_versions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The publish record of a warehouse folder, empty when nothing was published yet."""
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{warehouse_root.rstrip('/')}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED_SCHEMA)


def newest_published(spark: SparkSession, warehouse_root: str) -> tuple[str, dict[str, list[Part]]]:
    """The newest published version and the parts of its models (a one-row read)."""
    latest = published_versions(spark, warehouse_root).orderBy(F.desc("published_at"), F.desc("version")).first()
    if latest is None:
        raise FileNotFoundError(f"no published version under {warehouse_root}")
    parts = {name: [Part(p["version"], None if p["months"] is None else tuple(p["months"])) for p in found]
             for name, found in (latest["parts"] or {}).items()}
    return latest["version"], parts


def current_version(spark: SparkSession, warehouse_root: str) -> str:
    """The name of the newest published version of a warehouse folder."""
    return newest_published(spark, warehouse_root)[0]


def read_parts(spark: SparkSession, warehouse_root: str, name: str, parts: Sequence[Part]) -> DataFrame:
    """One model put together from its parts; month folders that another part replaced are not read."""
    frames = []
    for part in parts:
        rows = spark.read.parquet(model_path(version_root(warehouse_root, part.version), name))
        frames.append(rows if part.months is None else rows.where(in_months(part.months)))
    return reduce(DataFrame.unionByName, frames)


def open_published(spark: SparkSession, warehouse_root: str, names: list[str]) -> dict[str, DataFrame]:
    """The models of the newest published version.

    Orders and facts keep their ``purchase_month`` partition column (last), so a
    period filter can also restrict it and Spark skips whole month folders.
    """
    version, parts = newest_published(spark, warehouse_root)
    return {name: read_parts(spark, warehouse_root, name, parts.get(name, [Part(version)])) for name in names}
