"""Helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import durable_root

FILTER_BITS = 26


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``base_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so row ids and partition numbers given
    here never change, and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(durable_root(spark))
    return df.checkpoint(eager=True)


def global_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number all rows from 0 in the order of the columns ``order``.

    The rows are range-partitioned, so no task holds more than its share; equal
    keys are spread over partitions by a row id. Only one count per partition
    is gathered to place each partition behind the ones before it.
    """
    # stored first: finding the ranges reads the rows once more than sorting them
    tied = stored(df.withColumn("_tie", F.monotonically_increasing_id()))
    ranged = tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    # a generated id is (partition << 33) + the row's place in its partition
    kept = stored(ranged.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    counts = kept.groupBy(part.alias("_part")).count().collect()
    starts, total = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        starts[row["_part"]] = total
        total += row["count"]
    offsets = df.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "_part long, _start long")
    return (kept.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_start", "_row"))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit array of fixed size that holds all values of the one column of ``hashes``, and few others."""
    h = F.col(hashes.columns[0])
    bits = 1 << FILTER_BITS
    place = F.pmod(h, F.lit(bits))
    words = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("w")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).where("w is not null").toPandas()
    out = np.zeros(bits >> 6, np.int64)
    out[words["w"]] = words["bits"]
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the filter ``bits``, or look as if they were."""
    place = hashes & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1
