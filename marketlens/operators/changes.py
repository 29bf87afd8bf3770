"""Comparing two states of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import count_where


def missing_rows(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose values in ``keys`` stand in no row of ``known``; NULLs equal each other."""
    seen = known.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [rows[k].eqNullSafe(seen[f"_{k}"]) for k in keys]
    return rows.join(seen, same, "left_anti")


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that differ between rows with different values; NULLs count by their place."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)])


def count_differences(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``nb_added`` (keys only in ``after``) and ``nb_changed`` (keys in both, any value different).

    Rows are compared by their fingerprints, so only those and the keys are shuffled.
    """
    values = fingerprint(after.columns)
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], values.alias("_old"))
    new = after.select(*keys, values.alias("_new"))
    same = [new[k].eqNullSafe(old[f"_{k}"]) for k in keys]
    return new.join(old, same, "left").agg(
        count_where(F.col("_old").isNull()).alias("nb_added"),
        count_where(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("nb_changed"))
