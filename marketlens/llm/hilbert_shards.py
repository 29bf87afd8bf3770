"""Sharding along a Hilbert curve through several metadata columns.

Each column is quantised at its own quantiles, the cell's place on the Hilbert
curve orders the rows, and the ordered rows are cut into runs of equal length.
Neighbours on the curve are close in every column, so each file covers a narrow
range of all of them and filters on any column can skip files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import global_positions, stored


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (n rows, d columns of ``bits`` bits).

    Works from the highest bit down: each level's corner is turned into the
    orientation the curve has there, then the Gray code of the bits gives the order.
    """
    x = cells.astype(np.int64).T.copy()
    d = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(d):
            turned = (x[i] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, d):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[d - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(d):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def text_edges(df: DataFrame, name: str, cells: int) -> np.ndarray:
    """Values that part the different texts of a column into at most ``cells`` runs of equally many."""
    ranked = stored(global_positions(df.select(df[name].alias("v")).where("v IS NOT NULL").distinct(), ["v"], "rank"))
    step = max(-(-ranked.count() // cells), 1)
    return np.array(sorted(r["v"] for r in ranked.where(F.col("rank") % step == 0).collect()), object)


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, tie: str, bits: int = 8) -> DataFrame:
    """Add ``hilbert``, ``shard`` and ``slot`` to every row of ``df``.

    Shards are runs of the curve whose row counts differ by at most one; slots
    number a shard's rows from 0 along the curve. Rows in one cell are ordered by
    ``tie``. Numbers are quantised at their quantiles, texts by their rank among the different
    texts, so up to 2**bits - 1 texts each have a cell of their own. Nulls form the lowest
    cell; an empty table gives an empty result.
    ``bits`` times the number of dimensions may be 62 at most.
    """
    text = [dict(df.dtypes)[c] == "string" for c in dimensions]
    numbered = stored(df.withColumns({f"_d{i}": df[c] if is_text else F.coalesce(F.nanvl(df[c].cast("double"), F.lit(-1.0)), F.lit(-1.0))
                                      for i, (c, is_text) in enumerate(zip(dimensions, text, strict=True))}))
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    # one row of (2^bits - 1) cut points per number column, whatever the table's size
    cuts = numbered.agg(F.count("*").alias("n"), *[F.percentile_approx(f"_d{i}", steps, 10_000).alias(f"c{i}")
                                                   for i, is_text in enumerate(text) if not is_text]).first()
    edges = [text_edges(numbered, f"_d{i}", (1 << bits) - 1) if is_text else np.unique(np.array(cuts[f"c{i}"] or [], float))
             for i, is_text in enumerate(text)]

    def cell(values: pd.Series, i: int) -> np.ndarray:
        if not text[i]:
            return np.searchsorted(edges[i], values.to_numpy(float), "left")
        known = values.notna().to_numpy()
        out = np.zeros(len(values), np.int64)
        out[known] = np.searchsorted(edges[i], values[known].to_numpy(object), "right")
        return out

    @F.pandas_udf("long")
    def place(cols: pd.DataFrame) -> pd.Series:
        # spread over the whole range, so columns with few different values weigh as much as others
        cells = [cell(cols.iloc[:, i], i) * ((1 << bits) - 1) // max(len(edges[i]), 1) for i in range(len(edges))]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    placed = numbered.withColumn("hilbert", place(F.struct(*[f"_d{i}" for i in range(len(dimensions))])))
    placed = placed.drop(*[f"_d{i}" for i in range(len(dimensions))])
    ordered = global_positions(placed, ["hilbert", tie], "_at")
    # the first ``longer`` shards hold one row more than the others
    rows, longer = divmod(cuts["n"], shards)
    head = longer * (rows + 1)
    rest = F.col("_at") - head
    return (ordered
            .withColumn("shard", F.when(F.col("_at") < head, F.floor(F.col("_at") / (rows + 1)))
                        .otherwise(longer + F.floor(rest / max(rows, 1))).cast("int"))
            .withColumn("slot", F.when(F.col("_at") < head, F.col("_at") % (rows + 1)).otherwise(rest % max(rows, 1)))
            .drop("_at"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``, its rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
