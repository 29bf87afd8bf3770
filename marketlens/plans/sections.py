"""Combining several small reports into one result.

A page or an analysis run returns many reports with different columns. They
are unioned as ``section, position, payload``: the report name, the row's
place in that report's own order, and the row as JSON. Each report is already
an aggregate or a top-k, so numbering its rows is a window over a few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def section(name: str, df: DataFrame, order: Sequence | None = ()) -> DataFrame:
    """One report as ``section, position, payload``.

    ``order`` gives the report's row order; ``None`` marks a plain row list
    (one that grows with the data), which is left unnumbered so that no single
    task has to see all of it.
    """
    if order is None:
        position = F.lit(None).cast("int")
    else:
        cols = [F.col(c) if isinstance(c, str) else c for c in order] or [F.lit(1)]
        position = F.row_number().over(Window.orderBy(*cols))
    return df.select(F.lit(name).alias("section"),
                     position.alias("position"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("payload"))


def sections(parts: Mapping[str, tuple[DataFrame, Sequence | None]]) -> DataFrame:
    """Union of ``section(...)`` for each named report."""
    frames = [section(name, df, order) for name, (df, order) in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
