"""Display labels and shortened ids for the dashboard.

Lookups are literal maps evaluated inside the JVM (``try_element_at`` over
``create_map``), so labelling needs neither a join nor a Python UDF. Label
mappings are small by nature (one entry per category or status); a caller with
a large mapping should join it as a table instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import col

# What each order status tells a reader of the dashboard.
STATUS_LABELS: dict[str, str] = {
    "created": "Order placed", "approved": "Payment accepted", "invoiced": "Invoice issued", "processing": "Being packed",
    "shipped": "On its way", "delivered": "Arrived", "canceled": "Called off", "unavailable": "Out of stock",
}

ELLIPSIS = "…"


def literal_map(mapping: Mapping[str, str]) -> Column:
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def lookup(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """The mapped value of ``c``, NULL when the key is absent or ``c`` is NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.when(col(c).isNotNull(), F.try_element_at(literal_map(mapping), col(c)))


def readable_code(c: str | Column) -> Column:
    """``party_SUPPLIES`` -> ``Party supplies``: underscores become spaces, only the first letter upper."""
    spaced = F.replace(col(c), F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))


def category_label(c: str | Column, labels: Mapping[str, str] | None = None) -> Column:
    """The caller's label for a category, else its readable form; NULL stays NULL."""
    return F.coalesce(lookup(c, labels or {}), readable_code(c))


def code_label(c: str | Column, labels: Mapping[str, str], keep_unknown: bool = True) -> Column:
    """The label of a code; an unknown code passes through or becomes NULL."""
    found = lookup(c, labels)
    return F.coalesce(found, col(c)) if keep_unknown else found


def abbreviate(c: str | Column, width: int = 8) -> Column:
    """The first ``width`` characters followed by an ellipsis; NULL stays NULL."""
    return F.concat(F.substring(col(c), 1, width), F.lit(ELLIPSIS))


def label_categories(df: DataFrame, column: str = "product_category_name",
                     labels: Mapping[str, str] | None = None) -> DataFrame:
    """One row per distinct category of ``df`` (NULL included) with its display label."""
    return df.select(column).distinct().select(column, category_label(column, labels).alias("label"))


def label_codes(df: DataFrame, column: str, labels: Mapping[str, str],
                keep_unknown: bool = True, label_column: str = "status_label") -> DataFrame:
    """One row per distinct code of ``df`` (NULL included) with its display label."""
    return df.select(column).distinct().select(
        column, code_label(column, labels, keep_unknown).alias(label_column))


def abbreviate_ids(df: DataFrame, column: str, width: int = 8) -> DataFrame:
    """The same rows and columns with ``column`` shortened for display."""
    return df.withColumn(column, abbreviate(column, width))
