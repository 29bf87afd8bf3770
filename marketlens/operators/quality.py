"""Data-quality checks on the warehouse models.

Each ``check_*`` returns the violating rows; no rows means the check passes.
``quality_report`` evaluates a whole suite as one Spark job: all not-null rules
of a model are fused into one aggregation, and every other check becomes a
one-row count, all unioned into a single result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import bigint, count_where

# ---------------------------------------------------------------- single checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty or blank text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value seen more than once: ``value, n_records``."""
    g = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        bigint(F.count(F.lit(1))).alias("n_records"))
    return g.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``values``: ``value, n_records``."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*list(values)))
    return bad.groupBy(F.col(column).cast("string").alias("value")).agg(
        bigint(F.count(F.lit(1))).alias("n_records"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field`` (a left anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per combination of ``columns`` seen more than once; NULLs group together."""
    g = df.groupBy(*columns).agg(bigint(F.count(F.lit(1))).alias("n_records"))
    return g.where(F.col("n_records") > 1)


# ---------------------------------------------------------------- suites


@dataclass(frozen=True)
class Check:
    """One declared rule: ``kind`` is not_null, unique, unique_combination, accepted_values or relationships."""

    model: str
    kind: str
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None

    @property
    def label(self) -> str:
        return ", ".join(self.columns)


def _nn(model: str, *columns: str, severity: str = "error") -> list[Check]:
    return [Check(model, "not_null", (c,), severity) for c in columns]


PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
CUSTOMER_TYPES = ("one_time", "returning")

# The warehouse's fifty declared checks: 29 on staging models, 21 on marts.
WAREHOUSE_CHECKS: tuple[Check, ...] = tuple(
    _nn("stg_customers", "customer_id", "customer_unique_id")
    + [Check("stg_customers", "unique", ("customer_id",))]
    + _nn("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id", "price")
    + [Check("stg_order_items", "unique_combination", ("order_id", "order_item_id")),
       Check("stg_order_items", "relationships", ("order_id",), parent="stg_orders",
             parent_field="order_id")]
    + _nn("stg_payments", "order_id", "payment_sequential", "payment_value")
    + [Check("stg_payments", "unique_combination", ("order_id", "payment_sequential")),
       Check("stg_payments", "accepted_values", ("payment_type",), values=PAYMENT_TYPES),
       Check("stg_payments", "relationships", ("order_id",), parent="stg_orders",
             parent_field="order_id")]
    + _nn("stg_reviews", "review_id", "order_id", "review_score")
    + [Check("stg_reviews", "unique_combination", ("review_id", "order_id")),
       Check("stg_reviews", "accepted_values", ("review_score",), values=REVIEW_SCORES),
       Check("stg_reviews", "relationships", ("order_id",), parent="stg_orders",
             parent_field="order_id")]
    + _nn("stg_products", "product_id")
    + _nn("stg_products", "product_category_name", "product_weight_g", severity="warn")
    + [Check("stg_products", "unique", ("product_id",))]
    + _nn("stg_sellers", "seller_id") + [Check("stg_sellers", "unique", ("seller_id",))]
    + _nn("stg_geolocation", "zip_code_prefix")
    + _nn("dim_customers", "customer_unique_id", "nb_orders")
    + [Check("dim_customers", "unique", ("customer_unique_id",)),
       Check("dim_customers", "accepted_values", ("customer_type",), values=CUSTOMER_TYPES)]
    + _nn("fct_orders", "order_id", "customer_id", "total_payment_value")
    + [Check("fct_orders", "unique", ("order_id",)),
       Check("fct_orders", "relationships", ("customer_id",), parent="stg_customers",
             parent_field="customer_id")]
    + _nn("dim_products", "product_id", "nb_times_sold")
    + [Check("dim_products", "unique", ("product_id",))]
    + _nn("dim_sellers", "seller_id", "nb_items_sold")
    + [Check("dim_sellers", "unique", ("seller_id",))]
    + _nn("fct_order_items", "order_id", "product_id", "seller_id")
    + [Check("fct_order_items", "unique_combination", ("order_id", "order_item_id")),
       Check("fct_order_items", "relationships", ("product_id",), parent="dim_products",
             parent_field="product_id"),
       Check("fct_order_items", "relationships", ("seller_id",), parent="dim_sellers",
             parent_field="seller_id")]
)


def violations(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """The rows a check returns."""
    df = models[check.model]
    if check.kind == "not_null":
        return check_not_null(df, check.columns[0])
    if check.kind == "unique":
        return check_unique(df, check.columns[0])
    if check.kind == "unique_combination":
        return check_unique_combination(df, check.columns)
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.columns[0], check.values)
    if check.kind == "relationships":
        return check_relationship(df, check.columns[0], models[check.parent], check.parent_field)
    raise ValueError(f"unknown check kind {check.kind}")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _check_sql(check: Check, view: dict[str, str]) -> str:
    """One SELECT giving the check's failure count, as the matching ``check_*`` defines it."""
    head = (f"SELECT {_literal(check.model)} AS `model`, {_literal(check.kind)} AS `check`, "
            f"{_literal(check.label)} AS `columns`, {_literal(check.severity)} AS `severity`, "
            f"CAST(COUNT(*) AS BIGINT) AS `failures` FROM ")
    t = view[check.model]
    cols = [_quote(c) for c in check.columns]
    if check.kind == "unique":
        return head + f"(SELECT {cols[0]} FROM {t} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING COUNT(*) > 1)"
    if check.kind == "unique_combination":
        keys = ", ".join(cols)
        return head + f"(SELECT {keys} FROM {t} GROUP BY {keys} HAVING COUNT(*) > 1)"
    if check.kind == "accepted_values":
        allowed = ", ".join(_literal(v) for v in check.values)
        return head + (f"(SELECT {cols[0]} FROM {t} WHERE {cols[0]} IS NOT NULL "
                       f"AND {cols[0]} NOT IN ({allowed}) GROUP BY {cols[0]})")
    if check.kind == "relationships":
        parent, field = view[check.parent], _quote(check.parent_field)
        return head + (f"{t} AS child LEFT ANTI JOIN (SELECT {field} AS k FROM {parent} "
                       f"WHERE {field} IS NOT NULL) AS parent ON child.{cols[0]} = parent.k "
                       f"WHERE child.{cols[0]} IS NOT NULL")
    raise ValueError(f"unknown check kind {check.kind}")


def _not_null_sql(model: str, checks: list[Check], view: dict[str, str]) -> str:
    """All not-null rules of one model counted in one pass, one output row per rule."""
    counts = ", ".join(f"CAST(COUNT_IF({_quote(c.columns[0])} IS NULL) AS BIGINT) AS f{i}"
                       for i, c in enumerate(checks))
    rows = ", ".join(f"{_literal(c.model)}, {_literal(c.kind)}, {_literal(c.label)}, "
                     f"{_literal(c.severity)}, f{i}" for i, c in enumerate(checks))
    return (f"SELECT stack({len(checks)}, {rows}) AS (`model`, `check`, `columns`, `severity`, "
            f"`failures`) FROM (SELECT {counts} FROM {view[model]})")


def quality_report(models: Mapping[str, DataFrame],
                   checks: Sequence[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per check: ``model, check, columns, severity, failures, status``.

    ``status`` is ``pass`` with no failure, else the check's severity. The
    suite becomes one statement: the not-null rules of a model are counted in a
    single pass over it, every other check is one aggregate, and all are
    unioned, so Spark analyses and runs the whole suite as one query. The
    models are exposed to it under temporary view names that are dropped once
    the statement is planned.
    """
    spark = next(iter(models.values())).sparkSession
    tag = uuid.uuid4().hex[:12]
    used = {c.model for c in checks} | {c.parent for c in checks if c.parent}
    view = {name: f"quality_{tag}_{name}" for name in used}
    for name in used:
        models[name].createOrReplaceTempView(view[name])
    try:
        by_model: dict[str, list[Check]] = {}
        for c in checks:
            if c.kind == "not_null":
                by_model.setdefault(c.model, []).append(c)
        parts = [_not_null_sql(m, nn, view) for m, nn in by_model.items()]
        parts += [_check_sql(c, view) for c in checks if c.kind != "not_null"]
        report = spark.sql("\nUNION ALL\n".join(parts))
        status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
        return report.withColumn("status", status)
    finally:
        for name in used:
            spark.catalog.dropTempView(view[name])


def has_errors(report: DataFrame) -> bool:
    """Whether any error-severity check failed (one small action on the report)."""
    return bool(report.where(F.col("status") == F.lit("error")).limit(1).count())


# ---------------------------------------------------------------- business rules


def business_rule_checks(raw_orders: DataFrame, raw_items: DataFrame,
                         raw_payments: DataFrame) -> DataFrame:
    """Two business rules: delivery never precedes purchase; amounts are never negative.

    One row per rule with its failure count and ``pass``/``error``. NULLs never
    fail; a zero payment is allowed. Each table is scanned once.
    """
    deliver = raw_orders.agg(count_where(
        F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")).alias("failures")
    ).select(F.lit("delivery_after_purchase").alias("rule"),
             F.lit("shop_orders").alias("table_name"), "failures")
    amounts = raw_items.agg(count_where(
        (F.col("price") < 0) | (F.col("freight_value") < 0)).alias("failures")
    ).select(F.lit("non_negative_item_amounts").alias("rule"),
             F.lit("order_lines").alias("table_name"), "failures")
    payments = raw_payments.agg(count_where(F.col("payment_value") < 0).alias("failures")).select(
        F.lit("non_negative_payments").alias("rule"), F.lit("order_payments").alias("table_name"),
        "failures")
    out = deliver.unionByName(amounts).unionByName(payments)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                          .otherwise(F.lit("error")))
