"""The warehouse's thirteen models, built lazily from one set of raw tables.

``Models`` wires staging and marts together; each model is defined once per
instance and stays a lazy plan, so a report built on several models is one
Catalyst plan from the Parquet scans up and unused columns and joins are pruned.
``Models.from_tables`` wraps already published tables instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import marts, staging
from marketlens.sources.raw import RawTables

STAGING_MODELS = ("stg_orders", "stg_customers", "stg_order_items", "stg_payments",
                  "stg_reviews", "stg_products", "stg_sellers", "stg_geolocation")
MART_MODELS = ("dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items")
ALL_MODELS = STAGING_MODELS + MART_MODELS


class Models:
    """Lazily built staging models and marts over ``RawTables``."""

    def __init__(self, raw: RawTables | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._given = dict(tables or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> Models:
        return cls(RawTables(spark, base_dir))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Models:
        """Wrap models that were already built and stored (for example by ``build_warehouse``)."""
        return cls(None, tables)

    def _pick(self, name: str, build):
        if name in self._given:
            return self._given[name]
        if self.raw is None and name in STAGING_MODELS:
            raise KeyError(f"staging model {name} is not given and there are no raw tables")
        return build()

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._pick("stg_orders", lambda: staging.stg_orders(self.raw.shop_orders))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._pick("stg_customers", lambda: staging.stg_customers(self.raw.shop_customers))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._pick("stg_order_items", lambda: staging.stg_order_items(self.raw.order_lines))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._pick("stg_payments", lambda: staging.stg_payments(self.raw.order_payments))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return self._pick("stg_reviews", lambda: staging.stg_reviews(self.raw.order_reviews))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._pick("stg_products", lambda: staging.stg_products(
            self.raw.catalog_products, self.raw.category_translation))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return self._pick("stg_sellers", lambda: staging.stg_sellers(self.raw.shop_sellers))

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return self._pick("stg_geolocation", lambda: staging.stg_geolocation(self.raw.geo_points))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._pick("dim_customers", lambda: marts.dim_customers(
            self.stg_customers, self.stg_orders))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._pick("dim_products", lambda: marts.dim_products(
            self.stg_products, self.stg_order_items))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._pick("dim_sellers", lambda: marts.dim_sellers(
            self.stg_sellers, self.stg_order_items))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._pick("fct_orders", lambda: marts.fct_orders(
            self.stg_orders, self.stg_order_items, self.stg_payments, self.stg_reviews))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._pick("fct_order_items", lambda: marts.fct_order_items(
            self.stg_order_items, self.stg_orders))

    def get(self, name: str) -> DataFrame:
        if name not in ALL_MODELS:
            raise KeyError(name)
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in ALL_MODELS}
