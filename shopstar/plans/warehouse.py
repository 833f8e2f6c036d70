"""The warehouse built from one folder of extract tables.

````Warehouse`` builds each table on first use.  Tables read by several later
steps (the shop dimension and both staging tables) are written once to the
shared checkpoint folder with ``materialize_shared``; the product dimension is also materialized,
because its surrogate keys need one fixed computation of the sorted
variants.  Everything else stays a lazy DataFrame plan.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import dimensions, facts, staging
from shopstar.session import materialize
from shopstar.sources import sinks
from shopstar.sources.extracts import Extracts


class Warehouse:
    """Staging, dimensions and facts of one refresh."""

    def __init__(self, extracts: Extracts, as_of: _dt.datetime | None = None, materialize_shared: bool = False):
        self.extracts = extracts
        self.as_of = as_of
        self.materialize_shared = materialize_shared

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Tables read by several later steps are written once to the shared
        checkpoint folder instead of being recomputed by each reader."""
        return materialize(df, name) if self.materialize_shared else df

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: _dt.datetime | None = None, materialize_shared: bool = False
    ) -> "Warehouse":
        return cls(Extracts(spark, folder), as_of, materialize_shared)

    @property
    def spark(self) -> SparkSession:
        return self.extracts.spark

    @cached_property
    def store_dimension(self) -> dimensions.StoreDimension:
        return dimensions.upsert_dim_store(self.extracts.store_feed)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._shared(self.store_dimension.dim_store, "dim_store")

    @cached_property
    def staged_orders(self) -> staging.Staged:
        keep = materialize if self.materialize_shared else None
        return staging.stage_orders(self.extracts.order_extract, self.dim_store.select("store_code"), keep)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self.staged_orders.accepted

    @cached_property
    def staged_items(self) -> staging.Staged:
        keep = materialize if self.materialize_shared else None
        return staging.stage_order_items(self.extracts.item_extract, self.stg_orders, keep)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self.staged_items.accepted

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.stg_orders, self.as_of)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.build_fact_orders(self.stg_orders, self.dim_store)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.build_dim_product(self.stg_order_items, self.dim_store, self.as_of)

    @cached_property
    def order_lines(self) -> DataFrame:
        """The line fact without product keys, which needs no product dimension."""
        return facts.build_order_lines(self.stg_order_items, self.fact_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.build_fact_order_items(self.stg_order_items, self.fact_orders, self.dim_product)


class PublishedWarehouse(Warehouse):
    """The star of the newest published refresh under ``root``.

    Reports built on it read the written tables -- facts partitioned by shop
    and sorted by date key, so shop and date filters prune files and row
    groups -- instead of staging the extracts again.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(Extracts(spark, root))
        self.root = root

    def _table(self, name: str) -> DataFrame:
        return sinks.read_published(self.spark, self.root, name)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._table("dim_store")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._table("stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._table("stg_order_items")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._table("fact_orders")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table("dim_product")

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._table("fact_order_items")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.fact_order_items
