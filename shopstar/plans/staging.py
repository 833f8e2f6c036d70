"""Staging, dimension and fact jobs over one folder of extracts.

Each job writes its table, and the rows it refuses with their reasons, below
``root`` (see ``sinks.write_beside``) and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import customers, staging
from shopstar.plans.warehouse import Warehouse
from shopstar.schemas import ITEM_KEY, ORDER_KEY
from shopstar.sources.sinks import write_beside


def _written(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose staging tables are written once, for jobs that read them repeatedly."""
    return Warehouse.from_folder(spark, folder, materialize_shared=True)


def _refused_orders(w: Warehouse) -> DataFrame:
    return staging.quarantine_rows(w.extracts.order_extract, w.staged_orders.rejected, ORDER_KEY)


def _refused_items(w: Warehouse) -> DataFrame:
    return staging.quarantine_rows(w.extracts.item_extract, w.staged_items.rejected, ITEM_KEY)


def stage_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order staging: normalized shop codes, latest version per key,
    validated, personal data left out."""
    w = _written(spark, folder)
    return write_beside(spark, {"stg_orders": w.stg_orders, "quarantine_orders": _refused_orders(w)}, root)["stg_orders"]


def stage_order_items(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Line staging: latest version per line, tied to a staged order."""
    w = _written(spark, folder)
    tables = {"stg_order_items": w.stg_order_items, "quarantine_items": _refused_items(w)}
    return write_beside(spark, tables, root)["stg_order_items"]


def staging_rejects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine counts per source table, shop and reason, beside the refused
    rows themselves."""
    w = _written(spark, folder)
    refused = write_beside(spark, {"quarantine_orders": _refused_orders(w), "quarantine_items": _refused_items(w)}, root)
    return staging.reject_summary(refused["quarantine_orders"], "order_extract", ORDER_KEY).unionByName(
        staging.reject_summary(refused["quarantine_items"], "item_extract", ITEM_KEY)
    )


def upsert_dim_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Shop dimension from the shop master batches."""
    store = Warehouse.from_folder(spark, folder).store_dimension
    return write_beside(spark, {"dim_store": store.dim_store, "quarantine_stores": store.rejected}, root)["dim_store"]


def build_dim_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Calendar from the first to the last staged order date."""
    return write_beside(spark, {"dim_date": Warehouse.from_folder(spark, folder).dim_date}, root)["dim_date"]


def build_fact_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order fact: shop and date keys and canonical status, no customer data."""
    return write_beside(spark, {"fact_orders": _written(spark, folder).fact_orders}, root)["fact_orders"]


def build_dim_product(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Product dimension: the variants on staged lines, with surrogate keys."""
    return write_beside(spark, {"dim_product": _written(spark, folder).dim_product}, root)["dim_product"]


def build_fact_order_items(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Line fact: staged lines with their order's time and all keys."""
    lines = _written(spark, folder).fact_order_items
    return write_beside(spark, {"fact_order_items": lines}, root)["fact_order_items"]


def hashed_customer_keys(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Staged orders with a hash in place of the customer's token."""
    hashed = customers.hashed_customer_keys(Warehouse.from_folder(spark, folder).stg_orders)
    return write_beside(spark, {"customer_keys": hashed}, root)["customer_keys"]


def sample_orders_for_audit(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return customers.sample_orders_for_audit(Warehouse.from_folder(spark, folder).stg_orders, fraction, seed)
