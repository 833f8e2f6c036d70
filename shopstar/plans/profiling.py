"""Profiles of the raw extract logs of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import profiling, products
from shopstar.plans.warehouse import Warehouse
from shopstar.schemas import ITEM_KEY, ORDER_KEY
from shopstar.sources.extracts import Extracts

PROFILED_TABLES = ("order_extract", "item_extract", "product_catalog", "store_feed")


def extract_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    e = Extracts(spark, folder)
    return profiling.extract_duplicate_keys(e.order_extract, list(ORDER_KEY), "order_extract").unionByName(
        profiling.extract_duplicate_keys(e.item_extract, list(ITEM_KEY), "item_extract")
    )


def extract_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    e = Extracts(spark, folder)
    return profiling.extract_orphan_items(e.order_extract, e.item_extract)


def extract_measure_sanity(spark: SparkSession, folder: str) -> DataFrame:
    e = Extracts(spark, folder)
    return profiling.extract_measure_sanity(e.order_extract, e.item_extract)


def extract_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    e = Extracts(spark, folder)
    frames = [profiling.extract_null_profile(e.table(t), t) for t in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return profiling.store_code_variants(w.extracts.order_extract, w.extracts.item_extract, w.dim_store)


def unmapped_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unmapped_status_values(Warehouse.from_folder(spark, folder).stg_orders)


def load_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.load_batch_summary(Extracts(spark, folder).order_extract)


def order_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.order_load_lag(Extracts(spark, folder).order_extract)


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    e = Extracts(spark, folder)
    frames = [profiling.personal_data_scan(e.table(t), t) for t in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sku_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return products.sku_spelling_variants(Warehouse.from_folder(spark, folder).stg_order_items)
