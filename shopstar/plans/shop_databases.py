"""Extracts of orders and lines from the shops' own databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.sources import shop_databases
from shopstar.sources.extracts import read_table


def shop_tables(spark: SparkSession, folder: str) -> shop_databases.ShopTables:
    names = ("shop_posts", "shop_postmeta", "shop_order_items", "shop_order_itemmeta")
    return shop_databases.ShopTables(*[read_table(spark, folder, name) for name in names])


def extract_store_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order in the shops' databases."""
    return shop_databases.extract_orders(shop_tables(spark, folder), read_table(spark, folder, "store_feed"))


def extract_store_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line in the shops' databases."""
    return shop_databases.extract_items(shop_tables(spark, folder), read_table(spark, folder, "store_feed"))
