"""Product analytics of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import metrics, products
from shopstar.plans.warehouse import Warehouse
from shopstar.sources import sinks
from shopstar.sources.extracts import Extracts


def _staged_once(spark: SparkSession, folder: str) -> Warehouse:
    """For jobs on the line fact, which reads staging for lines, orders and products."""
    return Warehouse.from_folder(spark, folder, materialize_shared=True)


def _mix(w: Warehouse) -> DataFrame:
    return metrics.revenue_mix_store(w.dim_store, w.dim_product, w.fact_order_items)


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_store(_mix(_staged_once(spark, folder)))


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    return products.abc_product_classes(_mix(_staged_once(spark, folder)))


def co_purchased_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.co_purchased_pairs(_staged_once(spark, folder).fact_order_items)


def product_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    w = _staged_once(spark, folder)
    return products.product_first_last_sale(w.fact_order_items, w.dim_product)


def new_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return products.new_products_per_month(_staged_once(spark, folder).fact_order_items)


def product_catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_catalog_latest(Warehouse.from_folder(spark, folder).extracts.product_catalog)


def build_product_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each catalog variant's earlier attributes with their periods."""
    history = products.build_product_history(Extracts(spark, folder).product_catalog)
    return sinks.write_beside(spark, {"product_history": history}, root)["product_history"]


def category_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    w = _staged_once(spark, folder)
    return products.category_revenue_mix(w.fact_order_items, products.product_catalog_latest(w.extracts.product_catalog))


def cross_store_sku_groups(spark: SparkSession, folder: str) -> DataFrame:
    return products.cross_store_sku_groups(Warehouse.from_folder(spark, folder).dim_product)


def approx_line_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return products.approx_line_total_quantiles(Warehouse.from_folder(spark, folder).order_lines)


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.approx_heavy_products(_staged_once(spark, folder).fact_order_items)


def realized_discount_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How far below list price each shop sells, per month."""
    w = Warehouse.from_folder(spark, folder)
    return products.realized_discount_monthly(w.order_lines, w.extracts.product_catalog)
