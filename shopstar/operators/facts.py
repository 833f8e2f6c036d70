"""Order and line facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import date_key
from shopstar.functions.codes import canonical_status
from shopstar.functions.text import sku_match_key
from shopstar.operators.dimensions import product_variants, spelled_variants
from shopstar.operators.staging import by_id_first
from shopstar.schemas import FACT_ITEM_COLUMNS, FACT_ORDER_COLUMNS, ORDER_KEY


def with_order_keys(orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders of known shops with shop key, date key and canonical status."""
    return (
        orders.join(F.broadcast(dim_store.select("store_code", "store_key")), "store_code")
        .withColumn("date_key", date_key("order_created_utc"))
        .withColumn("status_canonical", canonical_status("status_raw"))
    )


def build_fact_orders(stg_orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Staged orders with shop key, date key and canonical status; the
    customer token and the legacy GMT time are left out."""
    return with_order_keys(stg_orders, dim_store).select(*FACT_ORDER_COLUMNS)


def build_order_lines(stg_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Staged lines with their order's shop key, time and date key: all that
    reports need which do not look at product keys."""
    orders = fact_orders.select("store_code", "order_id", "store_key", "order_created_utc", "date_key")
    return product_variants(stg_items).join(orders, by_id_first(ORDER_KEY))


def build_fact_order_items(stg_items: DataFrame, fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Staged lines with their order's shop key, time and date key, and the
    key and spelling of their product variant.

    Two shuffle joins: on (shop, order) and on the variant as the line spells
    it; each spelling is matched to its variant once, before that.  A hot variant
    (say gift wrap on a tenth of all lines) is split by AQE's skew-join handling
    rather than sent to one task.
    """
    lines = build_order_lines(stg_items, fact_orders)
    products = dim_product.select(
        "store_key",
        "store_code",
        "product_id",
        "variation_id",
        sku_match_key("sku").alias("_sku_key"),
        F.col("sku").alias("_dim_sku"),
        "product_key",
    )
    spelled = spelled_variants(stg_items).withColumn("_sku_key", sku_match_key("sku"))
    matched = spelled.join(products, ["store_code", "product_id", "variation_id", "_sku_key"]).drop("store_code", "_sku_key")
    joined = lines.join(matched, ["product_id", "variation_id", "store_key", "sku"])
    return joined.withColumn("sku", F.col("_dim_sku")).select(*FACT_ITEM_COLUMNS)
