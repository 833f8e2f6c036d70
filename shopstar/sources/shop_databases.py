"""Order and line extracts from the tables of the shops' own databases.

A source is one physical set of tables, named by database and table prefix.
Its records keep their attributes as rows of key and value; each extract turns
the attributes it needs into columns with one aggregation per table.

The tables come as DataFrames, whatever they are read from.  Work is split by
source and range of order id, so that a large shop is read by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.operators.dimensions import conform_store_feed

SOURCE = ["src_db", "table_prefix"]
GUEST = "0"


@dataclass(frozen=True)
class ShopTables:
    """The tables of all sources, told apart by ``SOURCE`` columns."""

    posts: DataFrame
    postmeta: DataFrame
    order_items: DataFrame
    order_itemmeta: DataFrame


def shop_sources(store_feed: DataFrame) -> DataFrame:
    """The shop code of each source, as the newest accepted shop batch that
    names a source for the shop has it."""
    accepted = conform_store_feed(store_feed)[0].filter("src_db IS NOT NULL")
    newest = accepted.groupBy("store_code").agg(F.max(F.struct("batch_at", *SOURCE)).alias("s"))
    return newest.select("store_code", *[F.col(f"s.{c}").alias(c) for c in SOURCE])


def whole_number(text: Column) -> Column:
    """Digits up to 2^63-1 as a number, else NULL."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def amount(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal rounded half away from zero to ``scale`` places, else NULL."""
    exact = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]*)?$"), text.try_cast("decimal(38,12)"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def attributes(meta: DataFrame, record: str, names: Mapping[str, str]) -> DataFrame:
    """One row per source and record with the attributes ``names`` (attribute
    to column).  Of repeated attributes the one written first counts.

    Only these attributes are read; others, such as addresses, stay behind.
    """
    wanted = meta.filter(F.col("meta_key").isin(list(names)))
    first = {
        column: F.min_by("meta_value", F.when(F.col("meta_key") == key, F.col("meta_id"))) for key, column in names.items()
    }
    return wanted.groupBy(*SOURCE, record).agg(*[value.alias(column) for column, value in first.items()])


def _orders(tables: ShopTables, sources: DataFrame) -> DataFrame:
    orders = tables.posts.filter("post_type = 'shop_order'").withColumnRenamed("post_id", "order_id")
    return orders.join(F.broadcast(sources), SOURCE)


def extract_orders(tables: ShopTables, store_feed: DataFrame) -> DataFrame:
    """One row per order of a shop's source, as order staging takes it.

    The order time is the stored UTC time, or the shop's wall clock read in
    the time zone of the shop where that is missing.  Guests have no customer.
    """
    zones = conform_store_feed(store_feed)[0].groupBy("store_code").agg(F.max_by("timezone_iana", "batch_at").alias("zone"))
    meta = attributes(tables.postmeta, "post_id", {"_order_total": "total", "_customer_user": "customer"})
    orders = _orders(tables, shop_sources(store_feed)).join(F.broadcast(zones), "store_code")
    local = F.convert_timezone(F.coalesce("zone", F.lit("UTC")), F.lit("UTC"), F.col("post_date"))
    return orders.join(meta.withColumnRenamed("post_id", "order_id"), [*SOURCE, "order_id"], "left").select(
        "store_code",
        "src_db",
        "order_id",
        F.coalesce("post_date_gmt", local).alias("order_created_utc"),
        F.col("post_date_gmt").alias("order_created_gmt"),
        F.col("post_status").alias("status_raw"),
        amount(F.col("total"), 12, 2).alias("net_revenue"),
        F.when(F.col("customer") != GUEST, F.col("customer")).alias("customer_key"),
    )


def extract_items(tables: ShopTables, store_feed: DataFrame) -> DataFrame:
    """One row per order line of a shop's source, as line staging takes it.

    Shipping rows and lines of refunds are left out.  The stock code is that of
    the variation, or of the product where the variation has none.
    """
    orders = _orders(tables, shop_sources(store_feed)).select(*SOURCE, "order_id", "store_code")
    lines = tables.order_items.filter("order_item_type = 'line_item'").select(*SOURCE, "order_id", "order_item_id")
    names = {"_product_id": "product", "_variation_id": "variation", "_qty": "qty", "_line_total": "total"}
    meta = attributes(tables.order_itemmeta, "order_item_id", names)
    rows = (
        lines.join(orders, [*SOURCE, "order_id"])
        .join(meta, [*SOURCE, "order_item_id"], "left")
        .withColumns({"product_id": whole_number(F.col("product")), "variation_id": whole_number(F.col("variation"))})
    )
    skus = attributes(tables.postmeta, "post_id", {"_sku": "sku"}).filter("sku != ''")

    def sku_of(record: str, name: str) -> DataFrame:
        return skus.select(*SOURCE, F.col("post_id").alias(record), F.col("sku").alias(name))

    found = rows.join(sku_of("variation_id", "own_sku"), [*SOURCE, "variation_id"], "left").join(
        sku_of("product_id", "product_sku"), [*SOURCE, "product_id"], "left"
    )
    return found.select(
        "store_code",
        "src_db",
        "order_item_id",
        "order_id",
        "product_id",
        "variation_id",
        F.coalesce("own_sku", "product_sku").alias("sku"),
        amount(F.col("qty"), 12, 3).alias("quantity"),
        amount(F.col("total"), 12, 2).alias("line_total"),
    )

