"""A small extract set whose warehouse results are worked out by hand.

Shops AA..EE.  Order ids repeat across shops, AA has a multi-line order and
an order on each side of the UTC new year, 2020-12-31..2021-01-03 is ISO
week 53 of 2020, BB's revenue shares are rounding ties, BB's stock codes
'Y' and 'y' are one variant, CC has no lines, DD no orders and EE only a
zero-value order with a zero-unit line.  All values are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

STORE_FEED_SCHEMA = (
    "batch_at timestamp, store_code string, store_name string, currency_code string, timezone_iana string, "
    "src_db string, table_prefix string, notes string"
)
ORDER_SCHEMA = (
    "store_code string, src_db string, loaded_at timestamp, order_id bigint, order_created_utc timestamp_ntz, "
    "order_created_gmt timestamp_ntz, status_raw string, net_revenue decimal(12,2), customer_key string, "
    "billing_email string, billing_phone string, customer_ip string"
)
ITEM_SCHEMA = (
    "store_code string, src_db string, loaded_at timestamp, order_item_id bigint, order_id bigint, product_id bigint, "
    "variation_id bigint, sku string, item_name string, quantity decimal(12,3), line_total decimal(12,2)"
)
CATALOG_SCHEMA = (
    "store_code string, product_id bigint, variation_id bigint, sku string, product_name string, category string, "
    "regular_price decimal(12,2), updated_at timestamp"
)
CSV_SCHEMA = "file_name string, line_no bigint, line string"

BATCH = dt.datetime(2021, 1, 1, 2, 0, 0)
LOADED = dt.datetime(2021, 2, 1, 3, 0, 0)


def stores() -> list[tuple]:
    return [
        (BATCH, code, f"Shop {code}", None, None, f"db_{code.lower()}", "wp_", None)
        for code in ("AA", "BB", "CC", "DD", "EE")
    ]


def orders() -> list[tuple]:
    rows = [
        ("AA", 1, dt.datetime(2020, 12, 31, 23, 59, 59), "wc-completed", D("100.00")),
        ("AA", 2, dt.datetime(2021, 1, 1, 0, 0, 0), "wc-cancelled", D("0.01")),
        ("BB", 1, dt.datetime(2021, 1, 3, 12, 0, 0), "wc-refunded", D("40.00")),
        ("BB", 2, dt.datetime(2021, 1, 4, 8, 0, 0), "wc-on-hold", D("20.00")),
        ("CC", 1, dt.datetime(2021, 1, 4, 9, 0, 0), None, D("15.00")),
        ("EE", 1, dt.datetime(2021, 1, 1, 10, 0, 0), "wc-custom", D("0.00")),
    ]
    return [
        (code, f"db_{code.lower()}", LOADED, oid, created, created, status, rev, f"cus_{code}{oid}", "x@example.invalid", None, None)
        for code, oid, created, status, rev in rows
    ]


def items() -> list[tuple]:
    rows = [
        ("AA", 1, 1, 10, None, None, D("2.000"), D("60.00")),
        ("AA", 2, 1, 10, 0, "", D("1.000"), D("30.00")),
        ("AA", 3, 2, 11, 5, "X-5", D("0.500"), D("0.01")),
        ("BB", 1, 1, 10, None, None, D("1.000"), D("1.00")),
        ("BB", 2, 2, 10, 0, "Y", D("2.000"), D("21.00")),
        ("BB", 3, 2, 10, 0, "y", D("1.000"), D("10.00")),
        ("EE", 1, 1, 12, None, "FREE", D("0.000"), D("0.00")),
    ]
    return [
        (code, f"db_{code.lower()}", LOADED, iid, oid, pid, var, sku, "item", qty, total)
        for code, iid, oid, pid, var, sku, qty, total in rows
    ]


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_extracts(
    spark: SparkSession,
    folder: str,
    store_rows: list[tuple],
    order_rows: list[tuple],
    item_rows: list[tuple],
    catalog_rows: list[tuple] | None = None,
    csv_rows: list[tuple] | None = None,
) -> None:
    frame(spark, store_rows, STORE_FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/store_feed.parquet")
    frame(spark, order_rows, ORDER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/order_extract.parquet")
    frame(spark, item_rows, ITEM_SCHEMA).write.mode("overwrite").parquet(f"{folder}/item_extract.parquet")
    frame(spark, catalog_rows or [], CATALOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/product_catalog.parquet")
    frame(spark, csv_rows or [], CSV_SCHEMA).write.mode("overwrite").parquet(f"{folder}/extract_csv_lines.parquet")


def write_golden_extracts(spark: SparkSession, folder: str) -> None:
    catalog = [
        ("AA", 10, 0, "", "Mug", " Kitchen  Ware ", D("9.99"), dt.datetime(2020, 1, 1)),
        ("AA", 10, 0, "", "Mug v2", "kitchen ware", D("10.99"), dt.datetime(2020, 6, 1)),
        ("BB", 10, 0, "Y", "Pen", None, None, dt.datetime(2020, 1, 1)),
    ]
    write_extracts(spark, folder, stores(), orders(), items(), catalog)
