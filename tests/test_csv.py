"""Raw CSV export lines: dialect, header names, rejects, and the export
round trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstar.plans import refresh, staging
from shopstar.sources import csv_lines, sinks

BOM = "﻿"

# Made-up export files for the test: one shop writes CRLF lines with a
# byte-order mark; another reorders columns and omits store_code.
ORDER_LINES = [
    ("orders_AA_r1.csv", 1, BOM + "store_code,src_db,order_id,order_created_utc,order_created_gmt,status_raw,net_revenue,customer_key\r"),
    ("orders_AA_r1.csv", 2, 'AA,db_aa,1,2025-01-02 10:00:00,,"wc-custom, ""gift""",12.50,c1\r'),
    ("orders_AA_r1.csv", 3, 'AA,db_aa,1,2025-01-02 10:00:00,,"wc-custom, ""gift""",12.50,c1\r'),
    ("orders_AA_r1.csv", 4, "AA,db_aa,x,2025-01-02 10:00:00,,wc-completed,1.00,c2\r"),
    ("orders_AA_r1.csv", 5, 'AA,db_aa,2,2025-01-02 10:00:00,,wc-completed,"1,50",c2\r'),
    ("orders_AA_r1.csv", 6, "AA,db_aa,3,0000-00-00 00:00:00,,wc-completed,,c3\r"),
    ("orders_AA_r1.csv", 7, "AA,db_aa,4,2025,,wc-completed,10000000000.00,c4\r"),
    ("orders_AA_r1.csv", 8, "AA,db_aa,18446744073709551615,2025-01-02 10:00:00,,wc-completed,1.00,c5\r"),
    ("orders_AA_r1.csv", 9, "AAAAAAAAAAA,db_aa,5,2025-01-02 10:00:00,,wc-completed,1.00,c5\r"),
    ("orders_AA_r1.csv", 10, "AA,db_aa,6,2025-01-02 10:00:00,,wc-completed,1.00,c5\r"),
    ("orders_AA_r1.csv", 11, "AA,db_aa,6,2025-01-02 10:00:00,,wc-completed,1.00,c5\r"),
    ("orders_AA_r1.csv", 12, ""),
    ("orders_BB_r1.csv", 1, "customer_key,net_revenue,status_raw,order_created_utc,order_id,src_db,billing_email"),
    ("orders_BB_r1.csv", 2, "c9,5.00,wc-pending,2025-01-03 23:59:59,7,db_bb,someone@mail.example"),
]
ITEM_LINES = [
    ("order_items_AA_r1.csv", 1, "order_item_id,order_id,product_id,variation_id,sku,quantity,line_total,store_code"),
    ("order_items_AA_r1.csv", 2, '10,1,100,,"SKU, ""boxed""",1.000,12.50,AA'),
    ("order_items_AA_r1.csv", 3, '11,1,100,0,"",1.000,0.00,AA'),
    ("order_items_AA_r1.csv", 4, '12,1,100,,S,"1,5",1.00,AA'),
    ("order_items_AA_r1.csv", 5, "13,99,100,,S,1,1.00,AA"),
    ("order_items_AA_r1.csv", 6, "14,1,100,v,S,1,1.00,AA"),
]


def _lines(spark):
    return spark.createDataFrame(ORDER_LINES + ITEM_LINES, "file_name string, line_no bigint, line string")


def test_orders_by_header_name(spark):
    read = csv_lines.read_order_csv(_lines(spark))
    got = sorted((r["file_name"], r["store_code"], r["order_id"], r["status_raw"], r["net_revenue"], r["customer_key"]) for r in read.accepted.collect())
    assert got == [
        ("orders_AA_r1.csv", "AA", 1, 'wc-custom, "gift"', D("12.50"), "c1"),
        ("orders_AA_r1.csv", "AA", 6, "wc-completed", D("1.00"), "c5"),
        ("orders_BB_r1.csv", "BB", 7, "wc-pending", D("5.00"), "c9"),
    ]
    assert "billing_email" not in read.accepted.columns
    bb = read.accepted.filter("store_code = 'BB'").first()
    assert bb["order_created_utc"] == dt.datetime(2025, 1, 3, 23, 59, 59) and bb["order_created_gmt"] is None


def test_reject_reasons(spark):
    report = csv_lines.csv_reject_report(_lines(spark))
    got = sorted((r["file_name"], r["line_no"], tuple(r["reasons"])) for r in report.collect())
    assert got == [
        ("order_items_AA_r1.csv", 4, ("bad_quantity",)),
        ("order_items_AA_r1.csv", 5, ("orphan_order",)),
        ("order_items_AA_r1.csv", 6, ("bad_variation_id",)),
        ("orders_AA_r1.csv", 4, ("bad_order_id",)),
        ("orders_AA_r1.csv", 5, ("bad_revenue",)),
        ("orders_AA_r1.csv", 6, ("bad_time", "null_revenue")),
        ("orders_AA_r1.csv", 7, ("bad_revenue", "bad_time")),
        ("orders_AA_r1.csv", 8, ("bad_order_id",)),
        ("orders_AA_r1.csv", 9, ("long_store_code",)),
    ]
    assert all(not r["line"].endswith("\r") for r in report.collect())


def test_items_keep_quoted_commas_and_empty_codes(spark):
    lines = _lines(spark)
    items = csv_lines.read_item_csv(lines, csv_lines.read_order_csv(lines).accepted).accepted
    got = sorted((r["order_item_id"], r["variation_id"], r["sku"]) for r in items.collect())
    assert got == [(10, None, 'SKU, "boxed"'), (11, 0, "")]


def test_header_drift(spark):
    drift = {r["file_name"]: r for r in csv_lines.csv_header_drift(_lines(spark)).collect()}
    aa, bb, items = drift["orders_AA_r1.csv"], drift["orders_BB_r1.csv"], drift["order_items_AA_r1.csv"]
    assert (aa["missing"], aa["extra"], aa["reordered"], aa["data_lines"]) == ([], [], False, 10)
    assert (bb["missing"], bb["extra"], bb["reordered"]) == (["order_created_gmt", "store_code"], ["billing_email"], True)
    assert (items["kind"], items["missing"], items["reordered"]) == ("order_items", ["src_db"], True)


def test_export_round_trip(spark, golden, tmp_dir):
    written = refresh.export_store_csv(spark, golden, tmp_dir)
    assert sorted((r["kind"], r["store_code"], r["rows_written"]) for r in written.collect()) == [
        ("order_items", "AA", 3), ("order_items", "BB", 3), ("order_items", "EE", 1),
        ("orders", "AA", 2), ("orders", "BB", 2), ("orders", "CC", 1), ("orders", "EE", 1),
    ]
    text = spark.read.text(f"{tmp_dir}/*/shop=*/*.csv").withColumn("path", F.input_file_name())
    lines = text.select(
        F.regexp_extract("path", r"/(orders|order_items)/shop=([^/]+)/", 1).alias("kind"),
        F.regexp_extract("path", r"/shop=([^/]+)/", 1).alias("code"),
        "path",
        "value",
    ).select(
        F.concat(F.col("kind"), F.lit("_"), F.col("code"), F.lit("_"), F.sha2("path", 256).substr(1, 8), F.lit(".csv")).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    firsts = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    numbered = lines.join(firsts, "file_name").select("file_name", (F.col("line_no") - F.col("_first") + 1).alias("line_no"), "line")
    orders = csv_lines.read_order_csv(numbered).accepted.drop("file_name")
    staged = staging.stage_orders(spark, golden).select(*orders.columns)
    assert sorted(map(tuple, orders.collect())) == sorted(map(tuple, staged.collect()))
    items = csv_lines.read_item_csv(numbered, orders).accepted.drop("file_name")
    staged_items = staging.stage_order_items(spark, golden).select(*items.columns)
    key = lambda t: tuple((v is not None, v) for v in t)
    assert sorted(map(tuple, items.collect()), key=key) == sorted(map(tuple, staged_items.collect()), key=key)


def test_long_line_of_doubled_quotes(spark):
    quotes = '""' * 20_000
    line = f'1,2025-01-02 00:00:00,1.00,"{quotes}"'
    rows = [("orders_AA_1.csv", 1, "order_id,order_created_utc,net_revenue,customer_key"), ("orders_AA_1.csv", 2, line)]
    read = csv_lines.read_order_csv(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert [r["customer_key"] for r in read.accepted.collect()] == ['"' * 20_000]


def test_quoted_header_names(spark):
    def quoted(lines):
        return [(f, n, ",".join(f'"{name}"' for name in line.split(",")) if n == 1 and BOM not in line else line) for f, n, line in lines]

    schema = "file_name string, line_no bigint, line string"
    plain, named = (spark.createDataFrame(rows, schema) for rows in (ORDER_LINES, quoted(ORDER_LINES)))
    assert sorted(csv_lines.read_order_csv(named).accepted.collect()) == sorted(csv_lines.read_order_csv(plain).accepted.collect())
    assert csv_lines.csv_header_drift(named).filter("size(missing) > 2").count() == 0


def test_export_leaves_rows_where_they_are(spark, tmp_dir):
    rows = spark.range(0, 30, 1, 3).selectExpr("'A' AS store_code", "id AS order_id")
    assert sinks.export_store_csv(rows, tmp_dir, ["store_code", "order_id"]).collect() == [("A", 30)]
    files = spark.read.option("header", True).csv(f"{tmp_dir}/shop=A").groupBy(F.input_file_name()).agg(F.min(F.col("order_id").cast("int")), F.count("*"))
    assert sorted(tuple(r)[1:] for r in files.collect()) == [(0, 10), (10, 10), (20, 10)]
