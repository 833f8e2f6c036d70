"""Declared tables, KPI views by name, and refreshes with one more batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopstar.operators import metrics
from shopstar.operators.asof import as_of_join
from shopstar.plans import batches, kpi_views, refresh, shop_databases
from shopstar.plans.warehouse import PublishedWarehouse
from shopstar.sources import sinks
from shopstar.sources.extracts import Extracts
from shopstar.sources.tables import RefusedLoad, conform
from tests import golden as made


def rows(df):
    return sorted(map(tuple, df.drop("refreshed_at").collect()), key=str)


def test_views_follow_the_published_warehouse(spark, golden, tmp_dir):
    root, smaller = f"{tmp_dir}/wh", f"{tmp_dir}/extracts"
    made.write_extracts(spark, smaller, made.stores(), made.orders()[:4], made.items())
    refresh.refresh_warehouse(spark, smaller, root)
    report = {r.view_name: r for r in kpi_views.register_kpi_views(spark, root).collect()}
    assert report["vw_kpi_store_summary"].row_count == 5
    assert report["vw_revenue_mix_store"]["columns"][:3] == ["store_code", "store_name", "product_id"]
    before = rows(spark.table("vw_kpi_store_summary"))

    # The next refresh changes what the same names return.
    version, tables, _ = refresh.build_version(spark, Extracts(spark, golden), root)
    assert rows(spark.table("vw_kpi_store_summary")) == before
    sinks.publish_version(spark, root, version, refresh.WAREHOUSE_TABLES, made.LOADED)
    w = PublishedWarehouse(spark, root)
    wanted = {
        "vw_kpi_store_summary": metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.order_lines),
        "vw_kpi_daily_store": metrics.kpi_daily_store(w.dim_store, w.dim_date, w.fact_orders, w.order_lines),
        "vw_revenue_mix_store": metrics.revenue_mix_store(w.dim_store, w.dim_product, w.fact_order_items),
    }
    for name, df in wanted.items():
        assert spark.table(name).dtypes == df.dtypes
        assert rows(spark.table(name)) == rows(df)
    assert rows(spark.table("vw_kpi_store_summary")) != before


def test_tables_are_created_once_and_refuse_other_values(spark, golden, tmp_dir):
    root = f"{tmp_dir}/wh"
    assert len(refresh.create_tables(spark, root)) == 7
    assert sinks.read_published(spark, root, "fact_orders").count() == 0
    report = refresh.create_warehouse_tables(spark, golden, root)
    assert report.filter("null_rows > 0 AND NOT nullable").count() == 0
    assert report.filter("table_name = 'fact_order_items' AND position = 1").first()[2:6] == ("store_key", "int", None, False)
    assert refresh.create_tables(spark, root) == []
    orders = sinks.read_published(spark, root, "fact_orders")
    assert orders.count() == 6
    with pytest.raises(RefusedLoad):
        conform(orders.withColumn("order_id", F.col("order_id").cast("int")), "fact_orders")
    with pytest.raises(RefusedLoad):
        conform(orders.drop("src_db"), "fact_orders")
    for column, value in (("net_revenue", F.lit(None).cast("decimal(12,2)")), ("store_code", F.lit("ABCDEFGHIJK"))):
        with pytest.raises(PySparkException):
            sinks.write_version({"fact_orders": orders.withColumn(column, value)}, root, 9)


def test_as_of_join_equals_looking_at_every_version(spark):
    day = dt.datetime(2024, 1, 1)
    # One key has most rows; some rows have no earlier version, no key or no time.
    sales = [(i, "hot" if i % 5 else f"k{i % 7}", day + dt.timedelta(hours=i * 7 % 500)) for i in range(400)]
    sales += [(900, None, day), (901, "hot", None), (902, "none", day)]
    prices = [(k, day + dt.timedelta(hours=h), h) for k in ("hot", "k0", "k5") for h in (3, 100, 101, 333)] + [("k0", day, None)]
    left = spark.createDataFrame(sales, "id int, k string, sold timestamp").repartition(5)
    right = spark.createDataFrame(prices, "k string, since timestamp, price int")
    found = {r.id: r.price for r in as_of_join(left, right, ["k"], F.col("sold"), F.col("since"), ["price"]).collect()}
    assert found == {
        i: max(((since, p) for k2, since, p in prices if k2 == k and t and since <= t), default=(None, None), key=lambda v: v[0])[1]
        for i, k, t in sales
    }


def test_csv_files_as_the_next_batch(spark, tmp_dir):
    header = "store_code,src_db,order_id,order_created_utc,order_created_gmt,status_raw,net_revenue,customer_key"
    # Made-up export lines: one order again with a new amount, one new order, one bad line.
    orders = [header, "AA,db_aa,1,2020-12-31 23:59:59,,wc-completed,90.00,c1", "AA,db_aa,7,2025-01-02 10:00:00,,wc-completed,5.00,c1", "AA,,x,,,,,"]
    items = ["store_code,order_item_id,order_id,product_id,variation_id,sku,quantity,line_total", "AA,70,7,10,,,2,5.00"]
    lines = [("orders_AA_r1.csv", i, line) for i, line in enumerate(orders, 1)] + [("order_items_AA_r1.csv", i, line) for i, line in enumerate(items, 1)]
    made.write_extracts(spark, tmp_dir, made.stores(), made.orders(), made.items(), None, lines)
    root = f"{tmp_dir}/wh"
    moved = {r.store_code: tuple(r)[1:] for r in batches.monthly_csv_refresh(spark, tmp_dir, root).collect()}
    assert moved["AA"] == (2, 3, 1, D("100.01"), D("95.01"), D("3.500"), D("5.500"))
    assert moved["DD"] == (0, 0, 0, 0, 0, 0, 0)
    assert spark.read.parquet(sinks.version_path(root, 2, "quarantine_csv_lines")).count() == 1
    again = {r.store_code: r for r in batches.monthly_csv_refresh(spark, tmp_dir, root).collect()}
    assert (again["AA"].orders_before, again["AA"].orders, again["AA"].orders_added) == (3, 3, 0)


def test_every_order_and_line_of_the_shops_is_accounted_for(spark, data_dir, tmp_dir):
    folder = f"{data_dir}/sf0.001"
    report = batches.refresh_from_shop_databases(spark, folder, f"{tmp_dir}/wh")
    sums = report.selectExpr(
        "sum(orders_extracted)", "sum(lines_extracted)", "min(orders_extracted - orders_loaded - orders_rejected)", "sum(orders_loaded)"
    ).first()
    orders, items = shop_databases.extract_store_orders(spark, folder), shop_databases.extract_store_items(spark, folder)
    assert sums[:3] == (orders.count(), items.count(), 0) and sums[3] > 0
    assert items.join(orders, ["store_code", "order_id"], "left_anti").count() == 0
