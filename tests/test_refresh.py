"""Versioned refresh, checked swap and BI publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.plans import checks, products, refresh, views
from shopstar.plans.warehouse import Warehouse
from shopstar.session import materialize
from shopstar.sources import sinks
from shopstar.sources.extracts import Extracts


def _table(spark, root, name):
    return sorted(map(tuple, sinks.read_published(spark, root, name).collect()), key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_refresh_is_repeatable_and_publishes_together(spark, golden, tmp_dir):
    root = f"{tmp_dir}/wh"
    counts = {r["table_name"]: r["row_count"] for r in refresh.refresh_warehouse(spark, golden, root).collect()}
    assert counts == {
        "stg_orders": 6, "stg_order_items": 7, "dim_store": 5, "dim_date": 5,
        "dim_product": 5, "fact_orders": 6, "fact_order_items": 7,
    }
    first = {name: _table(spark, root, name) for name in refresh.WAREHOUSE_TABLES}
    assert sinks.current_version(spark, root) == 1
    assert spark.table("vw_kpi_store_summary").count() == 5
    refresh.refresh_warehouse(spark, golden, root)
    assert sinks.current_version(spark, root) == 2
    assert {name: _table(spark, root, name) for name in refresh.WAREHOUSE_TABLES} == first
    report = spark.read.parquet(sinks.version_path(root, 2, "check_report"))
    assert report.filter("not passed").count() == 0
    assert spark.read.parquet(sinks.version_path(root, 2, "quarantine_orders")).count() == 0


def test_stopped_refresh_leaves_published_tables(spark, golden, tmp_dir):
    root = f"{tmp_dir}/wh"
    refresh.refresh_warehouse(spark, golden, root)
    before = _table(spark, root, "fact_orders")
    # A refresh that dies after writing part of its version is never published.
    spark.range(3).toDF("broken").write.parquet(sinks.version_path(root, 2, "fact_orders"))
    assert sinks.current_version(spark, root) == 1
    assert _table(spark, root, "fact_orders") == before
    refresh.refresh_warehouse(spark, golden, root)
    assert sinks.current_version(spark, root) == 2
    assert _table(spark, root, "fact_orders") == before


def test_swap_waits_for_checks(spark, golden, tmp_dir):
    root = f"{tmp_dir}/wh"
    out = refresh.load_and_swap_refresh(spark, golden, root)
    assert {r["swapped"] for r in out.collect()} == {True}
    again = refresh.refresh(spark, Extracts(spark, golden), root, require_checks=True)
    assert again.published
    assert sinks.current_version(spark, root) == 2


def test_swap_reports_negative_amounts_but_stops_at_other_faults(spark, golden, tmp_dir, monkeypatch):
    real = refresh.checks.run_checks

    def failing(name):
        return lambda *tables: real(*tables).withColumn("passed", F.col("passed") & (F.col("check_name") != name))

    monkeypatch.setattr(refresh.checks, "run_checks", failing("neg_qty"))
    assert {r["live_version"] for r in refresh.load_and_swap_refresh(spark, golden, f"{tmp_dir}/wh").collect()} == {1}
    monkeypatch.setattr(refresh.checks, "run_checks", failing("dup_fact_orders"))
    out = refresh.load_and_swap_refresh(spark, golden, f"{tmp_dir}/wh").collect()
    assert {(r["loaded_version"], r["live_version"], r["swapped"]) for r in out} == {(2, 1, False)}


def test_publish_refuses_row_level_frames(spark, golden, tmp_dir):
    out = refresh.publish_bi_extracts(spark, golden, f"{tmp_dir}/bi")
    assert sorted((r["view_name"], r["grain"], r["rows_written"]) for r in out.collect()) == [
        ("kpi_daily_store", "store_day", 25),
        ("kpi_store_summary", "store", 5),
        ("revenue_mix_store", "store_product", 5),
    ]
    rows = spark.createDataFrame([("AA", 1)], "store_code string, order_id long")
    with pytest.raises(sinks.RefusedExport):
        sinks.publish_aggregate(rows, f"{tmp_dir}/bad")
    with pytest.raises(Exception):
        spark.read.parquet(f"{tmp_dir}/bad").count()


def test_reports_over_published_star_equal_lazy_ones(spark, golden, tmp_dir):
    from shopstar.operators import metrics
    from shopstar.plans.warehouse import PublishedWarehouse, Warehouse

    root = f"{tmp_dir}/wh"
    refresh.refresh_warehouse(spark, golden, root)
    pub, lazy = PublishedWarehouse(spark, root), Warehouse.from_folder(spark, golden)

    def mix(w):
        return sorted(map(tuple, metrics.revenue_mix_store(w.dim_store, w.dim_product, w.fact_order_items).collect()))

    assert mix(pub) == mix(lazy)


def _reads_extracts(df):
    return any("order_extract.parquet" in f or "item_extract.parquet" in f for f in df.inputFiles())


def test_accepted_and_rejected_rows_share_one_resolution(spark, golden):
    w = Warehouse.from_folder(spark, golden, materialize_shared=True)
    results = (w.stg_orders, w.staged_orders.rejected, w.stg_order_items, w.staged_items.rejected)
    assert not any(_reads_extracts(df) for df in results)


def test_jobs_on_the_line_fact_stage_once(spark, golden):
    jobs = (products.co_purchased_pairs, products.new_products_per_month, views.revenue_mix_store, checks.run_checks)
    assert not any(_reads_extracts(job(spark, golden)) for job in jobs)


def test_tables_are_packed_tightly(spark, tmp_dir):
    rows = spark.range(100_000).selectExpr("id", "concat('order ', id) AS note")
    rows.write.option("compression", "snappy").parquet(f"{tmp_dir}/plain")
    sinks.write_version({"notes": rows}, tmp_dir, 1)
    kept = materialize(rows, "notes")

    def size(df):
        return df.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]

    plain = size(spark.read.parquet(f"{tmp_dir}/plain"))
    assert size(sinks.read_version(spark, tmp_dir, 1, "notes")) < 0.8 * plain
    assert size(kept) < 0.8 * plain
