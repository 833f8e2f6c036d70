"""Planted faults: every check must count them (clean data alone would
also pass a broken check)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstar.operators import checks, metrics
from shopstar.plans.warehouse import Warehouse


def _star(spark, golden):
    w = Warehouse.from_folder(spark, golden)
    return {
        "dim_store": w.dim_store,
        "dim_date": w.dim_date,
        "dim_product": w.dim_product,
        "fact_orders": w.fact_orders,
        "fact_items": w.fact_order_items,
    }


def _report(star, summary=None):
    summary = summary if summary is not None else metrics.kpi_store_summary(star["dim_store"], star["fact_orders"], star["fact_items"])
    rep = checks.run_checks(star["dim_store"], star["dim_date"], star["dim_product"], star["fact_orders"], star["fact_items"], summary)
    return {r["check_name"]: r["observed"] for r in rep.collect()}


def test_duplicates_are_counted(spark, golden):
    s = _star(spark, golden)
    s["dim_store"] = s["dim_store"].unionByName(s["dim_store"].filter("store_code = 'AA'"))
    s["dim_date"] = s["dim_date"].unionByName(s["dim_date"].filter("date_key = 20210101"))
    one = s["fact_orders"].filter("store_code = 'AA' and order_id = 1")
    s["fact_orders"] = s["fact_orders"].unionByName(one).unionByName(one)
    s["fact_items"] = s["fact_items"].unionByName(s["fact_items"].filter("store_code = 'BB' and order_item_id = 1"))
    r = _report(s)
    assert (r["dup_store_code"], r["dup_date_key"], r["dup_fact_orders"], r["dup_fact_items"]) == ("1", "1", "2", "1")


def test_missing_store_makes_orphans(spark, golden):
    s = _star(spark, golden)
    s["dim_store"] = s["dim_store"].filter("store_code != 'BB'")
    r = _report(s)
    assert (r["orphan_fact_orders_store"], r["orphan_fact_items_store"]) == ("2", "3")
    summary = metrics.kpi_store_summary(s["dim_store"], s["fact_orders"], s["fact_items"])
    assert "BB" not in [x["store_code"] for x in checks.reconcile_kpis(s["fact_orders"], summary).collect()]


def test_calendar_hole_inside_range_passes_coverage(spark, golden):
    s = _star(spark, golden)
    s["dim_date"] = s["dim_date"].filter("date_key != 20210101")
    r = _report(s)
    assert (r["orphan_fact_orders_date"], r["orphan_fact_items_date"], r["coverage_status"]) == ("2", "2", "OK")


def test_calendar_missing_last_day_fails_coverage(spark, golden):
    s = _star(spark, golden)
    s["dim_date"] = s["dim_date"].filter("date_key != 20210104")
    r = _report(s)
    assert (r["orphan_fact_orders_date"], r["orphan_fact_items_date"], r["coverage_status"]) == ("2", "2", "FAIL")


def test_missing_product_and_bad_measures(spark, golden):
    s = _star(spark, golden)
    s["dim_product"] = s["dim_product"].filter("not (store_code = 'AA' and product_id = 10)")
    revenue = (
        F.when((F.col("store_code") == "AA") & (F.col("order_id") == 1), F.lit(None))
        .when((F.col("store_code") == "BB") & (F.col("order_id") == 1), F.lit(D("-1")))
        .otherwise(F.col("net_revenue"))
        .cast("decimal(12,2)")
    )
    s["fact_orders"] = s["fact_orders"].withColumn("net_revenue", revenue)
    hit = (F.col("store_code") == "AA") & (F.col("order_item_id") == 3)
    s["fact_items"] = s["fact_items"].withColumn(
        "quantity", F.when(hit, F.lit(D("-1"))).otherwise(F.col("quantity")).cast("decimal(12,3)")
    ).withColumn("line_total", F.when(hit, F.lit(None)).otherwise(F.col("line_total")).cast("decimal(12,2)"))
    r = _report(s)
    assert r["orphan_fact_items_product"] == "2"
    assert (r["null_net_revenue"], r["neg_net_revenue"]) == ("1", "1")
    assert (r["null_qty"], r["neg_qty"], r["null_line_total"], r["neg_line_total"]) == ("0", "1", "1", "0")


def test_empty_orders_fail_coverage_and_blank_sanity(spark, golden):
    s = _star(spark, golden)
    s["fact_orders"] = s["fact_orders"].limit(0)
    r = _report(s)
    assert r["null_net_revenue"] is None and r["neg_net_revenue"] is None
    assert r["coverage_status"] == "FAIL"
    cov = checks.date_coverage(s["dim_date"], s["fact_orders"]).first()
    assert (cov["dim_min_date"], cov["fact_max_date"], cov["coverage_status"]) == (None, None, "FAIL")
    summary = metrics.kpi_store_summary(s["dim_store"], s["fact_orders"], s["fact_items"])
    assert summary.filter("store_code = 'AA'").first()["asp"] is None
    daily = metrics.kpi_daily_store(s["dim_store"], s["dim_date"], s["fact_orders"], s["fact_items"])
    assert daily.filter("store_code = 'AA' and date_key = 20201231").first()["asp"] == D("0.00")


def test_stale_summary_fails_reconciliation(spark, golden):
    s = _star(spark, golden)
    stale = metrics.kpi_store_summary(
        s["dim_store"], s["fact_orders"].filter("not (store_code = 'AA' and order_id = 2)"), s["fact_items"]
    )
    row = checks.reconcile_kpis(s["fact_orders"], stale).filter("store_code = 'AA'").first()
    assert (row["diff_orders"], row["diff_net_revenue"]) == (1, D("0.01"))
    assert _report(s, stale)["diff_orders"] == "1"


def test_staging_rejects_duplicate_and_invalid_rows(spark, tmp_dir):
    from tests import golden as g
    from shopstar.plans import staging

    later = dt.datetime(2021, 3, 1, 3, 0, 0)
    orders = g.orders()
    aa1 = orders[0]
    orders += [aa1, aa1]
    # Key AA/2 arrives again later in two differing versions: rejected.
    aa2 = list(orders[1])
    aa2[2] = later
    v1, v2 = list(aa2), list(aa2)
    v2[7] = D("0.02")
    orders += [tuple(v1), tuple(v2)]
    # Key CC/1 arrives later without revenue: its latest version is rejected.
    cc1 = list(orders[4])
    cc1[2], cc1[7] = later, None
    orders.append(tuple(cc1))
    # An unknown shop and an eleven-character code.
    orders.append(("ZZ", None, g.LOADED, 9, dt.datetime(2021, 1, 2), None, "wc-completed", D("1.00"), None, None, None, None))
    items = g.items() + [("BB", None, g.LOADED, 9, 77, 1, None, None, None, D("1.000"), D("1.00"))]
    g.write_extracts(spark, tmp_dir, g.stores(), orders, items)
    stg = staging.stage_orders(spark, tmp_dir)
    keys = sorted((r["store_code"], r["order_id"]) for r in stg.collect())
    assert keys == [("AA", 1), ("BB", 1), ("BB", 2), ("EE", 1)]
    rej = staging.staging_rejects(spark, tmp_dir)
    got = sorted((r["source_table"], r["store_code"], r["reason"], r["row_count"], r["key_count"]) for r in rej.collect())
    assert got == [
        ("item_extract", "AA", "orphan_order", 1, 1),
        ("item_extract", "BB", "orphan_order", 1, 1),
        ("order_extract", "AA", "duplicate_key", 3, 1),
        ("order_extract", "CC", "null_revenue", 1, 1),
        ("order_extract", "ZZ", "unknown_store", 1, 1),
    ]
