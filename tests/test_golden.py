"""Warehouse results on the hand-built extract set, against values worked
out by hand from the view definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopstar.operators import metrics, reports
from shopstar.plans import checks, products, staging, views
from shopstar.plans.warehouse import Warehouse


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))


def test_store_keys_follow_first_batch_then_code(spark, golden):
    dim = staging.upsert_dim_store(spark, golden)
    assert _rows(dim, "store_code", "store_key", "currency_code", "timezone_iana") == [
        ("AA", 1, "USD", "UTC"),
        ("BB", 2, "USD", "UTC"),
        ("CC", 3, "USD", "UTC"),
        ("DD", 4, "USD", "UTC"),
        ("EE", 5, "USD", "UTC"),
    ]


def test_status_buckets(spark, golden):
    fact = staging.build_fact_orders(spark, golden)
    assert _rows(fact, "store_code", "order_id", "status_canonical") == [
        ("AA", 1, "paid"),
        ("AA", 2, "cancelled"),
        ("BB", 1, "refunded"),
        ("BB", 2, "pending"),
        ("CC", 1, "other"),
        ("EE", 1, "other"),
    ]


def test_calendar_iso_week_53(spark, golden):
    dim = staging.build_dim_date(spark, golden)
    assert _rows(dim, "date_key", "day_name", "day_of_week_iso", "is_weekend", "iso_yearweek", "week_start_date", "week_end_date") == [
        (20201231, "Thursday", 4, 0, 202053, dt.date(2020, 12, 28), dt.date(2021, 1, 3)),
        (20210101, "Friday", 5, 0, 202053, dt.date(2020, 12, 28), dt.date(2021, 1, 3)),
        (20210102, "Saturday", 6, 1, 202053, dt.date(2020, 12, 28), dt.date(2021, 1, 3)),
        (20210103, "Sunday", 7, 1, 202053, dt.date(2020, 12, 28), dt.date(2021, 1, 3)),
        (20210104, "Monday", 1, 0, 202101, dt.date(2021, 1, 4), dt.date(2021, 1, 10)),
    ]
    months = _rows(dim, "date_key", "month_name", "quarter")
    assert months[0] == (20201231, "December", 4) and months[1] == (20210101, "January", 1)


def test_store_summary(spark, golden):
    out = views.kpi_store_summary(spark, golden)
    assert out.columns == [
        "store_code", "store_name", "orders", "net_revenue", "aov", "units", "asp", "units_per_order", "refreshed_at"
    ]
    assert [tuple(r)[:1] + tuple(r)[2:8] for r in out.collect()] == [
        ("AA", 2, D("100.01"), D("50.01"), D("3.500"), D("28.57"), D("1.75")),
        ("BB", 2, D("60.00"), D("30.00"), D("4.000"), D("15.00"), D("2.00")),
        ("CC", 1, D("15.00"), D("15.00"), None, None, None),
        ("DD", None, None, None, None, None, None),
        ("EE", 1, D("0.00"), D("0.00"), D("0.000"), None, D("0.00")),
    ]


def test_daily_kpis(spark, golden):
    out = views.kpi_daily_store(spark, golden)
    assert out.count() == 25
    active = out.filter("orders > 0 or units > 0")
    assert _rows(active, "store_code", "date_key", "orders", "net_revenue", "aov", "units", "asp", "units_per_order") == [
        ("AA", 20201231, 1, D("100.00"), D("100.00"), D("3.000"), D("33.33"), D("3.00")),
        ("AA", 20210101, 1, D("0.01"), D("0.01"), D("0.500"), D("0.02"), D("0.50")),
        ("BB", 20210103, 1, D("40.00"), D("40.00"), D("1.000"), D("40.00"), D("1.00")),
        ("BB", 20210104, 1, D("20.00"), D("20.00"), D("3.000"), D("6.67"), D("3.00")),
        ("CC", 20210104, 1, D("15.00"), D("15.00"), D("0.000"), None, D("0.00")),
        ("EE", 20210101, 1, D("0.00"), D("0.00"), D("0.000"), None, D("0.00")),
    ]
    idle = out.filter("orders = 0 and units = 0")
    assert idle.count() == 19
    assert idle.filter("aov is not null or asp is not null or units_per_order is not null").count() == 0


def test_revenue_mix_merges_sku_spellings(spark, golden):
    out = views.revenue_mix_store(spark, golden)
    assert _rows(out, "store_code", "product_id", "variation_id", "sku", "units", "item_revenue", "pct_store_item_revenue", "pct_store_units") == [
        ("AA", 10, 0, "", D("3.000"), D("90.00"), D("0.9999"), D("0.8571")),
        ("AA", 11, 5, "X-5", D("0.500"), D("0.01"), D("0.0001"), D("0.1429")),
        ("BB", 10, 0, "", D("1.000"), D("1.00"), D("0.0313"), D("0.2500")),
        ("BB", 10, 0, "Y", D("3.000"), D("31.00"), D("0.9688"), D("0.7500")),
        ("EE", 12, 0, "FREE", D("0.000"), D("0.00"), None, None),
    ]


def test_clean_checks_pass(spark, golden):
    report = checks.run_checks(spark, golden)
    assert report.count() == 18
    assert report.filter("not passed").count() == 0
    assert _rows(report.filter("check_name = 'coverage_status'"), "observed") == [("OK",)]
    recon = checks.reconcile_kpis(spark, golden)
    assert [r["store_code"] for r in recon.collect()] == ["AA", "BB", "CC", "EE"]
    assert recon.filter("diff_orders != 0 or diff_net_revenue != 0").count() == 0


def test_product_keys_in_natural_key_order(spark, golden):
    dim = staging.build_dim_product(spark, golden)
    assert _rows(dim, "product_key", "store_code", "product_id", "variation_id", "sku") == [
        (1, "AA", 10, 0, ""),
        (2, "AA", 11, 5, "X-5"),
        (3, "BB", 10, 0, ""),
        (4, "BB", 10, 0, "Y"),
        (5, "EE", 12, 0, "FREE"),
    ]
    fact = staging.build_fact_order_items(spark, golden)
    assert fact.count() == 7
    assert _rows(fact.filter("store_code = 'BB' and order_id = 2"), "order_item_id", "sku", "product_key") == [
        (2, "Y", 4),
        (3, "Y", 4),
    ]


def test_weekly_and_monthly_recompute_ratios(spark, golden):
    w = Warehouse.from_folder(spark, golden)
    daily = metrics.kpi_daily_store(w.dim_store, w.dim_date, w.fact_orders, w.fact_order_items)
    weekly = reports.kpi_weekly_store(daily)
    assert _rows(weekly.filter("store_code = 'AA'"), "iso_yearweek", "orders", "net_revenue", "aov", "asp") == [
        (202053, 2, D("100.01"), D("50.01"), D("28.57")),
        (202101, 0, D("0.00"), None, None),
    ]
    monthly = reports.kpi_monthly_store(daily)
    assert _rows(monthly.filter("store_code = 'BB'"), "year", "month", "orders", "units", "units_per_order") == [
        (2020, 12, 0, D("0.000"), None),
        (2021, 1, 2, D("4.000"), D("2.00")),
    ]


def test_catalog_latest_and_category_mix(spark, golden):
    latest = products.product_catalog_latest(spark, golden)
    assert _rows(latest, "store_code", "product_id", "product_name", "category", "versions") == [
        ("AA", 10, "Mug v2", "kitchen ware", 2),
        ("BB", 10, "Pen", None, 1),
    ]
    mix = products.category_revenue_mix(spark, golden)
    assert _rows(mix, "store_code", "category", "item_revenue", "pct_store_item_revenue") == [
        ("AA", None, D("0.01"), D("0.0001")),
        ("AA", "kitchen ware", D("90.00"), D("0.9999")),
        ("BB", None, D("32.00"), D("1.0000")),
        ("EE", None, D("0.00"), None),
    ]
