"""Jobs without reference SQL: checked against brute force, bounds or
their defining properties."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstar.operators import metrics, reports
from shopstar.plans import customers, products, staging, views
from shopstar.plans.warehouse import Warehouse


def test_sku_groups_equal_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    groups = products.cross_store_sku_groups(spark, folder).collect()
    dim = staging.build_dim_product(spark, folder).collect()
    parent = {r["product_key"]: r["product_key"] for r in dim}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for r in dim:
        for hub in [("p", r["store_code"], r["product_id"])] + ([("s", r["sku"].strip().lower())] if r["sku"].strip() else []):
            if hub in first_by:
                union(first_by[hub], r["product_key"])
            else:
                first_by[hub] = r["product_key"]
    want = {}
    for r in dim:
        want[r["product_key"]] = min(k for k in parent if find(k) == find(r["product_key"]))
    assert {r["product_key"]: r["group_id"] for r in groups} == want
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(r["group_size"] == sizes[r["group_id"]] for r in groups)


def test_approximate_jobs_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    w = Warehouse.from_folder(spark, folder)
    est = customers.approx_distinct_customers_monthly(spark, folder)
    exact = w.stg_orders.filter("customer_key is not null").groupBy(
        "store_code", F.year("order_created_utc").alias("year"), F.month("order_created_utc").alias("month")
    ).agg(F.count_distinct("customer_key").alias("c"), F.count(F.lit(1)).alias("o"))
    rows = est.join(exact, ["store_code", "year", "month"]).collect()
    assert len(rows) == exact.count() == est.count()
    assert all(abs(r["customers_est"] - r["c"]) <= max(0.15 * r["c"], 5) and r["orders"] == r["o"] for r in rows)
    close = sum(abs(r["customers_est"] - r["c"]) <= max(0.05 * r["c"], 2) for r in rows)
    assert close >= 0.99 * len(rows)

    quant = {r["store_code"]: r for r in products.approx_line_total_quantiles(spark, folder).collect()}
    values = {}
    for r in w.fact_order_items.select("store_code", "line_total").collect():
        values.setdefault(r["store_code"], []).append(r["line_total"])
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        assert quant[code]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = quant[code][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n + 0.01 * n and hi >= q * n - 0.01 * n

    heavy = {(r["store_code"], r["product_key"]): r["lines_est"] for r in products.approx_heavy_products(spark, folder).collect()}
    counts = w.fact_order_items.groupBy("store_code", "product_key").count().collect()
    totals = {r["store_code"]: r["n"] for r in w.fact_order_items.groupBy("store_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in counts:
        share = r["count"] / totals[r["store_code"]]
        key = (r["store_code"], r["product_key"])
        if share >= 0.01:
            assert key in heavy and abs(heavy[key] - r["count"]) <= 0.001 * totals[r["store_code"]]
        if share < 0.009:
            assert key not in heavy


def test_audit_sample_is_exact_size_and_reproducible(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stg = staging.stage_orders(spark, folder)
    sizes = {r["store_code"]: math.ceil(0.01 * r["n"]) for r in stg.groupBy("store_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    a = staging.sample_orders_for_audit(spark, folder, seed=1)
    b = staging.sample_orders_for_audit(spark, folder, seed=1)
    c = staging.sample_orders_for_audit(spark, folder, seed=2)
    got = {r["store_code"]: r["n"] for r in a.groupBy("store_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == sizes
    keys = lambda df: sorted((r["store_code"], r["order_id"]) for r in df.collect())
    assert keys(a) == keys(b) and keys(a) != keys(c)
    assert a.join(stg, ["store_code", "order_id", "order_created_utc", "status_raw", "net_revenue"], "left_anti").count() == 0


def test_daily_sums_equal_summary_and_trend_fits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    w = Warehouse.from_folder(spark, folder)
    daily = metrics.kpi_daily_store(w.dim_store, w.dim_date, w.fact_orders, w.fact_order_items)
    summary = {r["store_code"]: r for r in metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.fact_order_items).collect()}
    sums = daily.groupBy("store_code").agg(F.sum("orders").alias("o"), F.sum("net_revenue").alias("r"), F.sum("units").alias("u")).collect()
    for r in sums:
        s = summary[r["store_code"]]
        assert (r["o"], r["r"], r["u"]) == ((s["orders"] or 0), (s["net_revenue"] or 0), (s["units"] or 0))
    assert daily.count() == w.dim_store.count() * w.dim_date.count()
    trend = {r["store_code"]: r for r in views.store_revenue_trend(spark, folder).collect()}
    first = w.dim_date.agg(F.min("date")).first()[0]
    for code in ("TIDE", "LUMA"):
        pts = [((r["date"] - first).days, float(r["net_revenue"])) for r in daily.filter(F.col("store_code") == code).collect()]
        n = len(pts)
        mt = sum(t for t, _ in pts) / n
        my = sum(y for _, y in pts) / n
        slope = sum((t - mt) * (y - my) for t, y in pts) / sum((t - mt) ** 2 for t, _ in pts)
        assert math.isclose(trend[code]["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert trend[code]["days"] == n
    forecast = reports.weekly_revenue_forecast(daily)
    assert forecast.groupBy("store_code").count().filter("count != 8").count() == 0
    assert forecast.filter("forecast_net_revenue < 0").count() == 0


def test_forecast_learns_from_full_trading_weeks_only(spark):
    monday = dt.date(2024, 1, 1)
    days = [monday + dt.timedelta(days=d) for d in range(7 * 6 + 2)]
    rows = []
    for day in days:
        iso = day.isocalendar()
        opened = day >= monday + dt.timedelta(days=14)
        for code, trades in (("AA", True), ("BB", opened), ("CC", False)):
            start = day - dt.timedelta(days=day.weekday())
            rows.append((code, day, iso[0] * 100 + iso[1], start, int(trades), D("10.00") if trades else D(0)))
    daily = spark.createDataFrame(
        rows, "store_code string, date date, iso_yearweek int, week_start_date date, orders bigint, net_revenue decimal(22,2)"
    )
    got = {(r["store_code"], r["step"]): (r["week_start_date"], r["forecast_net_revenue"]) for r in reports.weekly_revenue_forecast(daily).collect()}
    # Steady sales of 70 a week go on, whenever the shop opened; the week cut short comes first.
    assert got == {(c, n): (monday + dt.timedelta(weeks=5 + n), D("70.00")) for c in ("AA", "BB") for n in range(1, 9)}
