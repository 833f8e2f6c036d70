"""KPI views over the star.

Orders and lines are aggregated separately and only then joined, so order
revenue never fans out over lines.  Every join below is against an
aggregate whose size is bounded by shops x calendar days (or by shops), or
against a dimension keyed one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.numeric import ratio, share


def order_totals(fact_orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """``orders`` (row count) and ``net_revenue`` (sum) per group."""
    return fact_orders.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net_revenue")
    )


def item_totals(fact_items: DataFrame, by: Sequence[str]) -> DataFrame:
    """``units`` (sum of quantity) and ``item_revenue`` (sum of line totals)."""
    return fact_items.groupBy(*by).agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("item_revenue"))


def drill_across(base: DataFrame, aggregates: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Attach separately aggregated facts to one base with left joins."""
    out = base
    for agg in aggregates:
        out = out.join(agg, list(on), "left")
    return out


def ratio_kpis(df: DataFrame) -> DataFrame:
    """aov = revenue/orders, asp = revenue/units, units_per_order =
    units/orders; two decimals, NULL on a NULL or zero divisor."""
    return (
        df.withColumn("aov", ratio("net_revenue", "orders", 2))
        .withColumn("asp", ratio("net_revenue", "units", 2))
        .withColumn("units_per_order", ratio("units", "orders", 2))
    )


def kpi_store_summary(dim_store: DataFrame, fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """All-time KPIs for every shop, shops without orders or lines included
    (their measures stay NULL), sorted by code."""
    o = order_totals(fact_orders, ["store_key"])
    i = item_totals(fact_items, ["store_key"]).drop("item_revenue")
    base = F.broadcast(dim_store.select("store_key", "store_code", "store_name"))
    joined = ratio_kpis(drill_across(base, [o, i], ["store_key"]))
    return joined.select(
        "store_code",
        "store_name",
        F.col("orders").cast("long"),
        F.col("net_revenue").cast("decimal(22,2)"),
        "aov",
        F.col("units").cast("decimal(22,3)"),
        "asp",
        "units_per_order",
        F.current_timestamp().alias("refreshed_at"),
    ).orderBy("store_code")


def densify(entities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every entity x calendar row.  Both sides are bounded (shops, days)."""
    return F.broadcast(entities).crossJoin(calendar)


def daily_orders(dim_store: DataFrame, dim_date: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Gap-free daily orders and revenue per shop, without reading any lines."""
    grid = densify(dim_store.select("store_key", "store_code"), dim_date)
    joined = drill_across(grid, [order_totals(fact_orders, ["store_key", "date_key"])], ["store_key", "date_key"])
    return joined.withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long")).withColumn(
        "net_revenue", F.coalesce(F.col("net_revenue"), F.lit(0)).cast("decimal(22,2)")
    )


def kpi_daily_store(dim_store: DataFrame, dim_date: DataFrame, fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Gap-free daily KPIs: every shop on every calendar day, measures zero
    filled before the ratios."""
    o = order_totals(fact_orders, ["store_key", "date_key"])
    i = item_totals(fact_items, ["store_key", "date_key"]).drop("item_revenue")
    grid = densify(
        dim_store.select("store_key", "store_code", "store_name"),
        dim_date.select(
            "date_key", "date", "year", "month", "month_name", "iso_year", "iso_week", "iso_yearweek", "week_start_date"
        ),
    )
    joined = drill_across(grid, [o, i], ["store_key", "date_key"])
    filled = (
        joined.withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long"))
        .withColumn("net_revenue", F.coalesce(F.col("net_revenue"), F.lit(0)).cast("decimal(22,2)"))
        .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("decimal(22,3)"))
    )
    return ratio_kpis(filled).select(
        "store_code",
        "store_name",
        "date_key",
        "date",
        "year",
        "month",
        "month_name",
        "iso_year",
        "iso_week",
        "iso_yearweek",
        "week_start_date",
        "orders",
        "net_revenue",
        "aov",
        "units",
        "asp",
        "units_per_order",
    )


def share_of_total(
    df: DataFrame, measures: dict[str, str], within: Sequence[str], scale: int = 4, bounded_groups: bool = False
) -> DataFrame:
    """Add ``out = measure / group total`` for each ``measure -> out``.

    With ``bounded_groups`` the rows of a group are few by construction (a
    shop's statuses, hours or basket sizes), so the totals come from a window
    over the aggregated rows and the input is computed once.  Otherwise (a
    shop's products, which grow with the data) the totals are one row per
    group, broadcast back; a window would put a whole shop in one task.
    """
    if bounded_groups:
        group = Window.partitionBy(*within)
        out = df
        for m, name in measures.items():
            out = out.withColumn(name, share(F.col(m), F.sum(m).over(group), scale))
        return out
    totals = df.groupBy(*within).agg(*[F.sum(m).alias(f"_total_{m}") for m in measures])
    out = df.join(F.broadcast(totals), list(within))
    for m, name in measures.items():
        out = out.withColumn(name, share(F.col(m), F.col(f"_total_{m}"), scale))
    return out.drop(*[f"_total_{m}" for m in measures])


def revenue_mix_store(dim_store: DataFrame, dim_product: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Units and line revenue per shop product variant with both shares of
    the shop total.  Aggregated by product key before any join; shares are
    taken before the product join so the denominator covers every line."""
    per_product = item_totals(fact_items, ["store_key", "product_key"])
    shared = share_of_total(
        per_product, {"item_revenue": "pct_store_item_revenue", "units": "pct_store_units"}, ["store_key"]
    )
    products = dim_product.select("product_key", "product_id", "variation_id", "sku")
    stores = F.broadcast(dim_store.select("store_key", "store_code", "store_name"))
    return shared.join(products, "product_key").join(stores, "store_key").select(
        "store_code",
        "store_name",
        "product_id",
        "variation_id",
        "sku",
        F.col("units").cast("decimal(22,3)"),
        F.col("item_revenue").cast("decimal(22,2)"),
        "pct_store_item_revenue",
        "pct_store_units",
    )
