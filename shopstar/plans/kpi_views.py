"""The three KPI views by name, for SQL users.

A view is kept as SQL text and looks up the newest published version each time
it is queried.  That version is a partition of every table, so a query reads
its files alone, and after the next refresh the same names give new figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources import sinks


def _ratio(top: str, bottom: str, places: int) -> str:
    """``top / bottom`` rounded half away from zero; NULL for a divisor of 0 or NULL.
    Both have up to three decimal places, so whole thousandths divide exactly."""
    n = f"(CAST({top} * 1000 AS DECIMAL(38, 0)) * {10**places})"
    d = f"CAST({bottom} * 1000 AS DECIMAL(38, 0))"
    size = f"((2 * ABS({n}) + ABS({d})) DIV (2 * ABS({d})))"
    unit = f"CAST({10**-places:.{places}f} AS DECIMAL({places + 1}, {places}))"
    return f"CASE WHEN {bottom} <> 0 THEN CAST(SIGN({n}) * SIGN({d}) * {size} * {unit} AS DECIMAL(38, {places})) END"


_RATIOS = {
    "aov": _ratio("net_revenue", "orders", 2),
    "asp": _ratio("net_revenue", "units", 2),
    "units_per_order": _ratio("units", "orders", 2),
}

STORE_SUMMARY_SQL = f"""
WITH sold AS (SELECT store_key, COUNT(*) AS orders, CAST(SUM(net_revenue) AS DECIMAL(22, 2)) AS net_revenue
              FROM {{fact_orders}} GROUP BY store_key),
     shipped AS (SELECT store_key, CAST(SUM(quantity) AS DECIMAL(22, 3)) AS units FROM {{fact_order_items}} GROUP BY store_key)
SELECT store_code, store_name, orders, net_revenue, {_RATIOS["aov"]} AS aov, units, {_RATIOS["asp"]} AS asp,
       {_RATIOS["units_per_order"]} AS units_per_order, CURRENT_TIMESTAMP() AS refreshed_at
FROM {{dim_store}} LEFT JOIN sold USING (store_key) LEFT JOIN shipped USING (store_key)
ORDER BY store_code
"""

DAILY_STORE_SQL = f"""
WITH measures AS (SELECT store_key, date_key, 1 AS orders, net_revenue, 0 AS units FROM {{fact_orders}}
                  UNION ALL SELECT store_key, date_key, 0, 0, quantity FROM {{fact_order_items}}),
     days AS (SELECT store_key, date_key, SUM(orders) AS orders, SUM(net_revenue) AS net_revenue, SUM(units) AS units
              FROM measures GROUP BY store_key, date_key),
     grid AS (SELECT s.store_key, s.store_code, s.store_name, d.* FROM {{dim_store}} s CROSS JOIN {{dim_date}} d),
     filled AS (SELECT g.*, COALESCE(m.orders, 0) AS orders,
                       CAST(COALESCE(m.net_revenue, 0) AS DECIMAL(22, 2)) AS net_revenue,
                       CAST(COALESCE(m.units, 0) AS DECIMAL(22, 3)) AS units
                FROM grid g LEFT JOIN days m ON m.store_key = g.store_key AND m.date_key = g.date_key)
SELECT store_code, store_name, date_key, date, year, month, month_name, iso_year, iso_week, iso_yearweek, week_start_date,
       orders, net_revenue, {_RATIOS["aov"]} AS aov, units, {_RATIOS["asp"]} AS asp, {_RATIOS["units_per_order"]} AS units_per_order
FROM filled
"""

REVENUE_MIX_SQL = f"""
WITH sold AS (SELECT store_key, product_key, SUM(quantity) AS units, SUM(line_total) AS item_revenue
              FROM {{fact_order_items}} GROUP BY store_key, product_key),
     stores AS (SELECT store_key, SUM(units) AS all_units, SUM(item_revenue) AS all_revenue FROM sold GROUP BY store_key)
SELECT s.store_code, s.store_name, p.product_id, p.variation_id, p.sku, CAST(units AS DECIMAL(22, 3)) AS units,
       CAST(item_revenue AS DECIMAL(22, 2)) AS item_revenue, {_ratio("item_revenue", "all_revenue", 4)} AS pct_store_item_revenue,
       {_ratio("units", "all_units", 4)} AS pct_store_units
FROM sold JOIN stores USING (store_key) JOIN {{dim_store}} s USING (store_key)
     JOIN (SELECT product_key, product_id, variation_id, sku FROM {{dim_product}}) p USING (product_key)
"""

KPI_VIEWS = {
    "vw_kpi_store_summary": STORE_SUMMARY_SQL,
    "vw_kpi_daily_store": DAILY_STORE_SQL,
    "vw_revenue_mix_store": REVENUE_MIX_SQL,
}
STAR = ("dim_store", "dim_date", "dim_product", "fact_orders", "fact_order_items")


def register_views(spark: SparkSession, root: str) -> None:
    """Create or replace the views over the warehouse below ``root``.  Nothing
    is read or written until they are queried."""
    newest = f"(SELECT MAX(version) FROM parquet.`{sinks.manifest_path(root)}`)"
    live = {t: f"(SELECT * FROM parquet.`{sinks.table_path(root, t)}` WHERE {sinks.VERSION} = {newest})" for t in STAR}
    for name, sql in KPI_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql.format(**live)}")


def register_kpi_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the views and report each with its columns and rows."""
    register_views(spark, root)
    report = None
    for name in KPI_VIEWS:
        view = spark.table(name)
        one = view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.array(*[F.lit(c) for c in view.columns]).alias("columns"), "row_count"
        )
        report = one if report is None else report.unionByName(one)
    return report
