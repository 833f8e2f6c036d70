"""KPI views and shop-level reports over the star of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import history, metrics, reports
from shopstar.plans.warehouse import Warehouse


def _daily(w: Warehouse) -> DataFrame:
    return metrics.kpi_daily_store(w.dim_store, w.dim_date, w.fact_orders, w.order_lines)


def _daily_orders(w: Warehouse) -> DataFrame:
    return metrics.daily_orders(w.dim_store, w.dim_date, w.fact_orders)


def _named(view: DataFrame, name: str) -> DataFrame:
    """Let SQL users of the session query the view by its name."""
    view.createOrReplaceTempView(name)
    return view


def kpi_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All-time orders, revenue, AOV, units, ASP and units per order per shop."""
    w = Warehouse.from_folder(spark, folder)
    return _named(metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.order_lines), "kpi_store_summary")


def kpi_daily_store(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily KPIs for every shop and calendar day."""
    return _named(_daily(Warehouse.from_folder(spark, folder)), "kpi_daily_store")


def revenue_mix_store(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder, materialize_shared=True)
    return _named(metrics.revenue_mix_store(w.dim_store, w.dim_product, w.fact_order_items), "revenue_mix_store")


def status_mix_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_mix_store(Warehouse.from_folder(spark, folder).fact_orders)


def kpi_weekly_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_weekly_store(_daily(Warehouse.from_folder(spark, folder)))


def kpi_monthly_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_monthly_store(_daily(Warehouse.from_folder(spark, folder)))


def kpi_rollup_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_rollup_month(Warehouse.from_folder(spark, folder).fact_orders)


def store_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_rank_by_month(Warehouse.from_folder(spark, folder).fact_orders)


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_over_year_monthly(reports.monthly_revenue(_daily_orders(Warehouse.from_folder(spark, folder))))


def running_revenue_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_revenue_store(_daily_orders(Warehouse.from_folder(spark, folder)))


def seven_day_moving_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seven_day_moving_revenue(_daily_orders(Warehouse.from_folder(spark, folder)))


def day_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_of_week_profile(_daily_orders(Warehouse.from_folder(spark, folder)))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hour_of_day_profile(Warehouse.from_folder(spark, folder).fact_orders)


def local_day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.local_day_kpis(w.fact_orders, w.dim_store)


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_value_bands(Warehouse.from_folder(spark, folder).fact_orders)


def refund_cancel_rates_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refund_cancel_rates_monthly(Warehouse.from_folder(spark, folder).fact_orders)


def store_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.store_activity_span(w.dim_store, w.fact_orders)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.orders_without_items(w.fact_orders, w.order_lines)


def order_item_revenue_gap(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.order_item_revenue_gap(w.fact_orders, w.order_lines)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.basket_size_distribution(w.fact_orders, w.order_lines)


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_anomalies(_daily_orders(Warehouse.from_folder(spark, folder)))


def store_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return reports.store_revenue_trend(_daily_orders(w), w.dim_date)


def weekly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_revenue_forecast(_daily_orders(Warehouse.from_folder(spark, folder)))


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How later refreshes revised monthly figures that were already published."""
    w = Warehouse.from_folder(spark, folder)
    return history.kpi_restatements(w.extracts.order_extract, w.dim_store.select("store_code"))
