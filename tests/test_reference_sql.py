"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shopstar.plans import checks, customers, incremental, products, profiling, reference_sql as sql, shop_databases, staging, views
from tests.compare import assert_same

CASES = {
    "upsert_dim_store": (staging.upsert_dim_store, sql.UPSERT_DIM_STORE_SQL),
    "stage_orders": (staging.stage_orders, sql.STAGE_ORDERS_SQL),
    "stage_order_items": (staging.stage_order_items, sql.STAGE_ORDER_ITEMS_SQL),
    "staging_rejects": (staging.staging_rejects, sql.STAGING_REJECTS_SQL),
    "build_fact_orders": (staging.build_fact_orders, sql.BUILD_FACT_ORDERS_SQL),
    "build_fact_order_items": (staging.build_fact_order_items, sql.BUILD_FACT_ORDER_ITEMS_SQL),
    "hashed_customer_keys": (staging.hashed_customer_keys, sql.HASHED_CUSTOMER_KEYS_SQL),
    "kpi_daily_store": (views.kpi_daily_store, sql.KPI_DAILY_STORE_SQL),
    "revenue_mix_store": (views.revenue_mix_store, sql.REVENUE_MIX_STORE_SQL),
    "status_mix_store": (views.status_mix_store, sql.STATUS_MIX_STORE_SQL),
    "kpi_weekly_store": (views.kpi_weekly_store, sql.KPI_WEEKLY_STORE_SQL),
    "kpi_monthly_store": (views.kpi_monthly_store, sql.KPI_MONTHLY_STORE_SQL),
    "kpi_rollup_month": (views.kpi_rollup_month, sql.KPI_ROLLUP_MONTH_SQL),
    "store_rank_by_month": (views.store_rank_by_month, sql.STORE_RANK_BY_MONTH_SQL),
    "year_over_year_monthly": (views.year_over_year_monthly, sql.YEAR_OVER_YEAR_MONTHLY_SQL),
    "running_revenue_store": (views.running_revenue_store, sql.RUNNING_REVENUE_STORE_SQL),
    "seven_day_moving_revenue": (views.seven_day_moving_revenue, sql.SEVEN_DAY_MOVING_REVENUE_SQL),
    "day_of_week_profile": (views.day_of_week_profile, sql.DAY_OF_WEEK_PROFILE_SQL),
    "hour_of_day_profile": (views.hour_of_day_profile, sql.HOUR_OF_DAY_PROFILE_SQL),
    "local_day_kpis": (views.local_day_kpis, sql.LOCAL_DAY_KPIS_SQL),
    "order_value_bands": (views.order_value_bands, sql.ORDER_VALUE_BANDS_SQL),
    "refund_cancel_rates_monthly": (views.refund_cancel_rates_monthly, sql.REFUND_CANCEL_RATES_MONTHLY_SQL),
    "store_activity_span": (views.store_activity_span, sql.STORE_ACTIVITY_SPAN_SQL),
    "orders_without_items": (views.orders_without_items, sql.ORDERS_WITHOUT_ITEMS_SQL),
    "order_item_revenue_gap": (views.order_item_revenue_gap, sql.ORDER_ITEM_REVENUE_GAP_SQL),
    "basket_size_distribution": (views.basket_size_distribution, sql.BASKET_SIZE_DISTRIBUTION_SQL),
    "run_checks": (checks.run_checks, sql.RUN_CHECKS_SQL),
    "reconcile_kpis": (checks.reconcile_kpis, sql.RECONCILE_KPIS_SQL),
    "date_coverage": (checks.date_coverage, sql.DATE_COVERAGE_SQL),
    "unmapped_status_values": (profiling.unmapped_status_values, sql.UNMAPPED_STATUS_VALUES_SQL),
    "store_code_variants": (profiling.store_code_variants, sql.STORE_CODE_VARIANTS_SQL),
    "extract_measure_sanity": (profiling.extract_measure_sanity, sql.EXTRACT_MEASURE_SANITY_SQL),
    "extract_orphan_items": (profiling.extract_orphan_items, sql.EXTRACT_ORPHAN_ITEMS_SQL),
    "load_batch_summary": (profiling.load_batch_summary, sql.LOAD_BATCH_SUMMARY_SQL),
    "order_load_lag": (profiling.order_load_lag, sql.ORDER_LOAD_LAG_SQL),
    "extract_duplicate_keys": (profiling.extract_duplicate_keys, sql.EXTRACT_DUPLICATE_KEYS_SQL),
    "sku_spelling_variants": (profiling.sku_spelling_variants, sql.SKU_SPELLING_VARIANTS_SQL),
    "build_dim_customer": (customers.build_dim_customer, sql.BUILD_DIM_CUSTOMER_SQL),
    "customer_order_frequency": (customers.customer_order_frequency, sql.CUSTOMER_ORDER_FREQUENCY_SQL),
    "monthly_cohort_retention": (customers.monthly_cohort_retention, sql.MONTHLY_COHORT_RETENTION_SQL),
    "new_vs_returning_monthly": (customers.new_vs_returning_monthly, sql.NEW_VS_RETURNING_MONTHLY_SQL),
    "repeat_purchase_interval": (customers.repeat_purchase_interval, sql.REPEAT_PURCHASE_INTERVAL_SQL),
    "top_products_per_store": (products.top_products_per_store, sql.TOP_PRODUCTS_PER_STORE_SQL),
    "abc_product_classes": (products.abc_product_classes, sql.ABC_PRODUCT_CLASSES_SQL),
    "co_purchased_pairs": (products.co_purchased_pairs, sql.CO_PURCHASED_PAIRS_SQL),
    "product_first_last_sale": (products.product_first_last_sale, sql.PRODUCT_FIRST_LAST_SALE_SQL),
    "new_products_per_month": (products.new_products_per_month, sql.NEW_PRODUCTS_PER_MONTH_SQL),
    "product_catalog_latest": (products.product_catalog_latest, sql.PRODUCT_CATALOG_LATEST_SQL),
    "build_product_history": (products.build_product_history, sql.BUILD_PRODUCT_HISTORY_SQL),
    "kpi_restatements": (views.kpi_restatements, sql.KPI_RESTATEMENTS_SQL),
    "realized_discount_monthly": (products.realized_discount_monthly, sql.REALIZED_DISCOUNT_MONTHLY_SQL),
    "extract_store_items": (shop_databases.extract_store_items, sql.EXTRACT_STORE_ITEMS_SQL),
    "check_supplied_tables": (checks.check_supplied_tables, sql.CHECK_SUPPLIED_TABLES_SQL),
    "category_revenue_mix": (products.category_revenue_mix, sql.CATEGORY_REVENUE_MIX_SQL),
}

ODD_CASES = (
    "upsert_dim_store",
    "stage_orders",
    "stage_order_items",
    "staging_rejects",
    "build_fact_order_items",
    "build_dim_customer",
    "build_product_history",
    "kpi_daily_store",
    "revenue_mix_store",
    "run_checks",
    "order_load_lag",
    "load_batch_summary",
    "kpi_restatements",
    "realized_discount_monthly",
    "extract_store_items",
    "check_supplied_tables",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, query = CASES[name]
    folder = f"{data_dir}/sf0.001"
    assert_same(job(spark, folder), folder, query)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    job, query = CASES[name]
    folder = f"{data_dir}/odd"
    assert_same(job(spark, folder), folder, query)


def test_store_summary_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert_same(views.kpi_store_summary(spark, folder), folder, sql.KPI_STORE_SUMMARY_SQL, ignore=("refreshed_at",))


def test_incremental_merge_matches_reference_sql(spark, data_dir, tmp_dir):
    folder = f"{data_dir}/sf0.001"
    assert_same(incremental.incremental_merge_orders(spark, folder, f"{tmp_dir}/state"), folder, sql.INCREMENTAL_MERGE_ORDERS_SQL)
