"""Customer analytics of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import customers
from shopstar.plans.warehouse import Warehouse
from shopstar.session import scratch_path


def customer_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_order_frequency(Warehouse.from_folder(spark, folder).stg_orders)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(Warehouse.from_folder(spark, folder).stg_orders)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_monthly(Warehouse.from_folder(spark, folder).stg_orders)


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_interval(Warehouse.from_folder(spark, folder).stg_orders)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_distinct_customers_monthly(Warehouse.from_folder(spark, folder).stg_orders)


def build_dim_customer(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the customer dimension, which holds no customer token, to the new
    folder ``path`` and read it back."""
    path = path or scratch_path(spark, "dim_customer")
    dim_customer = customers.build_dim_customer(Warehouse.from_folder(spark, folder).stg_orders)
    dim_customer.write.parquet(path)
    return spark.read.schema(dim_customer.schema).parquet(path)
