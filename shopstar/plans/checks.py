"""Data checks of the star of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import checks, metrics
from shopstar.operators.table_checks import Duplicates, Missing, Negative, Orphans, run_table_checks
from shopstar.plans.warehouse import Warehouse
from shopstar.sources.extracts import read_table

SALES_PARENTS = {
    "o_custkey": ("orders", "customer", "c_custkey"),
    "l_orderkey": ("lineitem", "orders", "o_orderkey"),
    "l_partkey": ("lineitem", "part", "p_partkey"),
    "l_suppkey": ("lineitem", "supplier", "s_suppkey"),
    "c_nationkey": ("customer", "nation", "n_nationkey"),
    "s_nationkey": ("supplier", "nation", "n_nationkey"),
}
SALES_MEASURES = {"o_totalprice": "orders", "l_quantity": "lineitem", "l_extendedprice": "lineitem"}
#: The checks of a sales schema: customers, orders, their lines, parts and suppliers.
SALES_CHECKS = [
    Duplicates("dup_orders", "orders", ("o_orderkey",)),
    Duplicates("dup_lineitem", "lineitem", ("l_orderkey", "l_linenumber")),
    *[Orphans(f"orphan_{c}", table, c, parent, key) for c, (table, parent, key) in SALES_PARENTS.items()],
    *[kind(f"{short}_{c}", table, c) for c, table in SALES_MEASURES.items() for short, kind in (("null", Missing), ("neg", Negative))],
]


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen checks with observed value, expectation and pass flag."""
    w = Warehouse.from_folder(spark, folder, materialize_shared=True)
    summary = metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.fact_order_items)
    return checks.run_checks(w.dim_store, w.dim_date, w.dim_product, w.fact_orders, w.fact_order_items, summary)


def reconcile_kpis(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    summary = metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.order_lines)
    return checks.reconcile_kpis(w.fact_orders, summary)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return checks.date_coverage(w.dim_date, w.fact_orders)


def check_supplied_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates, orphans, missing and negative measures of a sales schema."""
    names = ("customer", "supplier", "part", "orders", "lineitem", "nation")
    return run_table_checks({name: read_table(spark, folder, name) for name in names}, SALES_CHECKS)
