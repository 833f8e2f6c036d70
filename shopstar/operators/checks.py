"""Data checks of a refreshed star.

Each check reduces a table to one small row; nothing row-level reaches the
Spark driver.  ``table_checks`` has the same checks for any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_coverage(dim_date: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Calendar range against the range of order dates (end points only).
    Either table empty: all four dates NULL and FAIL."""
    dims = dim_date.agg(F.min("date").alias("dim_min_date"), F.max("date").alias("dim_max_date"))
    order_dates = F.to_date("order_created_utc")
    facts = fact_orders.agg(F.min(order_dates).alias("fact_min_date"), F.max(order_dates).alias("fact_max_date"))
    both = dims.crossJoin(facts)
    empty = F.col("dim_min_date").isNull() | F.col("fact_min_date").isNull()
    cols = ["dim_min_date", "dim_max_date", "fact_min_date", "fact_max_date"]
    ok = (F.col("dim_min_date") <= F.col("fact_min_date")) & (F.col("dim_max_date") >= F.col("fact_max_date"))
    return both.select(
        *[F.when(empty, F.lit(None).cast("date")).otherwise(F.col(c)).alias(c) for c in cols],
        F.when(empty, "FAIL").when(ok, "OK").otherwise("FAIL").alias("coverage_status"),
    )


def reconcile_kpis(fact_orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Order count and revenue of the fact against a store summary, per shop
    present in both (inner joins); differences are fact minus summary."""
    fact = fact_orders.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("orders_fact"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue_fact")
    )
    view = summary.select(
        "store_code",
        F.col("orders").cast("long").alias("orders_view"),
        F.col("net_revenue").cast("decimal(22,2)").alias("net_revenue_view"),
    )
    return (
        fact.join(view, "store_code")
        .select(
            "store_code",
            "orders_fact",
            "net_revenue_fact",
            "orders_view",
            "net_revenue_view",
            (F.col("orders_fact") - F.col("orders_view")).alias("diff_orders"),
            F.round(F.col("net_revenue_fact") - F.col("net_revenue_view"), 2).cast("decimal(23,2)").alias("diff_net_revenue"),
        )
        .orderBy("store_code")
    )


def _flag(df: DataFrame, parent: DataFrame, key: str, flag: str, broadcast_parent: bool) -> DataFrame:
    marks = parent.select(key).distinct().withColumn(flag, F.lit(True))
    if broadcast_parent:
        marks = F.broadcast(marks)
    return df.join(marks, key, "left")


def _orphans(flag: str) -> Column:
    return F.sum(F.when(F.col(flag).isNull(), 1).otherwise(0)).cast("long")


def run_checks(
    dim_store: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    fact_orders: DataFrame,
    fact_items: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """The thirteen warehouse checks as one report:
    (family, check_name, observed, expected, passed).

    Each table is scanned once: one aggregation per fact computes its
    duplicate count, sanity counts and orphan counts (shop and calendar keys
    are looked up in broadcast dimensions, product keys through a shuffle
    join).  A NULL sanity count (empty table) passes.
    """
    stores = dim_store.agg((F.count(F.lit(1)) - F.count_distinct("store_code")).alias("dup_store_code"))
    dates = dim_date.agg(
        (F.count(F.lit(1)) - F.count_distinct("date_key")).alias("dup_date_key"),
        F.min("date").alias("_dim_min"),
        F.max("date").alias("_dim_max"),
    )
    o = _flag(_flag(fact_orders, dim_store, "store_key", "_store", True), dim_date, "date_key", "_date", True)
    order_dates = F.to_date("order_created_utc")
    orders = o.agg(
        (F.count(F.lit(1)) - F.count_distinct("store_key", "order_id")).alias("dup_fact_orders"),
        _orphans("_store").alias("orphan_fact_orders_store"),
        _orphans("_date").alias("orphan_fact_orders_date"),
        F.sum(F.when(F.col("net_revenue").isNull(), 1).otherwise(0)).cast("long").alias("null_net_revenue"),
        F.sum(F.when(F.col("net_revenue") < 0, 1).otherwise(0)).cast("long").alias("neg_net_revenue"),
        F.min(order_dates).alias("_fact_min"),
        F.max(order_dates).alias("_fact_max"),
    )
    i = _flag(
        _flag(_flag(fact_items, dim_store, "store_key", "_store", True), dim_date, "date_key", "_date", True),
        dim_product,
        "product_key",
        "_product",
        False,
    )
    items = i.agg(
        (F.count(F.lit(1)) - F.count_distinct("store_key", "order_item_id")).alias("dup_fact_items"),
        _orphans("_store").alias("orphan_fact_items_store"),
        _orphans("_date").alias("orphan_fact_items_date"),
        _orphans("_product").alias("orphan_fact_items_product"),
        F.sum(F.when(F.col("quantity").isNull(), 1).otherwise(0)).cast("long").alias("null_qty"),
        F.sum(F.when(F.col("quantity") < 0, 1).otherwise(0)).cast("long").alias("neg_qty"),
        F.sum(F.when(F.col("line_total").isNull(), 1).otherwise(0)).cast("long").alias("null_line_total"),
        F.sum(F.when(F.col("line_total") < 0, 1).otherwise(0)).cast("long").alias("neg_line_total"),
    )
    recon = reconcile_kpis(fact_orders, summary).agg(
        F.max(F.abs("diff_orders")).alias("diff_orders"), F.max(F.abs("diff_net_revenue")).alias("diff_net_revenue")
    )
    both = stores.crossJoin(dates).crossJoin(F.broadcast(orders)).crossJoin(F.broadcast(items)).crossJoin(F.broadcast(recon))
    empty = F.col("_dim_min").isNull() | F.col("_fact_min").isNull()
    covered = (F.col("_dim_min") <= F.col("_fact_min")) & (F.col("_dim_max") >= F.col("_fact_max"))
    both = both.withColumn("coverage_status", F.when(empty, "FAIL").when(covered, "OK").otherwise("FAIL"))
    entries = []
    for family, names in CHECKS:
        for name in names:
            observed = F.col(name).cast("string")
            if name == "coverage_status":
                expected, passed = "OK", F.coalesce(observed == F.lit("OK"), F.lit(False))
            else:
                expected, passed = "0", F.coalesce(F.col(name).cast("decimal(38,6)") == F.lit(0), F.lit(True))
            entries.append(
                F.struct(
                    F.lit(family).alias("family"),
                    F.lit(name).alias("check_name"),
                    observed.alias("observed"),
                    F.lit(expected).alias("expected"),
                    passed.alias("passed"),
                )
            )
    return both.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


# Check names by family, in report order.
CHECKS = (
    ("uniqueness", ("dup_store_code", "dup_date_key", "dup_fact_orders", "dup_fact_items")),
    (
        "orphans",
        (
            "orphan_fact_orders_store",
            "orphan_fact_orders_date",
            "orphan_fact_items_store",
            "orphan_fact_items_date",
            "orphan_fact_items_product",
        ),
    ),
    ("sanity", ("null_net_revenue", "neg_net_revenue", "null_qty", "neg_qty", "null_line_total", "neg_line_total")),
    ("coverage", ("coverage_status",)),
    ("reconciliation", ("diff_orders", "diff_net_revenue")),
)
