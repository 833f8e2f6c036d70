"""Customer analytics over staged orders.

A customer is (store_code, customer_key); guest orders (NULL key) are left
out unless a report counts them as guests.  No customer key reaches any
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.calendar import months_between_dates
from shopstar.functions.codes import canonical_status
from shopstar.functions.numeric import ratio
from shopstar.operators.keys import previous_in_order, top_k_by_count

CUSTOMER = ["store_code", "customer_key"]


def _known_customers(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.filter(F.col("customer_key").isNotNull())


def customer_order_frequency(stg_orders: DataFrame) -> DataFrame:
    per_customer = _known_customers(stg_orders).groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("_revenue")
    )
    return per_customer.groupBy("store_code", "orders").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast("decimal(22,2)").alias("net_revenue")
    )


def monthly_cohort_retention(stg_orders: DataFrame) -> DataFrame:
    orders = _known_customers(stg_orders).select(*CUSTOMER, F.trunc(F.to_date("order_created_utc"), "month").alias("m"))
    active = orders.distinct()
    cohort = active.groupBy(*CUSTOMER).agg(F.min("m").alias("cohort_month"))
    sized = cohort.groupBy("store_code", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = active.join(cohort, CUSTOMER).withColumn("months_since", months_between_dates(F.col("cohort_month"), F.col("m")))
    counts = since.groupBy("store_code", "cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sized, ["store_code", "cohort_month"])
    return out.select(
        "store_code",
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio(F.col("active_customers").cast("decimal(20,0)"), "cohort_size", 4).alias("retention"),
    )


def new_vs_returning_monthly(stg_orders: DataFrame) -> DataFrame:
    first = _known_customers(stg_orders).groupBy(*CUSTOMER).agg(
        F.min(F.struct("order_created_utc", "order_id")).alias("_first")
    )
    tagged = stg_orders.join(first, CUSTOMER, "left")
    is_first = (F.col("_first.order_created_utc") == F.col("order_created_utc")) & (F.col("_first.order_id") == F.col("order_id"))
    segment = F.when(F.col("customer_key").isNull(), "guest").when(is_first, "new").otherwise("returning")
    return tagged.groupBy(
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
        segment.alias("segment"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        F.count_distinct("customer_key").alias("customers"),
    )


def repeat_purchase_interval(stg_orders: DataFrame) -> DataFrame:
    """Gaps in whole days between consecutive orders of each customer; per
    shop their count, mean and lower median.  The median comes from a
    histogram of gap lengths (bounded by the calendar span), so no shop's
    gaps are ever gathered in one place."""
    orders = _known_customers(stg_orders).select(
        *CUSTOMER, "order_created_utc", "order_id", F.to_date("order_created_utc").alias("d")
    )
    with_prev = previous_in_order(orders, CUSTOMER, [F.col("order_created_utc"), F.col("order_id")], ["d"])
    gaps = with_prev.filter(F.col("prev_d").isNotNull()).select(
        "store_code", "customer_key", F.datediff("d", "prev_d").alias("gap_days")
    )
    hist = gaps.groupBy("store_code", "gap_days").agg(F.count(F.lit(1)).alias("n"))
    per_store = hist.groupBy("store_code").agg(
        F.sum("n").cast("long").alias("gaps"),
        (F.sum(F.col("gap_days") * F.col("n")) / F.sum("n")).cast("double").alias("mean_gap_days"),
    )
    upto = Window.partitionBy("store_code").orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("n").over(upto)).join(per_store.select("store_code", "gaps"), "store_code")
    median = cum.filter(F.col("_cum") >= F.floor((F.col("gaps") + 1) / 2)).groupBy("store_code").agg(
        F.min("gap_days").cast("int").alias("median_gap_days")
    )
    repeaters = gaps.select(*CUSTOMER).distinct().groupBy("store_code").agg(F.count(F.lit(1)).alias("repeat_customers"))
    return per_store.join(repeaters, "store_code").join(median, "store_code").select(
        "store_code", "gaps", "repeat_customers", "mean_gap_days", "median_gap_days"
    )


def approx_distinct_customers_monthly(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per shop and month
    (fixed-size sketches merge map-side); order counts are exact."""
    known = _known_customers(stg_orders)
    return known.groupBy(
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_key", rsd).cast("long").alias("customers_est"),
    )


def hashed_customer_keys(stg_orders: DataFrame) -> DataFrame:
    """SHA-256 of 'store_code:customer_key' per staged order; the same token
    in two shops hashes differently."""
    digest = F.sha2(F.concat_ws(":", "store_code", "customer_key"), 256)
    return stg_orders.select(
        "store_code", "order_id", F.when(F.col("customer_key").isNotNull(), digest).alias("customer_hash")
    )


def build_dim_customer(stg_orders: DataFrame) -> DataFrame:
    """One row per shop and hashed customer with the span, number and revenue
    of their orders.  Guest orders belong to nobody."""
    hashed = F.sha2(F.concat_ws(":", "store_code", "customer_key"), 256)
    # Hashed after grouping: once per customer, not once per order.
    return (
        _known_customers(stg_orders)
        .groupBy(*CUSTOMER)
        .agg(
            F.min("order_created_utc").alias("first_order_utc"),
            F.max("order_created_utc").alias("last_order_utc"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if(canonical_status("status_raw") == "paid").alias("paid_orders"),
            F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        )
        .withColumn("customer_hash", hashed)
        .select("store_code", "customer_hash", "first_order_utc", "last_order_utc", "orders", "paid_orders", "net_revenue")
    )


def sample_orders_for_audit(stg_orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) orders per shop, uniformly without
    replacement, reproducible per seed.

    Each order gets a seeded hash as its random rank; the sample is the
    per-shop top of that rank, cut with the salted top-k so a large shop is
    not ranked in one task.
    """
    ranked = stg_orders.withColumn("_u", F.xxhash64(F.lit(seed), "store_code", "order_id"))
    sizes = stg_orders.groupBy("store_code").agg(F.ceil(F.count(F.lit(1)) * F.lit(fraction)).cast("long").alias("_k"))
    picked = top_k_by_count(ranked, ["store_code"], [F.col("_u"), F.col("order_id")], sizes, "_k")
    return picked.select("store_code", "order_id", "order_created_utc", "status_raw", "net_revenue")
