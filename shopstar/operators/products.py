"""Product analytics over the line fact, the product dimension and the
catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.calendar import utc_wall_clock
from shopstar.functions.codes import normalize_code
from shopstar.functions.numeric import ratio, share
from shopstar.functions.text import sku_match_key
from shopstar.operators.asof import as_of_join
from shopstar.operators.components import connected_components
from shopstar.operators.dimensions import product_variants
from shopstar.operators.keys import previous_in_order, running_sum, top_k_per_group
from shopstar.operators.metrics import share_of_total
from shopstar.session import materialize

VARIANT = ["store_code", "product_id", "variation_id", "sku"]


def _revenue_order() -> list:
    return [
        F.col("item_revenue").desc(),
        F.col("units").desc(),
        F.col("product_id").asc(),
        F.col("variation_id").asc(),
        F.col("sku").asc(),
    ]


def top_products_per_store(mix: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_per_group(mix.select(*VARIANT, "units", "item_revenue"), ["store_code"], _revenue_order(), k)
    return top.select("store_code", F.col("rank").cast("int"), "product_id", "variation_id", "sku", "units", "item_revenue")


def abc_product_classes(mix: DataFrame, a_limit: Decimal = Decimal("0.80"), b_limit: Decimal = Decimal("0.95")) -> DataFrame:
    """A/B/C class by cumulative share of shop line revenue, in the ranking
    order of the top-products report.  The running sum is distributed, so a
    shop with a huge catalog is not ranked in one task."""
    base = mix.select(*VARIANT, "units", "item_revenue")
    cum = running_sum(base, ["store_code"], _revenue_order(), "item_revenue", "_cum")
    totals = base.groupBy("store_code").agg(F.sum("item_revenue").alias("_total"))
    joined = cum.join(F.broadcast(totals), "store_code")
    positive = F.col("_total") > 0
    before = F.col("_cum") - F.col("item_revenue")
    cls = (
        F.when(~positive, "C")
        .when(before < F.col("_total") * F.lit(a_limit), "A")
        .when(before < F.col("_total") * F.lit(b_limit), "B")
        .otherwise("C")
    )
    return joined.select(
        "store_code",
        "product_id",
        "variation_id",
        "sku",
        "item_revenue",
        F.when(positive, share("_cum", "_total", 4)).alias("cum_share"),
        cls.alias("abc_class"),
    )


def co_purchased_pairs(fact_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    support and lift.

    A pair can only reach the threshold if each product alone does, so
    products in fewer orders are pruned before pairs are formed.
    """
    baskets = fact_items.select("store_code", "order_id", "product_id").distinct()
    product_orders = baskets.groupBy("store_code", "product_id").agg(F.count(F.lit(1)).alias("n"))
    shop_orders = baskets.select("store_code", "order_id").distinct().groupBy("store_code").agg(
        F.count(F.lit(1)).alias("shop_orders")
    )
    frequent = product_orders.filter(F.col("n") >= min_orders).select("store_code", "product_id")
    kept = baskets.join(frequent, ["store_code", "product_id"], "left_semi")
    a = kept.select("store_code", "order_id", F.col("product_id").alias("product_a"))
    b = kept.select("store_code", "order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["store_code", "order_id"]).filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("store_code", "product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")).filter(
        F.col("pair_orders") >= min_orders
    )
    pa = product_orders.select("store_code", F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    pb = product_orders.select("store_code", F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    out = counted.join(pa, ["store_code", "product_a"]).join(pb, ["store_code", "product_b"]).join(
        F.broadcast(shop_orders), "store_code"
    )
    return out.select(
        "store_code",
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (F.col("pair_orders") / F.col("shop_orders")).cast("double").alias("support"),
        (F.col("pair_orders") * F.col("shop_orders") / (F.col("orders_a") * F.col("orders_b"))).cast("double").alias("lift"),
    )


def product_first_last_sale(fact_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_product = fact_items.groupBy("product_key").agg(
        F.min("order_created_utc").alias("first_sale"),
        F.max("order_created_utc").alias("last_sale"),
        F.count_distinct("date_key").alias("active_days"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("decimal(22,3)").alias("units"),
    )
    return per_product.join(dim_product.select("product_key", "store_code", "product_id", "variation_id"), "product_key").select(
        "store_code", "product_key", "product_id", "variation_id", "first_sale", "last_sale", "active_days", "lines", "units"
    )


def new_products_per_month(fact_items: DataFrame) -> DataFrame:
    """Variants by launch month (month of their first sale) with their line
    revenue in that month; built from per-variant monthly sums."""
    monthly = fact_items.groupBy(
        "store_code",
        "product_key",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
    ).agg(F.sum("line_total").alias("_revenue"))
    # A variant has one row per month, so a window over them is short.
    launch = F.min(F.struct("year", "month")).over(Window.partitionBy("product_key"))
    first_month = monthly.filter(F.col("product_key").isNotNull()).withColumn("_launch", launch).filter(
        (F.col("year") == F.col("_launch.year")) & (F.col("month") == F.col("_launch.month"))
    )
    return first_month.groupBy("store_code", "year", "month").agg(
        F.count(F.lit(1)).alias("new_variants"), F.sum("_revenue").cast("decimal(22,2)").alias("launch_revenue")
    )


def clean_category(col: str = "category"):
    return F.lower(F.regexp_replace(F.trim(F.col(col)), " +", " "))


CATALOG_KEY = ["store_code", "product_id", "variation_id"]


def _tie_order() -> list[Column]:
    """Which of several catalog rows with one time counts: the smallest, NULLs last."""
    names = ["product_name", "category", "regular_price", "sku"]
    return [column for c in names for column in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]


def _clean_category(category: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(category), " +", " "))


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """One row per catalog variant and ``updated_at`` with its attributes."""
    chosen = catalog.groupBy(*CATALOG_KEY, "updated_at").agg(F.min(F.struct(*_tie_order())).alias("c"))
    return chosen.select(*CATALOG_KEY, "updated_at", *[f"c.{c}" for c in ("sku", "product_name", "category", "regular_price")])


def realized_discount_monthly(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """How far below list price each shop sells, per month.

    A line's list price is that of the catalog version in force when it was
    ordered; later versions never count.  Lines without one are ``unpriced`` and
    stay out of both revenues.
    """
    lines = order_lines.select(*CATALOG_KEY, "order_created_utc", "quantity", "line_total")
    prices = catalog_versions(catalog.withColumn("store_code", normalize_code("store_code")))
    priced = as_of_join(
        lines, prices, CATALOG_KEY, F.col("order_created_utc"), utc_wall_clock("updated_at"), ["regular_price"]
    )
    listed = F.col("regular_price").isNotNull()
    sums = priced.groupBy("store_code", F.trunc("order_created_utc", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~listed, 1)).alias("unpriced_lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("regular_price")), F.lit(0)).cast("decimal(35,5)").alias("list_revenue"),
        F.coalesce(F.sum(F.when(listed, F.col("line_total"))), F.lit(0)).cast("decimal(22,2)").alias("line_revenue"),
    )
    # In hundredths, the list revenue has three decimal places.
    below = (F.col("list_revenue") - F.col("line_revenue")) * 100
    return sums.withColumn("discount", ratio(below, F.col("list_revenue") * 100, 4))


def product_catalog_latest(catalog: DataFrame) -> DataFrame:
    """Latest attributes per catalog variant: greatest updated_at, ties
    broken by the smallest (product_name, category, regular_price) with
    NULLs last; versions counts distinct rows."""
    c = catalog
    pick = F.struct((-F.unix_micros("updated_at")).alias("_t"), *_tie_order(), "updated_at")
    latest = c.groupBy(*CATALOG_KEY).agg(
        F.min(pick).alias("_w"),
        F.count_distinct(F.struct(*[F.col(x) for x in c.columns])).alias("versions"),
    )
    return latest.select(
        *CATALOG_KEY,
        F.col("_w.sku").alias("sku"),
        F.col("_w.product_name").alias("product_name"),
        _clean_category(F.col("_w.category")).alias("category"),
        F.col("_w.regular_price").alias("regular_price"),
        F.col("_w.updated_at").alias("updated_at"),
        "versions",
    )


def build_product_history(catalog: DataFrame) -> DataFrame:
    """The periods in which a catalog variant kept its attributes.

    ``valid_to`` is exclusive, and NULL for the attributes that still hold.
    Versions that change nothing extend a period; values that return after a
    change start a new one.  A variant's versions may span many tasks.
    """
    attributes = F.struct("sku", "product_name", "category", "regular_price")
    versions = catalog_versions(catalog).withColumn("category", _clean_category(F.col("category")))
    versions = versions.withColumn("attributes", attributes).select(*CATALOG_KEY, "updated_at", "attributes")
    # The first version of a variant has none before it, and so differs from NULL.
    followed = previous_in_order(versions, CATALOG_KEY, ["updated_at"], ["attributes"])
    starts = followed.filter(~F.col("attributes").eqNullSafe(F.col("prev_attributes"))).select(
        *CATALOG_KEY, F.col("updated_at").alias("valid_from"), "attributes"
    )
    periods = previous_in_order(starts, CATALOG_KEY, [F.col("valid_from").desc()], ["valid_from"])
    return periods.select(*CATALOG_KEY, "valid_from", F.col("prev_valid_from").alias("valid_to"), "attributes.*")


def category_revenue_mix(fact_items: DataFrame, catalog_latest: DataFrame) -> DataFrame:
    """Line revenue per shop and current catalog category.  Lines are
    summed per variant first, so the catalog join sees one row per variant."""
    per_variant = fact_items.groupBy("store_code", "product_id", "variation_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("item_revenue")
    )
    cats = catalog_latest.select("store_code", "product_id", "variation_id", "category")
    joined = per_variant.join(cats, ["store_code", "product_id", "variation_id"], "left")
    per_cat = joined.groupBy("store_code", "category").agg(
        F.sum("units").cast("decimal(22,3)").alias("units"), F.sum("item_revenue").cast("decimal(22,2)").alias("item_revenue")
    )
    return share_of_total(per_cat, {"item_revenue": "pct_store_item_revenue"}, ["store_code"], bounded_groups=True).select(
        "store_code", "category", "units", "item_revenue", "pct_store_item_revenue"
    )


def sku_spelling_variants(stg_items: DataFrame) -> DataFrame:
    """Raw sku spellings that the product dimension merges into one variant."""
    lines = product_variants(stg_items)
    group = ["store_code", "product_id", "variation_id", "_k"]
    per_spelling = lines.groupBy(*VARIANT).agg(F.count(F.lit(1)).alias("lines")).withColumn("_k", sku_match_key("sku"))
    groups = per_spelling.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_spellings"), F.min("sku").alias("canonical")
    ).filter(F.col("_spellings") > 1)
    return per_spelling.join(groups, group).select(
        "store_code", "product_id", "variation_id", "canonical", F.col("sku").alias("spelling"), "lines"
    )


def cross_store_sku_groups(dim_product: DataFrame) -> DataFrame:
    """Connected components of variants linked by (shop, product_id) or by
    a non-empty sku equal after trimming and ignoring case, taken to closure.

    Variants of one product or one sku are each linked to the smallest of them.
    """
    nodes = dim_product.select("product_key", "store_code", "product_id", "sku")
    sku = F.lower(F.trim("sku"))
    product = F.concat(F.lit("p|"), F.col("store_code"), F.lit("|"), F.col("product_id").cast("string"))
    shared = nodes.select("product_key", product.alias("by")).unionByName(
        nodes.filter(sku != "").select("product_key", F.concat(F.lit("s|"), sku).alias("by"))
    )
    shared = materialize(shared)
    smallest = shared.groupBy("by").agg(F.min("product_key").alias("first_key"))
    links = shared.join(smallest, "by").select("product_key", "first_key")
    components = connected_components(links, "product_key", "first_key")
    labels = components.select(F.col("node").alias("product_key"), F.col("component").alias("label"))
    grouped = nodes.join(labels, "product_key")
    stats = grouped.groupBy("label").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_distinct("store_code").alias("group_stores")
    )
    return grouped.join(stats, "label").select(
        "product_key", "store_code", "product_id", "sku", F.col("label").alias("group_id"), "group_size", "group_stores"
    )


def approx_line_total_quantiles(fact_items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of line revenue per shop from mergeable quantile
    sketches (rank error about 1/accuracy); line counts exact."""
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    agg = fact_items.groupBy("store_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select(
        "store_code",
        "lines",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_heavy_products(fact_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Variants on at least ``min_share`` of a shop's lines.

    Per-variant line counts come from one aggregation whose partial
    (map-side) counts keep the shuffle to one row per variant and mapper, so
    the reported counts are exact -- inside any error bound.
    """
    per_variant = fact_items.groupBy("store_code", "product_key").agg(F.count(F.lit(1)).alias("lines_est"))
    per_shop = fact_items.groupBy("store_code").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.join(F.broadcast(per_shop), "store_code")
        .filter(F.col("lines_est") >= F.col("_n") * F.lit(min_share))
        .select("store_code", "product_key", "lines_est")
    )
