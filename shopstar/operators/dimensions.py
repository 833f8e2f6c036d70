"""Shop, calendar and product dimensions."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.calendar import iso_calendar_columns
from shopstar.functions.codes import normalize_code
from shopstar.functions.text import sku_match_key
from shopstar.operators.keys import assign_surrogate_keys
from shopstar.schemas import DATE_COLUMNS, PRODUCT_COLUMNS, STORE_ATTRIBUTES, STORE_COLUMNS, STORE_DEFAULTS, STORE_WIDTHS


@dataclass(frozen=True)
class StoreDimension:
    dim_store: DataFrame
    rejected: DataFrame


def conform_store_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shop master rows into accepted and rejected (with reasons).

    Codes are trimmed and upper-cased; exact repeats count once; a batch that
    lists a code twice with different values loses both rows; over-long
    values are rejected.  The feed is a bounded master table, so a window per
    (batch, code) is cheap; the whole feed is processed in one partition.
    """
    # One shuffle into a single partition: every later window and aggregate
    # over the (bounded) shop feed then runs without another exchange.
    normalized = feed.repartition(1).withColumn("store_code", normalize_code("store_code")).dropDuplicates()
    per_batch_code = Window.partitionBy("batch_at", "store_code")
    counted = normalized.withColumn("_versions", F.count(F.lit(1)).over(per_batch_code))
    checks = [F.when(F.col("_versions") > 1, F.lit("duplicate_in_batch"))]
    for name, width in STORE_WIDTHS.items():
        reason = "too_long_code" if name == "store_code" else "too_long"
        checks.append(F.when(F.coalesce(F.length(name) > width, F.lit(False)), F.lit(reason)))
    judged = counted.withColumn("reasons", F.array_distinct(F.array_compact(F.array(*checks)))).drop("_versions")
    accepted = judged.filter(F.size("reasons") == 0).drop("reasons")
    rejected = judged.filter(F.size("reasons") > 0)
    return accepted, rejected


def shop_history(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The shop dimension's row of each shop after each of its accepted batches,
    with the batch's time as ``at``.

    A batch's row sets all attributes of its code.  Known shops (in
    ``existing``) keep their key and ``created_at``; new codes are numbered after
    them by first accepted ``batch_at``, then code.  ``updated_at`` is the latest
    batch that changed an attribute.
    """
    rows = accepted.select(
        "store_code",
        F.col("batch_at").alias("at"),
        *[
            F.coalesce(F.col(a), F.lit(STORE_DEFAULTS[a])).alias(a) if a in STORE_DEFAULTS else F.col(a)
            for a in STORE_ATTRIBUTES
        ],
        F.lit(None).cast("int").alias("known_key"),
        F.lit(None).cast("timestamp").alias("known_created_at"),
    )
    if existing is not None:
        rows = existing.select(
            "store_code",
            F.col("updated_at").alias("at"),
            *STORE_ATTRIBUTES,
            F.col("store_key").cast("int").alias("known_key"),
            F.col("created_at").alias("known_created_at"),
        ).unionByName(rows)
    attrs = F.struct(*STORE_ATTRIBUTES)
    of_code = Window.partitionBy("store_code")
    in_order = of_code.orderBy("at")
    history = rows.withColumn("_prev", F.lag(attrs).over(in_order)).withColumns(
        {
            "_changed_at": F.when(F.col("_prev").isNotNull() & ~attrs.eqNullSafe(F.col("_prev")), F.col("at")),
            "known_key": F.max("known_key").over(of_code),
            "created_at": F.coalesce(F.max("known_created_at").over(of_code), F.min("at").over(of_code)),
        }
    )
    history = history.withColumn("updated_at", F.coalesce(F.max("_changed_at").over(in_order), F.col("created_at")))
    # The shop list is a small, bounded master table, so one ordered window over it is cheap.
    max_known = F.coalesce(F.max("known_key").over(Window.partitionBy(F.lit(1))), F.lit(0))
    new_rank = F.dense_rank().over(Window.partitionBy(F.col("known_key").isNull()).orderBy("created_at", "store_code"))
    keyed = history.withColumn("_max_known", max_known).withColumn("_rank", new_rank)
    key = F.coalesce(F.col("known_key"), F.col("_max_known") + F.col("_rank")).cast("int")
    return keyed.withColumn("store_key", key).select("at", *STORE_COLUMNS)


def upsert_dim_store(feed: DataFrame, existing: DataFrame | None = None) -> StoreDimension:
    """Apply shop master batches in ``batch_at`` order (see ``shop_history``).
    Codes absent from a batch keep their values."""
    accepted, rejected = conform_store_feed(feed)
    newest = shop_history(accepted, existing).groupBy("store_code").agg(F.max_by(F.struct(*STORE_COLUMNS), "at").alias("s"))
    return StoreDimension(newest.select("s.*"), rejected)


def build_dim_date(stg_orders: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row per day from the first to the last order date, inclusive."""
    stamp = F.lit(as_of) if as_of is not None else F.current_timestamp()
    bounds = stg_orders.agg(
        F.min(F.to_date("order_created_utc")).alias("lo"),
        F.max(F.to_date("order_created_utc")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cols = iso_calendar_columns("date")
    return days.select(*[cols[c].alias(c) for c in DATE_COLUMNS if c != "created_at"], stamp.cast("timestamp").alias("created_at"))


def product_variants(stg_items: DataFrame) -> DataFrame:
    """Line columns with the variant defaults: variation 0 and empty sku."""
    return stg_items.withColumn("variation_id", F.coalesce("variation_id", F.lit(0).cast("long"))).withColumn(
        "sku", F.coalesce("sku", F.lit(""))
    )


def spelled_variants(stg_items: DataFrame) -> DataFrame:
    """The distinct variants on lines with every spelling of their stock code.

    Matching spellings is slow, so it is done on these, not on every line."""
    return product_variants(stg_items).select("store_code", "product_id", "variation_id", "sku").distinct()


def build_dim_product(stg_items: DataFrame, dim_store: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row per distinct shop product variant seen on staged lines.

    Stock codes equal up to case, accents and trailing spaces are one
    variant, spelled by its byte-wise smallest spelling.  Keys run from 1 in
    (store_key, product_id, variation_id, sku) order.
    """
    stamp = F.lit(as_of) if as_of is not None else F.current_timestamp()
    spelled = spelled_variants(stg_items).join(F.broadcast(dim_store.select("store_code", "store_key")), "store_code")
    variants = spelled.groupBy("store_key", "store_code", "product_id", "variation_id", sku_match_key("sku").alias("_sku_key")).agg(
        F.min("sku").alias("sku")
    )
    keyed = assign_surrogate_keys(
        variants.drop("_sku_key"),
        [F.col("store_key"), F.col("product_id"), F.col("variation_id"), F.col("sku")],
        "product_key",
    )
    return keyed.select(
        *[c for c in PRODUCT_COLUMNS if c not in ("created_at", "updated_at")],
        stamp.cast("timestamp").alias("created_at"),
        stamp.cast("timestamp").alias("updated_at"),
    )
