"""What staging held after each refresh, worked out from the extract logs at once.

A refresh loads one batch.  Each version of an order or line holds from the
refresh that loaded it until the next one that brings another version of the same
key.  A rejected version also ends the one before, as staging looks at the
latest version only.  With these periods, the state after any refresh, and what
changed between two, need no refresh to be run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators import staging
from shopstar.schemas import ITEM_COLUMNS, ITEM_KEY, ORDER_COLUMNS, ORDER_KEY

PERIOD = ["valid_from", "valid_to"]


def _versions(extract: DataFrame, key: Sequence[str], columns: Sequence[str], rules: list[tuple[str, Column]]) -> DataFrame:
    rows = staging.normalize_codes(extract)
    whole = F.struct(*[F.col(c) for c in rows.columns])
    loads = rows.groupBy(*key, "loaded_at").agg(F.max(whole).alias("latest"), F.min(whole).alias("_lowest"))
    judged = loads.withColumn("conflict", ~F.col("latest").eqNullSafe(F.col("_lowest"))).withColumn("reasons", staging.reasons_of(rules))
    known = (*key, "loaded_at")
    return judged.select(*known, *[F.col(f"latest.{c}").alias(c) for c in columns if c not in known], "reasons")


def order_versions(order_extract: DataFrame) -> DataFrame:
    """One row per order and load, with the reasons against it (whether its
    shop is known comes later)."""
    return _versions(order_extract, ORDER_KEY, ORDER_COLUMNS, staging.order_rules())


def item_versions(item_extract: DataFrame) -> DataFrame:
    """One row per line and load, with the reasons against it (whether its
    order is staged comes later)."""
    return _versions(item_extract, ITEM_KEY, ITEM_COLUMNS, staging.item_rules())


def accepted_periods(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Accepted versions with the refreshes during which they hold: from
    ``valid_from`` until before ``valid_to`` (NULL: still)."""
    # One row per key and refresh, so the window of a key stays short.
    following = F.lead("loaded_at").over(Window.partitionBy(*key).orderBy("loaded_at"))
    periods = versions.withColumns({"valid_from": F.col("loaded_at"), "valid_to": following})
    return periods.filter(F.size("reasons") == 0).drop("reasons")


def is_valid(start: Column, end: Column) -> Column:
    return end.isNull() | (start < end)


def changes(periods: DataFrame, key: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """What each refresh did to the rows of a table, given the periods in which
    they hold: ``refreshed_at``, ``change`` (inserted, changed or removed) and
    the row, for a removed one the last.  Periods of a key don't overlap."""
    in_order = Window.partitionBy(*key).orderBy("valid_from")
    values = F.struct(*compared)
    row = F.struct(*[c for c in periods.columns if c not in PERIOD])
    beside = periods.select(
        *PERIOD,
        row.alias("row"),
        values.alias("values"),
        F.lag("valid_to").over(in_order).alias("before_to"),
        F.lag(values).over(in_order).alias("before"),
        F.lead("valid_from").over(in_order).alias("next_from"),
    )
    goes_on = F.col("before_to").eqNullSafe(F.col("valid_from"))
    start = F.when(~goes_on, "inserted").when(~F.col("values").eqNullSafe(F.col("before")), "changed")
    # A NULL end means that the row is still there.
    end = F.when(F.col("valid_to").isNotNull() & ~F.col("next_from").eqNullSafe(F.col("valid_to")), "removed")
    steps = F.array(
        F.struct(F.col("valid_from").alias("refreshed_at"), start.alias("change")),
        F.struct(F.col("valid_to").alias("refreshed_at"), end.alias("change")),
    )
    return beside.select(F.explode(steps).alias("s"), "row").filter("s.change IS NOT NULL").select("s.*", "row.*")


def kpi_restatements(order_extract: DataFrame, store_codes: DataFrame) -> DataFrame:
    """Each refresh's revisions of monthly figures that were already published.

    An accepted version adds its order when its period begins and takes it away
    when it ends.  Summed per shop, month and refresh and then in order of
    refresh, these steps give the figures before and after each refresh.
    """
    periods = accepted_periods(order_versions(order_extract), ORDER_KEY).join(F.broadcast(store_codes), "store_code", "left_semi")

    def step(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("loaded_at"), F.lit(sign).alias("orders"), (F.col("net_revenue") * sign).alias("net_revenue"))

    steps = periods.select(
        "store_code",
        F.trunc("order_created_utc", "month").alias("order_month"),
        F.explode(F.array(step("valid_from", 1), step("valid_to", -1))).alias("s"),
    ).filter("s.loaded_at IS NOT NULL")
    month = ["store_code", "order_month"]
    moved = (
        steps.groupBy(*month, "s.loaded_at")
        .agg(F.sum("s.orders").alias("orders"), F.sum("s.net_revenue").alias("net_revenue"))
        .filter("orders <> 0 OR net_revenue <> 0")
    )
    # At most one row per refresh in each month.
    so_far = Window.partitionBy(*month).orderBy("loaded_at")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    after = moved.select(*month, "loaded_at", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "net_revenue")])
    figures = after.select(
        *month,
        "loaded_at",
        F.lag("orders", 1, 0).over(so_far).cast("long").alias("orders_before"),
        F.col("orders").cast("long").alias("orders"),
        F.coalesce(F.lag("net_revenue").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("net_revenue_before"),
        F.col("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        (F.max("orders").over(earlier) > 0).alias("published"),
    )
    return figures.filter("published").drop("published")
