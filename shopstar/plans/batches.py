"""Whole refreshes with one more batch, from CSV files or the shops' databases.

The batch joins the extract logs as the newest one, so repeats, newer versions,
conflicts and rejects follow the rules of every refresh.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.codes import normalize_code
from shopstar.operators import metrics
from shopstar.plans import refresh
from shopstar.plans.shop_databases import extract_store_items, extract_store_orders
from shopstar.schemas import ITEM_KEY, ORDER_KEY
from shopstar.session import materialize, scratch_path
from shopstar.sources import csv_lines, sinks
from shopstar.sources.extracts import Extracts


@dataclass(frozen=True)
class WithBatch(Extracts):
    """The extract logs with one batch more, loaded a day after the last."""

    orders: DataFrame
    items: DataFrame

    @property
    def loaded_at(self) -> _dt.datetime:
        logs = [Extracts(self.spark, self.folder).table(t).agg(F.max("loaded_at").alias("t")) for t in ("order_extract", "item_extract")]
        last = logs[0].unionAll(logs[1]).agg(F.max("t")).first()[0]
        return (last or _dt.datetime(1970, 1, 1)) + _dt.timedelta(days=1)

    def _with(self, log: DataFrame, batch: DataFrame) -> DataFrame:
        known = [F.col(c).cast(log.schema[c].dataType).alias(c) for c in batch.columns if c in log.columns]
        return log.unionByName(batch.select(*known, F.lit(self.loaded_at).alias("loaded_at")), allowMissingColumns=True)

    @property
    def order_extract(self) -> DataFrame:
        return self._with(super().order_extract, self.orders)

    @property
    def item_extract(self) -> DataFrame:
        return self._with(super().item_extract, self.items)


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and units per shop of the published warehouse."""
    orders, lines = (sinks.read_published(spark, root, t) for t in ("fact_orders", "fact_order_items"))
    return metrics.order_totals(orders, ["store_code"]).join(metrics.item_totals(lines, ["store_code"]), "store_code", "full")


def _filled(column: str, kind: str, name: str | None = None):
    return F.coalesce(column, F.lit(0)).cast(kind).alias(name or column)


def monthly_csv_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the CSV export files of ``folder`` as the next batch, refresh the
    warehouse, and compare each shop's totals with those before.

    Where ``root`` holds no published warehouse yet, the batches before this one
    are refreshed first.  Rejected lines are written with their reasons.
    """
    root = root or scratch_path(spark, "warehouse")
    if sinks.current_version(spark, root) is None:
        refresh.refresh(spark, Extracts(spark, folder), root)
    before = sinks.current_version(spark, root)
    lines = Extracts(spark, folder).csv_lines
    orders = csv_lines.read_order_csv(lines)
    accepted = materialize(orders.accepted, "csv-orders")
    items = csv_lines.read_item_csv(lines, accepted)
    # Without their text, which may hold personal data.
    rejected = {"quarantine_csv_lines": orders.rejected.unionByName(items.rejected).drop("line")}
    batch = WithBatch(spark, folder, accepted, materialize(items.accepted, "csv-lines"))
    sinks.write_version(rejected, root, before + 1)
    old = store_totals(spark, root).toDF("store_code", "orders_before", "net_revenue_before", "units_before", "item_revenue_before")
    known = sinks.read_published(spark, root, "stg_orders").select(*ORDER_KEY)
    refresh.refresh(spark, batch, root)
    added = sinks.read_published(spark, root, "stg_orders").join(known, list(ORDER_KEY), "left_anti")
    stores = sinks.read_published(spark, root, "dim_store").select("store_code")
    all_ = stores.join(old, "store_code", "left").join(store_totals(spark, root), "store_code", "left")
    all_ = all_.join(added.groupBy("store_code").agg(F.count(F.lit(1)).alias("orders_added")), "store_code", "left")
    return all_.select(
        "store_code",
        *[_filled(c, "long") for c in ("orders_before", "orders", "orders_added")],
        *[_filled(c, "decimal(22,2)") for c in ("net_revenue_before", "net_revenue")],
        *[_filled(c, "decimal(22,3)") for c in ("units_before", "units")],
    )


def refresh_from_shop_databases(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the content of the shops' databases as the next batch, refresh the
    warehouse, and account for every extracted order and line."""
    root = root or scratch_path(spark, "warehouse")
    extracted = {
        "orders": materialize(extract_store_orders(spark, folder), "shop-orders"),
        "lines": materialize(extract_store_items(spark, folder), "shop-lines"),
    }
    batch = WithBatch(spark, folder, extracted["orders"], extracted["lines"])
    refresh.refresh(spark, batch, root)
    stores = sinks.read_published(spark, root, "dim_store").select("store_code")
    sums = {"orders": ("fact_orders", ORDER_KEY, "net_revenue"), "lines": ("fact_order_items", ITEM_KEY, "line_total")}
    for kind, (table, key, amount) in sums.items():
        # Of one batch, a key's row is either loaded or rejected.
        facts = sinks.read_published(spark, root, table).filter(F.col("loaded_at") == F.lit(batch.loaded_at))
        loaded = facts.select(*key, F.col(amount).alias("_amount"), F.lit(1).alias("_loaded"))
        rows = extracted[kind].select(normalize_code("store_code").alias("store_code"), key[1]).join(loaded, list(key), "left")
        counts = rows.groupBy("store_code").agg(
            F.count(F.lit(1)).alias(f"{kind}_extracted"), F.count("_loaded").alias(f"{kind}_loaded"), F.sum("_amount").alias(f"{kind}_sum")
        )
        stores = stores.join(counts, "store_code", "left").fillna(0)
        stores = stores.withColumn(f"{kind}_rejected", F.col(f"{kind}_extracted") - F.col(f"{kind}_loaded"))
    counts = ("extracted", "loaded", "rejected")
    return stores.select(
        "store_code",
        *[f"orders_{c}" for c in counts],
        _filled("orders_sum", "decimal(22,2)", "net_revenue"),
        *[f"lines_{c}" for c in counts],
        _filled("lines_sum", "decimal(22,2)", "item_revenue"),
    )
