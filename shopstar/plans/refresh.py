"""Full refresh, checked swap, BI publishing and CSV export.

Every job writes below a root folder it is given; without one it takes a new
folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import checks, dimensions, facts, metrics, staging
from shopstar.schemas import ITEM_KEY, ORDER_KEY
from shopstar.session import materialize, scratch_path
from shopstar.sources import sinks
from shopstar.sources.csv_lines import ITEM_CSV_COLUMNS, ORDER_CSV_COLUMNS
from shopstar.sources.extracts import Extracts
from shopstar.sources.tables import declaration_report, empty_table
from shopstar.plans import kpi_views
from shopstar.plans.warehouse import Warehouse

WAREHOUSE_TABLES = (
    "stg_orders",
    "stg_order_items",
    "dim_store",
    "dim_date",
    "dim_product",
    "fact_orders",
    "fact_order_items",
)
# Returns and refunds are negative in valid data: reported, but no reason to keep readers on old tables.
REPORTED_ONLY = ("neg_net_revenue", "neg_qty", "neg_line_total")


def refresh_as_of(extracts: Extracts) -> _dt.datetime:
    """The refresh's as-of time: the latest extract load, so a rerun on the
    same input stamps the same value."""
    row = extracts.order_extract.agg(F.max("loaded_at").alias("t")).first()
    return row["t"] if row and row["t"] is not None else _dt.datetime(1970, 1, 1)


@dataclass
class RefreshResult:
    root: str
    version: int
    published: bool
    counts: DataFrame
    check_report: DataFrame


def _write_read(spark: SparkSession, df: DataFrame, root: str, version: int, name: str) -> DataFrame:
    sinks.write_version({name: df}, root, version)
    return sinks.read_version(spark, root, version, name)


def build_version(spark: SparkSession, extracts: Extracts, root: str, as_of: _dt.datetime | None = None) -> tuple[int, dict[str, DataFrame], DataFrame]:
    """Write staging, quarantine, dimensions, facts and the check report of
    a new, unpublished version; each table is read back from its files
    before the next one is built, so lineage stays short."""
    as_of = as_of or refresh_as_of(extracts)
    version = sinks.next_version(spark, root)
    store = dimensions.upsert_dim_store(extracts.store_feed)
    t: dict[str, DataFrame] = {}
    t["dim_store"] = _write_read(spark, store.dim_store, root, version, "dim_store")
    orders = staging.stage_orders(extracts.order_extract, t["dim_store"].select("store_code"), materialize)
    t["stg_orders"] = _write_read(spark, orders.accepted, root, version, "stg_orders")
    items = staging.stage_order_items(extracts.item_extract, t["stg_orders"], materialize)
    t["stg_order_items"] = _write_read(spark, items.accepted, root, version, "stg_order_items")
    quarantine = {
        "quarantine_orders": staging.quarantine_rows(extracts.order_extract, orders.rejected, list(ORDER_KEY)),
        "quarantine_items": staging.quarantine_rows(extracts.item_extract, items.rejected, list(ITEM_KEY)),
        "quarantine_stores": store.rejected,
    }
    refused = {name: _write_read(spark, df, root, version, name) for name, df in quarantine.items()}
    rejects = staging.reject_summary(refused["quarantine_orders"], "order_extract", ORDER_KEY).unionByName(
        staging.reject_summary(refused["quarantine_items"], "item_extract", ITEM_KEY)
    )
    sinks.write_version({"staging_rejects": rejects}, root, version)
    t["dim_date"] = _write_read(spark, dimensions.build_dim_date(t["stg_orders"], as_of), root, version, "dim_date")
    t["fact_orders"] = _write_read(spark, facts.build_fact_orders(t["stg_orders"], t["dim_store"]), root, version, "fact_orders")
    t["dim_product"] = _write_read(
        spark, dimensions.build_dim_product(t["stg_order_items"], t["dim_store"], as_of), root, version, "dim_product"
    )
    t["fact_order_items"] = _write_read(
        spark,
        facts.build_fact_order_items(t["stg_order_items"], t["fact_orders"], t["dim_product"]),
        root,
        version,
        "fact_order_items",
    )
    summary = metrics.kpi_store_summary(t["dim_store"], t["fact_orders"], t["fact_order_items"])
    report = checks.run_checks(t["dim_store"], t["dim_date"], t["dim_product"], t["fact_orders"], t["fact_order_items"], summary)
    report = _write_read(spark, report, root, version, "check_report")
    return version, t, report


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, tables[name].count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh(spark: SparkSession, extracts: Extracts, root: str, as_of: _dt.datetime | None = None, require_checks: bool = False) -> RefreshResult:
    """Full, repeatable refresh.  Publishes the new version (all tables at
    once, by one manifest row) unless ``require_checks`` is set and a check
    fails other than those for negative amounts; failing checks are reported
    either way."""
    as_of = as_of or refresh_as_of(extracts)
    version, tables, report = build_version(spark, extracts, root, as_of)
    passed = report.filter(~F.col("passed") & ~F.col("check_name").isin(*REPORTED_ONLY)).count() == 0
    published = passed or not require_checks
    if published:
        sinks.publish_version(spark, root, version, WAREHOUSE_TABLES, as_of)
        kpi_views.register_views(spark, root)
    return RefreshResult(root, version, published, _counts(spark, tables), report)


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the warehouse from the extracts of ``folder``; row counts of
    the seven tables."""
    root = root or scratch_path(spark, "warehouse")
    return refresh(spark, Extracts(spark, folder), root).counts


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the seven tables, empty and typed, where they are missing.
    Existing tables and their rows stay as they are.  Returns the new ones."""
    live = sinks.published_versions(spark, root).filter("size(tables) > 0").orderBy(F.desc("version")).first()
    missing = [t for t in WAREHOUSE_TABLES if live is None or t not in live["tables"]]
    if missing:
        version = live["version"] if live else 1
        sinks.write_version({t: empty_table(spark, t) for t in missing}, root, version)
        if live is None:
            sinks.publish_version(spark, root, version, WAREHOUSE_TABLES, _dt.datetime(1970, 1, 1))
    return missing


def create_warehouse_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create and load the warehouse; how its stored rows keep the declared
    types, widths and required values."""
    root = root or scratch_path(spark, "warehouse")
    create_tables(spark, root)
    refresh(spark, Extracts(spark, folder), root)
    return declaration_report({t: sinks.read_published(spark, root, t) for t in WAREHOUSE_TABLES})


def load_and_swap_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load a refresh beside the live tables and switch readers over only if
    every check passes.  One row per table with the version that readers
    now see."""
    root = root or scratch_path(spark, "warehouse")
    result = refresh(spark, Extracts(spark, folder), root, require_checks=True)
    live = sinks.current_version(spark, root)
    return result.counts.select(
        "table_name",
        "row_count",
        F.lit(result.version).cast("long").alias("loaded_version"),
        F.lit(live).cast("long").alias("live_version"),
        F.lit(result.published).alias("swapped"),
    )


# Grain of each published KPI view.
VIEW_GRAINS = {"kpi_store_summary": "store", "kpi_daily_store": "store_day", "revenue_mix_store": "store_product"}


def publish_bi_extracts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the three KPI views, one folder each, refusing row-level or
    customer columns; rows written per view."""
    out = out or scratch_path(spark, "bi")
    w = Warehouse.from_folder(spark, folder, materialize_shared=True)
    views = {
        "kpi_store_summary": metrics.kpi_store_summary(w.dim_store, w.fact_orders, w.order_lines),
        "kpi_daily_store": metrics.kpi_daily_store(w.dim_store, w.dim_date, w.fact_orders, w.order_lines),
        "revenue_mix_store": metrics.revenue_mix_store(w.dim_store, w.dim_product, w.fact_order_items),
    }
    for df in views.values():
        sinks.guard_aggregate_columns(df)
    rows = [(name, VIEW_GRAINS[name], sinks.publish_aggregate(df, f"{out}/{name}")) for name, df in views.items()]
    return spark.createDataFrame(rows, "view_name string, grain string, rows_written bigint")


def export_store_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write staged orders and lines as CSV, one folder per kind and shop."""
    out = out or scratch_path(spark, "csv")
    w = Warehouse.from_folder(spark, folder, materialize_shared=True)
    orders = sinks.export_store_csv(w.stg_orders, f"{out}/orders", ORDER_CSV_COLUMNS)
    items = sinks.export_store_csv(w.stg_order_items, f"{out}/order_items", ITEM_CSV_COLUMNS)
    return orders.select(F.lit("orders").alias("kind"), "store_code", "rows_written").unionByName(
        items.select(F.lit("order_items").alias("kind"), "store_code", "rows_written")
    )
