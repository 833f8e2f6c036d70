"""Keep the warehouse current by its changes.

A refresh changes only rows that its batch touches: orders and lines that it
loads, lines of those orders, and rows that had waited for a shop that it
brings.  Their state is worked out from all their stored versions, and what
differs from before is written as changes; all other rows stay as they are.

Everything below a root folder is kept as one folder of changes per run.  The
log is written last: a run cut short has no log and is done again, and a batch
in the log is never applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators import dimensions, facts, history
from shopstar.schemas import FACT_ITEM_COLUMNS, FACT_ORDER_COLUMNS, ITEM_COLUMNS, ITEM_KEY, ORDER_KEY, STORE_COLUMNS
from shopstar.session import materialize, scratch_path
from shopstar.sources.extracts import Extracts
from shopstar.sources.tables import table_schema
from shopstar.streaming import state

LOG = "refresh_log"
ORDER_VERSIONS, ITEM_VERSIONS, QUARANTINE = "order_versions", "item_versions", "quarantine"
#: Keys of the tables that are kept by their changes.
TABLE_KEYS = {"dim_store": ["store_code"], "fact_orders": ["store_key", "order_id"], "fact_order_items": ["store_key", "order_item_id"]}
LINE_COLUMNS = tuple(c for c in FACT_ITEM_COLUMNS if c != "product_key")
LOG_SCHEMA = T.StructType(
    [T.StructField("loaded_at", T.TimestampType()), T.StructField("table_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("row_count", "inserted", "changed", "removed")]
)


def _schema(table: str, columns: tuple[str, ...], more: str) -> T.StructType:
    known = {field.name: field for field in table_schema(table)}
    return T.StructType([known[c] for c in columns] + T.StructType.fromDDL(more).fields)


def _changes_schema(table: str) -> T.StructType:
    columns = {"dim_store": STORE_COLUMNS, "fact_orders": FACT_ORDER_COLUMNS, "fact_order_items": LINE_COLUMNS}[table]
    return _schema(table, columns, "refreshed_at timestamp, change string")


def read_table(spark: SparkSession, root: str, table: str, at: DataFrame | None = None) -> DataFrame:
    """A table as the last refresh left it, or as the refresh in the one-row
    frame ``at`` (``loaded_at``) did.  Lines come without product keys, which
    ``read_star`` adds."""
    schema = _changes_schema(table)
    log = state.read_changes(spark, root, LOG, LOG_SCHEMA)
    upto = (log if at is None else at).agg(F.max("loaded_at").alias("_upto"))
    done = state.read_changes(spark, root, table, schema).join(F.broadcast(upto), F.col("refreshed_at") <= F.col("_upto"))
    row = F.struct(*[f.name for f in schema])
    newest = done.groupBy(*TABLE_KEYS[table]).agg(F.max_by(row, "refreshed_at").alias("r"))
    return newest.filter("r.change <> 'removed'").select("r.*").drop("refreshed_at", "change")


def read_star(spark: SparkSession, root: str, at: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five tables of the star, with products numbered afresh."""
    stores, orders, lines = (read_table(spark, root, t, at) for t in TABLE_KEYS)
    staged = lines.select(*ITEM_COLUMNS)
    products = dimensions.build_dim_product(staged, stores)
    return {
        "dim_store": stores,
        "dim_date": dimensions.build_dim_date(orders),
        "dim_product": products,
        "fact_orders": orders,
        "fact_order_items": facts.build_fact_order_items(staged, orders, products),
    }


def _shop_periods(accepted: DataFrame, live: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Rows of the shop dimension with the refreshes during which they hold.
    A shop batch takes effect with the first refresh that follows it."""
    shops = dimensions.shop_history(accepted, live)
    effective = shops.join(F.broadcast(refreshes), F.col("loaded_at") >= F.col("at"), "left")
    first = effective.groupBy("at", *STORE_COLUMNS).agg(F.min("loaded_at").alias("valid_from"))
    # Rows of earlier refreshes come before all pending ones; of several batches before a refresh the last counts.
    known = first.join(F.broadcast(live.select("store_code", F.col("updated_at").alias("at"), F.lit(True).alias("live"))), ["store_code", "at"], "left")
    start = F.when(F.col("live"), F.timestamp_micros(F.lit(0))).otherwise(F.col("valid_from"))
    newest = known.withColumn("valid_from", start).filter("valid_from IS NOT NULL").groupBy("store_code", "valid_from")
    rows = newest.agg(F.max_by(F.struct(*STORE_COLUMNS), "at").alias("s")).select("s.*", "valid_from")
    return rows.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("store_code").orderBy("valid_from")))


def _overlap(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with their order's keys and time, while both hold."""
    parents = orders.select(
        *ORDER_KEY, "store_key", "order_created_utc", "date_key", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    start, end = F.greatest("valid_from", "_from"), F.least("valid_to", "_to")
    both = lines.join(parents, list(ORDER_KEY)).withColumns({"valid_from": start, "valid_to": end})
    return both.filter(history.is_valid(F.col("valid_from"), F.col("valid_to"))).drop("_from", "_to")


def _log_rows(refreshes: DataFrame, changes: dict[str, DataFrame], log: DataFrame) -> DataFrame:
    """A row for each refresh and table, also where nothing changed."""
    kinds = ("inserted", "changed", "removed")
    counted = reduce(
        DataFrame.unionByName,
        [
            df.groupBy(F.col("refreshed_at").alias("loaded_at"))
            .agg(*[F.count(F.when(F.col("change") == kind, 1)).alias(kind) for kind in kinds])
            .withColumn("table_name", F.lit(table))
            for table, df in changes.items()
        ],
    )
    tables = refreshes.select("loaded_at", F.explode(F.array(*[F.lit(t) for t in changes])).alias("table_name"))
    before = log.groupBy("table_name").agg(F.max_by("row_count", "loaded_at").alias("_before"))
    filled = tables.join(counted, ["loaded_at", "table_name"], "left").join(before, "table_name", "left").fillna(0)
    # One row per refresh.
    so_far = Window.partitionBy("table_name").orderBy("loaded_at")
    rows = (F.col("_before") + F.sum(F.col("inserted") - F.col("removed")).over(so_far)).alias("row_count")
    return filled.select("loaded_at", "table_name", rows, *kinds)


def apply_refreshes(spark: SparkSession, extracts: Extracts, root: str) -> DataFrame:
    """Apply every batch that is newer than the last applied one; the log of
    all refreshes.

    Shops keep their keys from the live dimension, so older shop batches need
    not be delivered again.
    """
    log = state.read_changes(spark, root, LOG, LOG_SCHEMA)
    run, last = log.agg(F.coalesce(F.max(state.EPOCH) + 1, F.lit(0)), F.unix_micros(F.max("loaded_at"))).first()

    def pending(df: DataFrame, time: str = "loaded_at") -> DataFrame:
        return df if last is None else df.filter(F.col(time) > F.timestamp_micros(F.lit(last)))

    def stored(name: str, schema: T.StructType) -> DataFrame:
        return state.read_changes(spark, root, name, schema, before=run).drop(state.EPOCH)

    def kept(df: DataFrame, name: str) -> DataFrame:
        state.write_changes(df, root, name, run)
        return spark.read.schema(df.schema).parquet(f"{root.rstrip('/')}/{name}/{state.EPOCH}={run}")

    new_orders, new_items = pending(extracts.order_extract), pending(extracts.item_extract)
    refreshes = materialize(new_orders.select("loaded_at").unionByName(new_items.select("loaded_at")).distinct(), "refreshes")
    upto = refreshes.agg(F.max("loaded_at")).first()[0]
    if upto is None:
        return log.drop(state.EPOCH)

    accepted, refused_shops = dimensions.conform_store_feed(pending(extracts.store_feed, "batch_at").filter(F.col("batch_at") <= F.lit(upto)))
    live = read_table(spark, root, "dim_store") if run else spark.createDataFrame([], table_schema("dim_store"))
    shops = materialize(_shop_periods(accepted, live, refreshes), "shops")
    known_from = shops.groupBy("store_code").agg(F.min("valid_from").alias("_known"), F.first("store_key").alias("store_key"))

    orders = kept(history.order_versions(new_orders), ORDER_VERSIONS)
    items = kept(history.item_versions(new_items), ITEM_VERSIONS)
    if run:
        old_orders = stored(ORDER_VERSIONS, orders.schema)
        old_items = stored(ITEM_VERSIONS, items.schema)
        new_shops = F.broadcast(known_from.filter(F.col("_known") > F.timestamp_micros(F.lit(0))))
        waiting = old_orders.join(new_shops, "store_code", "left_semi").select(*ORDER_KEY)
        touched = materialize(orders.select(*ORDER_KEY).unionByName(waiting).distinct(), "touched-orders")
        every_item = old_items.unionByName(items)
        of_orders = every_item.join(touched, list(ORDER_KEY), "left_semi").select(*ITEM_KEY)
        touched_items = items.select(*ITEM_KEY).unionByName(of_orders).distinct()
        all_items = materialize(every_item.join(touched_items, list(ITEM_KEY), "left_semi"), "touched-lines")
        parents = touched.unionByName(all_items.select(*ORDER_KEY)).distinct()
        all_orders = old_orders.unionByName(orders).join(parents, list(ORDER_KEY), "left_semi")
    else:
        all_orders, all_items = orders, items

    order_periods = history.accepted_periods(all_orders, ORDER_KEY).join(F.broadcast(known_from.drop("store_key")), "store_code")
    order_periods = order_periods.withColumn("valid_from", F.greatest("valid_from", "_known")).drop("_known")
    in_time = order_periods.filter(history.is_valid(F.col("valid_from"), F.col("valid_to")))
    fact_orders = materialize(facts.with_order_keys(in_time, known_from).select(*FACT_ORDER_COLUMNS, *history.PERIOD), "order-periods")
    lines = dimensions.product_variants(history.accepted_periods(all_items, ITEM_KEY))
    fact_lines = materialize(_overlap(lines, fact_orders).select(*LINE_COLUMNS, *history.PERIOD), "line-periods")

    periods = {"dim_store": shops, "fact_orders": fact_orders, "fact_order_items": fact_lines}
    changed = {}
    for table, df in periods.items():
        compared = [c for c in df.columns if c not in (*history.PERIOD, *TABLE_KEYS[table], "sku")]
        changed[table] = kept(pending(history.changes(df, TABLE_KEYS[table], compared), "refreshed_at"), table)

    held = fact_orders.select(*ORDER_KEY, "loaded_at").distinct()
    held_lines = fact_lines.select(*ITEM_KEY, "loaded_at").distinct()

    def refused(versions: DataFrame, key: tuple[str, ...], held: DataFrame, reason: str) -> DataFrame:
        """Versions that never held, with their reasons."""
        unheld = versions.join(held, [*key, "loaded_at"], "left_anti")
        why = F.when(F.size("reasons") == 0, F.array(F.lit(reason))).otherwise(F.col("reasons"))
        return unheld.select("store_code", "loaded_at", F.lit(key[1]).alias("id_column"), F.col(key[1]).alias("id"), why.alias("reasons"))

    shop_rows = refused_shops.select(
        "store_code", F.col("batch_at").alias("loaded_at"), F.lit("store_code").alias("id_column"), F.lit(None).cast("long").alias("id"), "reasons"
    )
    quarantine = refused(orders, ORDER_KEY, held, "unknown_store").unionByName(refused(items, ITEM_KEY, held_lines, "orphan_order"))
    state.write_changes(quarantine.unionByName(shop_rows), root, QUARANTINE, run)
    state.write_changes(materialize(_log_rows(refreshes, changed, log), "log"), root, LOG, run)
    return state.read_changes(spark, root, LOG, LOG_SCHEMA).drop(state.EPOCH)


def incremental_refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the warehouse below ``root`` up to date with the extracts of
    ``folder``; what each refresh inserted, changed and removed per table."""
    return apply_refreshes(spark, Extracts(spark, folder), root or scratch_path(spark, "warehouse"))
