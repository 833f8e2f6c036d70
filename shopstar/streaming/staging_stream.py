"""Continuous order staging and daily KPIs from a stream of extract rows.

State is a summary per order key and load: the greatest and the least row.
Merging summaries is associative and commutative, so the drained stream equals
batch staging however the rows were split into micro-batches.  Summaries hold
the staging columns and a SHA-256 of the whole row, which tells rows apart that
differ in other columns; personal data never reach the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstar.functions.calendar import date_key
from shopstar.operators import staging
from shopstar.schemas import ORDER_COLUMNS, ORDER_KEY
from shopstar.streaming import state

VERSIONS = "order_versions"
DAILY = "daily_store_kpis"
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("orders", T.LongType()),
        T.StructField("net_revenue", T.DecimalType(22, 2)),
    ]
)


def version_summary(rows: DataFrame) -> DataFrame:
    """Per (key, loaded_at): greatest row, and the least where it differs."""
    src = staging.normalize_codes(rows)
    values = F.array(*[F.col(c).cast("string") for c in sorted(src.columns)])
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.sha2(F.to_json(values), 256).alias("row_hash"))
    summary = src.groupBy(*ORDER_KEY, "loaded_at").agg(F.max(row).alias("hi"), F.min(row).alias("lo"))
    return summary.withColumn("lo", F.when(F.col("lo.row_hash") != F.col("hi.row_hash"), F.col("lo")))


def staged_from_versions(versions: DataFrame, store_codes: DataFrame) -> staging.Staged:
    """Accepted and rejected orders under the batch staging rules."""
    load = F.unix_micros("loaded_at")
    least = F.coalesce("lo", "hi")
    # Rows without a load time count as the oldest on both sides.
    per_key = versions.groupBy(*ORDER_KEY).agg(
        F.max(F.struct(load.alias("load"), F.col("hi").alias("row"))).alias("_hi"),
        F.min(F.struct(load.isNull().alias("no_load"), (-load).alias("load"), least.alias("row"))).alias("_lo"),
    )
    resolved = per_key.select(
        *ORDER_KEY,
        F.col("_hi.row").alias("latest"),
        (F.col("_hi.row") != F.col("_lo.row")).alias("conflict"),
    )
    return staging.judge_orders(resolved, store_codes)


def _daily_contribution(staged: DataFrame, sign: int) -> DataFrame:
    return staged.groupBy("store_code", date_key("order_created_utc").alias("date_key")).agg(
        (F.count(F.lit(1)) * sign).alias("orders"), (F.sum("net_revenue") * sign).cast("decimal(22,2)").alias("net_revenue")
    )


def make_batch_handler(spark: SparkSession, store_codes: DataFrame, state_root: str, with_daily: bool = False) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: write the micro-batch's summaries, and
    (with ``with_daily``) by how much daily totals change through the orders
    that the batch touches."""

    def handle(batch: DataFrame, epoch: int) -> None:
        incoming = version_summary(batch)
        state.write_changes(incoming, state_root, VERSIONS, epoch)
        if not with_daily:
            return
        versions = state.read_changes(spark, state_root, VERSIONS, incoming.schema, before=epoch + 1)
        touched = versions.filter(F.col(state.EPOCH) == epoch).select(*ORDER_KEY).distinct()
        # Read for both totals, but looked up among all orders once.
        versions = versions.join(touched, list(ORDER_KEY), "left_semi").persist()
        before = staged_from_versions(versions.filter(F.col(state.EPOCH) < epoch), store_codes).accepted
        after = staged_from_versions(versions, store_codes).accepted
        change = _daily_contribution(before, -1).unionByName(_daily_contribution(after, 1))
        state.write_changes(change, state_root, DAILY, epoch)
        versions.unpersist()

    return handle


def start_order_staging(
    orders: DataFrame, store_codes: DataFrame, state_root: str, checkpoint: str, with_daily: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Start the staging stream over a streaming DataFrame of order extract
    rows.  ``checkpoint`` is Spark's stream checkpoint; ``state_root`` holds
    the key state (and daily totals)."""
    spark = orders.sparkSession
    writer = orders.writeStream.foreachBatch(make_batch_handler(spark, store_codes, state_root, with_daily)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_staged_orders(spark: SparkSession, state_root: str, store_codes: DataFrame, schema_of: DataFrame) -> staging.Staged:
    """Staging as of the last finished batch; ``schema_of`` is any frame with
    the columns of the extract."""
    schema = version_summary(schema_of.limit(0)).schema
    return staged_from_versions(state.read_changes(spark, state_root, VERSIONS, schema), store_codes)


def current_daily(spark: SparkSession, state_root: str) -> DataFrame:
    """Orders and revenue per shop and day with at least one staged order."""
    changes = state.read_changes(spark, state_root, DAILY, DAILY_SCHEMA)
    totals = changes.groupBy("store_code", "date_key").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    return totals.filter(F.col("orders") != 0)
