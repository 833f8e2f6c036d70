"""Resumable batch-by-batch order staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators import dimensions, incremental
from shopstar.schemas import ORDER_COLUMNS
from shopstar.session import materialize, scratch_path
from shopstar.sources.extracts import Extracts
from shopstar.streaming import state

ACCEPTED = "accepted_orders"
APPLIED = "applied_batches"
BATCH_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType())])


def apply_pending_batches(spark: SparkSession, extracts: Extracts, root: str) -> DataFrame:
    """Apply every extract batch newer than the last applied one, in
    ascending ``loaded_at`` order, and return the staged orders.

    A step reads one batch and writes its accepted rows to a folder of their
    own, then notes the batch as applied.  A stop resumes after the last noted
    batch; a step cut short is written again, so nothing is applied twice.
    Reading takes each order's newest accepted row.
    """
    store_codes = materialize(dimensions.upsert_dim_store(extracts.store_feed).dim_store.select("store_code"))
    orders = extracts.order_extract
    applied = state.read_changes(spark, root, APPLIED, BATCH_SCHEMA)
    last, steps = applied.agg(F.unix_micros(F.max("loaded_at")), F.count(F.lit(1))).first()
    batches = orders.select(F.unix_micros("loaded_at").alias("at")).distinct()
    if last is not None:
        batches = batches.filter(F.col("at") > last)
    # One value per extract batch: a short, bounded list.
    for step, row in enumerate(batches.orderBy("at").collect(), start=steps):
        batch = orders.filter(F.col("loaded_at") == F.timestamp_micros(F.lit(row["at"])))
        state.write_changes(incremental.accepted_batch_rows(batch, store_codes), root, ACCEPTED, step)
        noted = spark.range(1).select(F.timestamp_micros(F.lit(row["at"])).alias("loaded_at"))
        state.write_changes(noted, root, APPLIED, step)
    accepted = state.read_changes(spark, root, ACCEPTED, orders.select(*ORDER_COLUMNS).schema)
    return incremental.newest_rows(accepted)


def incremental_merge_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order staging built by applying the extract batches one at a time."""
    root = root or scratch_path(spark, "incremental")
    return apply_pending_batches(spark, Extracts(spark, folder), root)
