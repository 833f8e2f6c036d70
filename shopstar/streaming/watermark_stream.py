"""New orders per shop and creation day, dropping rows more than a delay
behind the latest creation time of earlier extract batches.

Batches are the distinct ``loaded_at`` values.  The watermark of a batch is
the greatest ``order_created_utc`` of all earlier batches minus the delay;
a row created before its batch's watermark is late and dropped.  Among kept
rows each order counts once, on the UTC day of its first kept row.

The stream only sums up its rows by order, creation time and extract batch.
Which of them are late is decided when the counts are read, from all extract
batches seen by then, so the result does not depend on how the stream was cut
into micro-batches or in which order its files arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstar.functions.codes import normalize_code
from shopstar.streaming import state

ROWS = "order_rows"

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_created_utc", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("delay_days", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def latest_before(rows: DataFrame) -> DataFrame:
    """The greatest creation time before each extract batch (one row per
    ``loaded_at``, so the window is short)."""
    per_load = rows.groupBy("loaded_at").agg(F.max("order_created_utc").alias("max_created"))
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select("loaded_at", F.max("max_created").over(earlier).alias("_latest"))


def make_batch_handler(spark: SparkSession, state_root: str, delay_days: int = 35) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            normalize_code("store_code").alias("store_code"), "order_id", "order_created_utc", "loaded_at"
        ).filter(F.col("order_created_utc").isNotNull())
        summed = rows.groupBy("store_code", "order_id", "order_created_utc", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
        state.write_changes(summed.withColumn("delay_days", F.lit(delay_days)), state_root, ROWS, epoch)

    return handle


def first_rows(kept: DataFrame) -> DataFrame:
    """The first kept row of every order."""
    first = kept.groupBy("store_code", "order_id").agg(F.min(F.struct("loaded_at", "order_created_utc")).alias("_first"))
    return first.select("store_code", "order_id", "_first.*")


def start_daily_orders_watermark(orders: DataFrame, state_root: str, checkpoint: str, delay_days: int = 35) -> StreamingQuery:
    spark = orders.sparkSession
    return (
        orders.writeStream.foreachBatch(make_batch_handler(spark, state_root, delay_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per shop and day with new orders, and the shop's late rows."""
    rows = state.read_changes(spark, state_root, ROWS, ROWS_SCHEMA)
    judged = rows.join(F.broadcast(latest_before(rows)), "loaded_at")
    watermark = F.col("_latest") - F.make_dt_interval(days="delay_days")
    late = F.coalesce(F.col("order_created_utc") < watermark, F.lit(False))
    orders = first_rows(judged.filter(~late))
    days = orders.groupBy("store_code", F.to_date("order_created_utc").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    drops = judged.filter(late).groupBy("store_code").agg(F.sum("rows").alias("late_dropped_rows"))
    return days.join(drops, "store_code", "left").select(
        "store_code", "day", "orders", F.coalesce(F.col("late_dropped_rows"), F.lit(0)).cast("long").alias("late_dropped_rows")
    )
