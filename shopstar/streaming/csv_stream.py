"""Ingest CSV export files as they land, each file exactly once.

Each micro-batch holds whole files (all lines of a file arrive together).
Lines are parsed once, into per-epoch folders that a rerun of the same epoch
overwrites; files already ingested by an earlier epoch are skipped.  The
line-to-order check needs every order file, so it is applied when the
accumulated result is read.  Accepted order lines are kept as typed columns
and a hash, since the raw text may hold personal data; only rejected lines keep
their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.sources import csv_lines


def _epoch_dir(root: str, name: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{name}/epoch={epoch}"


def _read_all(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException:
        return None


def make_batch_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        files = _read_all(spark, root, "files")
        if files is not None:
            lines = lines.join(files.filter(F.col("epoch") < epoch).select("file_name"), "file_name", "left_anti")
        lines = lines.persist()
        lines.select("file_name").distinct().write.mode("overwrite").parquet(_epoch_dir(root, "files", epoch))
        orders = csv_lines.parse_order_lines(lines)
        orders = orders.withColumn("line", F.when(F.size("reasons") > 0, F.col("line")))
        orders.write.mode("overwrite").parquet(_epoch_dir(root, "order_lines", epoch))
        csv_lines.parse_item_lines(lines).write.mode("overwrite").parquet(_epoch_dir(root, "item_lines", epoch))
        csv_lines.data_line_counts(lines).write.mode("overwrite").parquet(_epoch_dir(root, "line_counts", epoch))
        lines.unpersist()

    return handle


def start_csv_ingest(lines: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start ingesting a stream of CSV lines (file_name, line_no, line)."""
    return (
        lines.writeStream.foreachBatch(make_batch_handler(lines.sparkSession, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, root: str) -> tuple[csv_lines.CsvRead, csv_lines.CsvRead, DataFrame]:
    """Accepted and rejected orders and lines so far, and per-file counts
    (file_name, accepted_lines, rejected_lines)."""
    files = _read_all(spark, root, "files")
    order_lines = _read_all(spark, root, "order_lines")
    item_lines = _read_all(spark, root, "item_lines")
    counts = _read_all(spark, root, "line_counts")
    if files is None or order_lines is None or item_lines is None or counts is None:
        raise FileNotFoundError(f"nothing ingested under {root}")
    orders = csv_lines.finish_orders(order_lines.drop("epoch"))
    items = csv_lines.finish_items(item_lines.drop("epoch"), orders.accepted)
    rejected = orders.rejected.unionByName(items.rejected).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    # From the list of files, since one with only a header has no counts.
    per_file = files.drop("epoch").join(counts.drop("epoch"), "file_name", "left").join(rejected, "file_name", "left").select(
        "file_name",
        (F.coalesce(F.col("data_lines"), F.lit(0)) - F.coalesce(F.col("rejected_lines"), F.lit(0))).cast("long").alias("accepted_lines"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("long").alias("rejected_lines"),
    )
    return orders, items, per_file
