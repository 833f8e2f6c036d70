"""Jobs over the raw CSV export lines of one folder.

The readers write accepted rows, and the places of refused lines with their
reasons, below ``root`` (see ``sinks.write_beside``).  The refused text itself
isn't kept, since it may hold personal data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.sources import csv_lines
from shopstar.sources.extracts import Extracts
from shopstar.sources.sinks import write_beside


def read_order_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed order rows of the order export files."""
    read = csv_lines.read_order_csv(Extracts(spark, folder).csv_lines)
    return write_beside(spark, {"csv_orders": read.accepted, "quarantine_order_lines": read.rejected.drop("line")}, root)["csv_orders"]


def read_item_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed line rows of the line export files, each with an order in the same export."""
    lines = Extracts(spark, folder).csv_lines
    read = csv_lines.read_item_csv(lines, csv_lines.read_order_csv(lines).accepted)
    return write_beside(spark, {"csv_items": read.accepted, "quarantine_item_lines": read.rejected.drop("line")}, root)["csv_items"]


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.csv_reject_report(Extracts(spark, folder).csv_lines)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.csv_header_drift(Extracts(spark, folder).csv_lines)
