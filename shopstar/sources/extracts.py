"""The raw extract tables of a refresh, read from Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EXTRACT_TABLES = ("store_feed", "order_extract", "item_extract", "product_catalog", "extract_csv_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes
    filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Extracts:
    """Lazy handles on the extract tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def store_feed(self) -> DataFrame:
        return self.table("store_feed")

    @property
    def order_extract(self) -> DataFrame:
        return self.table("order_extract")

    @property
    def item_extract(self) -> DataFrame:
        return self.table("item_extract")

    @property
    def product_catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("extract_csv_lines")
