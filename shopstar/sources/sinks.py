"""Writers: idempotent table reloads, versioned publishing and CSV export.

A refresh writes every table of a new version under
``<root>/<table>/version=<version>/`` and publishes the version by appending
one row to ``<root>/_manifest``.
Readers take the newest published version, so a failed or stopped refresh
never exposes partial tables, and the previous version stays readable.
This assumes one writer at a time; it is not a multi-table transaction
manager.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import PERSONAL_COLUMNS, ROW_LEVEL_COLUMNS, TABLES
from shopstar.session import scratch_path
from shopstar.sources.tables import conform, table_schema

#: Partition column that tells the versions of a table apart.
VERSION = "version"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
    ]
)

# Layout of each warehouse table on disk: partition columns, then the
# columns files are sorted by (so Parquet min/max statistics prune scans).
TABLE_LAYOUT: Mapping[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "fact_orders": (("store_key",), ("date_key",)),
    "fact_order_items": (("store_key",), ("date_key",)),
    "stg_orders": ((), ("store_code", "order_id")),
    "stg_order_items": ((), ("store_code", "order_item_id")),
}


def reload_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> None:
    """Truncate and load: a rerun with the same rows gives the same table."""
    out = df
    if partition_by:
        # By range, so that a large shop is written by several tasks.
        out = out.repartitionByRange(*partition_by, *sort_within)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def current_version(spark: SparkSession, root: str) -> int | None:
    row = published_versions(spark, root).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def version_path(root: str, version: int, table: str) -> str:
    return f"{table_path(root, table)}/{VERSION}={version}"


def read_version(spark: SparkSession, root: str, version: int, table: str) -> DataFrame:
    """A table of one version; a warehouse table has its declared columns, in order."""
    path = version_path(root, version, table)
    if table not in TABLES:
        return spark.read.parquet(path)
    return spark.read.schema(table_schema(table)).parquet(path).select(*[rule.name for rule in TABLES[table]])


def next_version(spark: SparkSession, root: str) -> int:
    current = current_version(spark, root)
    return 1 if current is None else current + 1


def write_version(tables: Mapping[str, DataFrame], root: str, version: int) -> None:
    """Write every table of one version beside the live ones (overwrite, so
    a rerun of a stopped write replaces its partial files).  Warehouse tables
    must keep their declaration."""
    for name, df in tables.items():
        partition_by, sort_within = TABLE_LAYOUT.get(name, ((), ()))
        df = conform(df, name) if name in TABLES else df
        reload_table(df, version_path(root, version, name), partition_by, sort_within)


def write_beside(spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Write tables below ``root`` as part of the version that would be
    published next, and read them back.  Readers of the live version see
    nothing of it.  Without ``root``, a new folder below the shared checkpoint
    folder is taken."""
    root = root or scratch_path(spark, "warehouse")
    version = next_version(spark, root)
    write_version(tables, root, version)
    return {name: read_version(spark, root, version, name) for name in tables}


def publish_version(spark: SparkSession, root: str, version: int, tables: Sequence[str], as_of: _dt.datetime) -> None:
    """Make ``version`` the one readers see: one manifest row, appended last."""
    row = spark.createDataFrame([(version, as_of, list(tables))], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(manifest_path(root))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return read_version(spark, root, version, table)


class RefusedExport(ValueError):
    """Raised when a frame with row-level or customer columns is to be published."""


def guard_aggregate_columns(df: DataFrame) -> None:
    forbidden = sorted(set(df.columns) & set(PERSONAL_COLUMNS + ROW_LEVEL_COLUMNS))
    if forbidden:
        raise RefusedExport(f"refusing to publish row-level or customer columns: {forbidden}")


def publish_aggregate(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write an aggregate view for BI tools; refuses row-level frames before
    writing anything.  Returns the rows written."""
    guard_aggregate_columns(df)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.format(fmt).option("header", True).load(path).count()


CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_store_csv(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write rows as CSV, one folder per shop (``shop=<code>``), in the
    export dialect; ``store_code`` stays inside the files.  Returns rows
    written per shop."""
    out = df.select(*columns).withColumn("shop", F.col("store_code"))
    # Each task writes its rows of every shop; shops are few, so files are too.
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy("shop").csv(path)
    return df.groupBy("store_code").agg(F.count(F.lit(1)).alias("rows_written"))


def extract_store(
    spark: SparkSession,
    url: str,
    query: str,
    column: str = "order_id",
    lower_bound: int = 0,
    upper_bound: int = 1 << 40,
    num_partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a caller-supplied read-only query against one shop database,
    split into ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS extract_query",
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
