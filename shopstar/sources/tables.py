"""Warehouse tables with declared types, widths and required values.

Parquet keeps types but neither widths nor required values, and a frame takes
its types from whatever files it was read from.  A load therefore goes through
``conform``, which refuses other types at once and checks values while they
are written, in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import TABLES, ColumnRule


class RefusedLoad(ValueError):
    """Raised when a frame lacks a declared column or has another type for it."""


def table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(rule.name, T.DataType.fromDDL(rule.data_type), not rule.required) for rule in TABLES[table]])


def _checked(table: str, rule: ColumnRule) -> Column:
    value = F.col(rule.name)
    checked = value
    if rule.width is not None:
        error = F.raise_error(F.lit(f"{table}.{rule.name} is longer than {rule.width}"))
        checked = F.when(F.length(value) > rule.width, error).otherwise(checked)
    if rule.required:
        checked = F.when(value.isNull(), F.raise_error(F.lit(f"{table}.{rule.name} is missing"))).otherwise(checked)
    return checked.alias(rule.name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``df`` in their order.

    Raises ``RefusedLoad`` for a missing column or another type.  Writing the
    result fails at the first value that is too long or missing.
    """
    found = dict(df.dtypes)
    wrong = [f"{r.name} is {found.get(r.name, 'absent')}, not {r.data_type}" for r in TABLES[table] if found.get(r.name) != r.data_type]
    if wrong:
        raise RefusedLoad(f"{table}: {'; '.join(wrong)}")
    return df.select(*[_checked(table, rule) for rule in TABLES[table]])


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], table_schema(table))


def declaration_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: the stored type beside the declared width
    and requirement, and how many stored rows have no value there."""
    report = None
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
        rules = {rule.name: rule for rule in TABLES[name]}
        lines = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(position).cast("int").alias("position"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(rules[column].width).cast("int").alias("max_length"),
                F.lit(not rules[column].required).alias("nullable"),
                F.col(column).alias("null_rows"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        one = counts.select(F.explode(F.array(*lines)).alias("c")).select("c.*")
        report = one if report is None else report.unionByName(one)
    return report
