"""Duplicate, orphan and measure checks on any tables.

A list of checks becomes one aggregation per table: a scan computes all counts
of its table at once.  Keys are looked up in their parent by joins that add no
rows, and duplicates are counted as rows less distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Duplicates:
    """Rows beyond the first of each key; a row with a NULL key part is always one."""

    name: str
    table: str
    keys: tuple[str, ...]
    family: str = "uniqueness"


@dataclass(frozen=True)
class Orphans:
    """Rows whose ``column`` is NULL or not among the values of ``parent_column``."""

    name: str
    table: str
    column: str
    parent: str
    parent_column: str
    family: str = "orphans"


@dataclass(frozen=True)
class Missing:
    """Rows whose ``column`` is NULL; NULL on an empty table."""

    name: str
    table: str
    column: str
    family: str = "sanity"


@dataclass(frozen=True)
class Negative:
    """Rows whose ``column`` is below 0 (not a number is not); NULL on an empty table."""

    name: str
    table: str
    column: str
    family: str = "sanity"


Check = Duplicates | Orphans | Missing | Negative


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def _with_parents(df: DataFrame, orphans: Sequence[Orphans], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flags the rows whose key has a parent."""
    for i, check in enumerate(orphans):
        parent = tables[check.parent].select(F.col(check.parent_column).alias(f"_parent_{i}"))
        known = parent.filter(F.col(f"_parent_{i}").isNotNull()).distinct().withColumn(f"_known_{i}", F.lit(True))
        df = df.join(known, F.col(check.column) == F.col(f"_parent_{i}"), "left").drop(f"_parent_{i}")
    return df


def _duplicates(df: DataFrame, checks: Sequence[Duplicates]) -> DataFrame:
    """One row of counts.  Each key is grouped on its own, so a key on many
    rows is counted before it is shuffled."""
    found = None
    for check in checks:
        whole = F.lit(True)
        for key in check.keys:
            whole = whole & F.col(key).isNotNull()
        counts = df.groupBy(*check.keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_n", F.when(whole, F.col("_n") - 1).otherwise(F.col("_n")))
        one = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(check.name))
        found = one if found is None else found.crossJoin(one)
    return found


def run_table_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``family``, ``check_name`` and ``issues``, in order."""
    reports = []
    for name in dict.fromkeys(check.table for check in checks):
        own = [check for check in checks if check.table == name]
        orphans = [check for check in own if isinstance(check, Orphans)]
        flagged = _with_parents(tables[name], orphans, tables)
        counts = [
            F.coalesce(_rows_where(F.col(f"_known_{i}").isNull()), F.lit(0).cast("long")).alias(check.name)
            for i, check in enumerate(orphans)
        ]
        counts += [_rows_where(F.col(check.column).isNull()).alias(check.name) for check in own if isinstance(check, Missing)]
        counts += [_rows_where(F.col(check.column) < 0).alias(check.name) for check in own if isinstance(check, Negative)]
        rows = [flagged.agg(*counts)] if counts else []
        duplicates = _duplicates(tables[name], [check for check in own if isinstance(check, Duplicates)])
        rows += [duplicates] if duplicates is not None else []
        one = rows[0] if len(rows) == 1 else rows[0].crossJoin(rows[1])
        lines = [
            F.struct(F.lit(check.family).alias("family"), F.lit(check.name).alias("check_name"), F.col(check.name).alias("issues"))
            for check in own
        ]
        reports.append(one.select(F.explode(F.array(*lines)).alias("c")).select("c.*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
