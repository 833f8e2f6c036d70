"""Distributed numbering: surrogate keys, running sums and top-k per group.

All three avoid a window over a whole group (or over the whole table): rows
are range-partitioned by the ordering, each partition is numbered or summed
locally, and per-partition offsets -- one row per partition, a bounded
table -- are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import materialize

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def sorted_with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Globally sort ``df`` and record (partition, row-in-partition), then
    materialize so every later read sees the same partitioning."""
    ordered = df.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    return ordered.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit(_ROW_MASK))
    )


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in ``order_by`` order.

    Equals a global ``row_number`` but never moves the table into one task.
    """
    ordered = sorted_with_position(df, order_by)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    keyed = ordered.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")).drop(
        "_rid", "_part", "_pos", "_offset"
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` within ``group`` in
    ``order_by`` order (rows up to and including the current one).

    A group may span many partitions: each partition sums its own rows, and
    the totals of the earlier partitions of the same group come from a
    per-(partition, group) table that is broadcast.  That table has at most
    partitions + groups rows (the data is sorted by group), so ``group``
    should be a low-cardinality key such as the shop.
    """
    ordered = sorted_with_position(df, [*[F.col(g) for g in group], *order_by])
    local = Window.partitionBy("_part", *group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    with_local = ordered.withColumn("_local", F.sum(value).over(local))
    part_totals = ordered.groupBy("_part", *group).agg(F.sum(value).alias("_ptotal"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn("_before", F.sum("_ptotal").over(before)).drop("_ptotal")
    offsets = offsets.select(F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in group], "_before")
    cond = F.col("_part") == F.col("_o_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = with_local.join(F.broadcast(offsets), cond).drop("_o_part", *[f"_o_{g}" for g in group])
    return joined.withColumn(
        name, F.when(F.col("_before").isNull(), F.col("_local")).otherwise(F.col("_before") + F.col("_local"))
    ).drop("_rid", "_part", "_pos", "_local", "_before")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_by`` (a total order),
    numbered 1..k in ``rank_name``.

    Rows are first cut to the top ``k`` within (group, hash bucket), so a hot
    group is spread over ``salt_buckets`` tasks; the final ranking sees at most
    ``k * salt_buckets`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order_by)
    candidates = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order_by)
    return candidates.withColumn(rank_name, F.row_number().over(final)).filter(F.col(rank_name) <= k)


def previous_in_order(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], carry: Sequence[str]
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the
    previous row of the same group in ``order_by`` order (NULL on a group's
    first row).

    Like ``lag`` over ``Window.partitionBy(group)``, but a group may span
    partitions: the last row of each partition is handed to the next one
    through a table with one row per partition.
    """
    ordered = sorted_with_position(df, [*[F.col(g) for g in group], *order_by])
    tracked = [*group, *carry]
    row = F.struct(*[F.col(c) for c in tracked])
    local = Window.partitionBy("_part").orderBy("_pos")
    with_prev = ordered.withColumn("_prev", F.lag(row).over(local))
    last_rows = ordered.groupBy("_part").agg(F.max_by(row, "_pos").alias("_last"))
    handover = last_rows.withColumn("_carry", F.lag("_last").over(Window.orderBy("_part"))).drop("_last")
    joined = with_prev.join(F.broadcast(handover), "_part")
    prev = F.coalesce(F.col("_prev"), F.when(F.col("_pos") == 0, F.col("_carry")))
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & prev[g].eqNullSafe(F.col(g))
    out = joined.withColumn("_p", F.when(same_group, prev))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.col(f"_p.{c}"))
    return out.drop("_rid", "_part", "_pos", "_prev", "_carry", "_p")


def top_k_by_count(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    sizes: DataFrame,
    k_col: str,
) -> DataFrame:
    """Per group, the first ``k`` rows under ``order_by`` where ``k`` comes
    from ``sizes`` (one row per group, broadcast).  ``k`` may grow with the
    group, so the rows are numbered with the distributed running count."""
    counted = running_sum(df.withColumn("_one", F.lit(1)), group, order_by, "_one", "_rank")
    return counted.join(F.broadcast(sizes), list(group)).filter(F.col("_rank") <= F.col(k_col)).drop("_one", "_rank", k_col)
