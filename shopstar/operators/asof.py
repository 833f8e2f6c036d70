"""Joins to the version that was valid at a given time.

Both sides are sorted together by key and time, so that each row follows the
versions that came before it.  The sorted rows are cut into ranges of equal
size, wherever that falls: a product on a tenth of all lines spans many of them.
The last version of one range is handed on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.keys import sorted_with_position


def as_of_join(
    rows: DataFrame, versions: DataFrame, on: Sequence[str], time: Column, version_time: Column, carry: Sequence[str]
) -> DataFrame:
    """Each row of ``rows`` with the ``carry`` columns of the latest version of
    its key whose ``version_time`` is not after its ``time``; NULLs where there
    is none.

    Both times must have one type.  ``versions`` holds one row per key and time.
    A row with a NULL key or time finds no version.
    """
    key = F.struct(*[F.col(c) for c in on])
    left = rows.select(key.alias("_key"), time.alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    right = versions.select(
        key.alias("_key"), version_time.alias("_time"), F.lit(0).alias("_side"), F.struct(*carry).alias("_version")
    )
    both = left.unionByName(right, allowMissingColumns=True)
    ordered = sorted_with_position(both, ["_key", "_time", "_side"])
    # The version with its key, as one value that can be handed on.
    seen = F.when(F.col("_side") == 0, F.struct("_key", "_version"))
    so_far = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    here = ordered.withColumn("_here", F.last(seen, ignorenulls=True).over(so_far))
    # One row per range.
    last = ordered.groupBy("_part").agg(F.max_by(seen, F.when(F.col("_side") == 0, F.col("_pos"))).alias("_last"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select("_part", F.last("_last", ignorenulls=True).over(earlier).alias("_handed"))
    found = here.filter("_side = 1").join(F.broadcast(handed), "_part").withColumn("_found", F.coalesce("_here", "_handed"))
    whole = F.lit(True)
    for c in on:
        whole = whole & F.col(f"_key.{c}").isNotNull()
    valid = whole & F.col("_time").isNotNull() & (F.col("_found._key") == F.col("_key"))
    return found.select("_row.*", *[F.when(valid, F.col(f"_found._version.{c}")).alias(c) for c in carry])
