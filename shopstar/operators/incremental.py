"""Apply order extract batches as upserts into order staging.

A batch is one ``loaded_at``.  Within a batch, exact repeats count once and a
key whose rows differ is rejected for that batch; rows failing validation
are rejected too.  An accepted batch row replaces the staged row of its key
(or inserts it); a rejected one leaves the earlier staged row.  Applying
several consecutive batches at once gives the same result as applying them
one by one: per key, the row of the latest batch in which it was accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators import staging
from shopstar.schemas import ORDER_COLUMNS, ORDER_KEY


def accepted_batch_rows(batches: DataFrame, store_codes: DataFrame) -> DataFrame:
    """Per key, its accepted row of the latest batch among ``batches``."""
    src = staging.normalize_codes(batches)
    whole = F.struct(*[F.col(c) for c in src.columns])
    per_batch = src.groupBy(*ORDER_KEY, F.col("loaded_at").alias("_batch")).agg(
        F.max(whole).alias("latest"), F.min(whole).alias("_lo")
    )
    resolved = per_batch.select(
        *ORDER_KEY,
        "_batch",
        "latest",
        (~F.col("latest").eqNullSafe(F.col("_lo"))).alias("conflict"),
    )
    accepted = staging.judge_orders(resolved, store_codes).accepted
    return newest_rows(accepted)


def newest_rows(accepted: DataFrame) -> DataFrame:
    """Staging after applying all batches of ``accepted``: each key's row of
    the latest batch in which it was accepted."""
    values = [c for c in ORDER_COLUMNS if c not in (*ORDER_KEY, "loaded_at")]
    newest = accepted.groupBy(*ORDER_KEY).agg(F.max(F.struct("loaded_at", *values)).alias("_r"))
    return newest.select(*[F.col(c) if c in ORDER_KEY else F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS])
