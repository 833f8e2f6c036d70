"""Shop codes and order status buckets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical bucket of each raw order status, after trimming, lower-casing and
# dropping a leading "wc-".  Anything not listed (failed, drafts, shop-specific
# values, NULL) falls into "other".
STATUS_BUCKETS: Mapping[str, str] = {
    "completed": "paid",
    "processing": "paid",
    "pending": "pending",
    "on-hold": "pending",
    "cancelled": "cancelled",
    "refunded": "refunded",
}

OTHER_STATUS = "other"


def normalize_code(col: Column | str) -> Column:
    """Shop code as the warehouse keys it: spaces trimmed, upper case."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def status_core(col: Column | str) -> Column:
    """Raw status reduced to its core word: trimmed, lower case, no 'wc-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.trim(c)), r"^wc-", "")


def canonical_status(col: Column | str, mapping: Mapping[str, str] | None = None) -> Column:
    """Bucket a raw status into paid, pending, cancelled, refunded or other.

    Never NULL.  ``mapping`` replaces the default raw-to-bucket table.
    """
    mapping = STATUS_BUCKETS if mapping is None else mapping
    core = status_core(col)
    by_bucket: dict[str, list[str]] = {}
    for raw, bucket in mapping.items():
        by_bucket.setdefault(bucket, []).append(raw)
    expr = None
    for bucket, raws in by_bucket.items():
        cond = core.isin(raws)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(OTHER_STATUS)) if expr is not None else F.lit(OTHER_STATUS)
