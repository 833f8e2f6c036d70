"""Text matching rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock codes that differ only in letter case, accents or trailing spaces name
# the same product variant.
SKU_COLLATION = "UNICODE_CI_AI_RTRIM"


def sku_match_key(col: Column | str) -> Column:
    """A stock code under the variant-matching collation (for grouping and
    equi-joins; Spark hashes and compares it by the collation)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, SKU_COLLATION)
