"""Column expressions shared by the operators."""

from shopstar.functions.calendar import date_key, iso_calendar_columns, months_between_dates, utc_wall_clock
from shopstar.functions.codes import canonical_status, normalize_code, STATUS_BUCKETS
from shopstar.functions.numeric import as_decimal, ratio, share
from shopstar.functions.text import SKU_COLLATION, sku_match_key

__all__ = [
    "STATUS_BUCKETS",
    "SKU_COLLATION",
    "as_decimal",
    "canonical_status",
    "date_key",
    "iso_calendar_columns",
    "months_between_dates",
    "normalize_code",
    "ratio",
    "share",
    "sku_match_key",
    "utc_wall_clock",
]
