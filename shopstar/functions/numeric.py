"""Exact decimal ratios.

``round(a / b, s)`` on wide decimals is not safe in Spark: when the operand
precisions are large, the quotient keeps only six decimal places and the
final rounding becomes a double rounding.  ``ratio`` therefore works on
unscaled integers -- every input has at most three decimal places (money
two, quantities three, counts none) -- and rounds half away from zero with
an exact integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INPUT_PLACES = 3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_decimal(col: Column | str, precision: int, scale: int) -> Column:
    return _c(col).cast(f"decimal({precision},{scale})")


def _unscaled(col: Column) -> Column:
    """``col`` in units of 10^-3 as an integer-valued decimal(38,0)."""
    return (col.cast(f"decimal(38,{_INPUT_PLACES})") * F.lit(10**_INPUT_PLACES)).cast("decimal(38,0)")


def ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``round(num / den, scale)`` half away from zero, as decimal(38, scale);
    NULL when ``den`` is NULL or zero.  Exact for inputs with at most three
    decimal places."""
    n = _unscaled(_c(num)) * F.lit(10**scale)
    d = _unscaled(_c(den))
    top = F.abs(n) * F.lit(2) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, (signed * unit).cast(f"decimal(38,{scale})"))


def share(part: Column | str, total: Column | str, scale: int = 4) -> Column:
    """A fraction of a group total, rounded once to ``scale`` places."""
    return ratio(part, total, scale)
