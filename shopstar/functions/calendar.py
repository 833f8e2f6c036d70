"""Calendar expressions.  Order times are UTC wall clocks (timestamp_ntz), so
nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """Integer yyyymmdd of a date or a UTC wall-clock time."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_wall_clock(col: Column | str) -> Column:
    """An instant (timestamp) as its UTC wall clock (timestamp_ntz).

    Pure microsecond arithmetic, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), _epoch_ntz())


def months_between_dates(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to that of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def iso_calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """The calendar attributes of a date column, in dimension order.

    ISO weekday runs 1 (Monday) to 7; ISO year and week follow ISO 8601;
    month and day names are full English names.
    """
    d = F.col(date_col)
    iso_year = F.extract(F.lit("YEAROFWEEK"), d).cast("int")
    iso_week = F.weekofyear(d).cast("int")
    week_start = F.trunc(d, "week")
    dow = (F.weekday(d) + 1).cast("int")
    return {
        "date_key": date_key(d),
        "date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week_iso": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.when(dow >= 6, 1).otherwise(0).cast("int"),
        "iso_year": iso_year,
        "iso_week": iso_week,
        "iso_yearweek": (iso_year * 100 + iso_week).cast("int"),
        "week_start_date": week_start,
        "week_end_date": F.date_add(week_start, 6),
    }
