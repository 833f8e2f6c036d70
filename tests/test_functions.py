"""Column expressions: exact ratios, status buckets, calendar, personal data."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.functions.calendar import date_key, iso_calendar_columns, utc_wall_clock
from shopstar.functions.codes import canonical_status, normalize_code
from shopstar.functions.numeric import ratio
from shopstar.operators.profiling import personal_data_kinds


def _half_away(n: Decimal, d: Decimal, scale: int):
    if d == 0:
        return None
    q = (abs(n) / abs(d)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q if (n < 0) == (d < 0) or q == 0 else -q


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**14), max_value=10**14),
            st.integers(min_value=-(10**12), max_value=10**12),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_ratio_is_exact(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-3)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(32,2), d decimal(32,3)")
    got = [r[0] for r in df.select(ratio("n", "d", 4)).collect()]
    want = [_half_away(n, d, 4) for n, d in rows]
    assert got == want


def test_ratio_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("100.01"), 2), (Decimal("-0.05"), 10), (Decimal("1.00"), 0)], "n decimal(22,2), d long")
    assert [r[0] for r in df.select(ratio("n", "d", 2)).collect()] == [Decimal("50.01"), Decimal("-0.01"), None]


def test_status_buckets():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    raw = [" WC-COMPLETED ", "processing", "wc-on-hold", "Pending", "wc-cancelled", "refunded", "wc-failed", "shipped", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    assert [r[0] for r in df.select(canonical_status("s")).collect()] == [
        "paid", "paid", "pending", "pending", "cancelled", "refunded", "other", "other", "other"
    ]
    assert [r[0] for r in spark.createDataFrame([(" tide ",)], "s string").select(normalize_code("s")).collect()] == ["TIDE"]


def test_calendar_matches_python_over_many_years(spark):
    days = spark.range(0, 50 * 366).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    cols = iso_calendar_columns("date")
    out = days.select("date", cols["iso_year"].alias("y"), cols["iso_week"].alias("w"), cols["day_of_week_iso"].alias("d"), cols["week_start_date"].alias("m"), cols["date_key"].alias("k"))
    for r in out.collect():
        y, w, d = r["date"].isocalendar()
        assert (r["y"], r["w"], r["d"]) == (y, w, d)
        assert r["m"] == r["date"] - dt.timedelta(days=d - 1)
        assert r["k"] == r["date"].year * 10000 + r["date"].month * 100 + r["date"].day


def test_utc_wall_clock_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-03-10 07:30:00 UTC' AS t")
        row = df.select(utc_wall_clock("t").alias("w"), date_key(utc_wall_clock("t")).alias("k")).first()
        assert row["w"] == dt.datetime(2024, 3, 10, 7, 30) and row["k"] == 20240310
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_personal_data_shapes(spark):
    # Made-up values for the test.
    values = ["ann.lee@mail.example", "a@b", " +1-555-0175 ", "555 0100 22", "192.0.2.107", "300.1.1.1", "cus_a021af", "x @y.z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    kinds = personal_data_kinds(F.col("v"))
    got = [(r["e"], r["p"], r["i"]) for r in df.select(kinds["email"].alias("e"), kinds["phone"].alias("p"), kinds["ipv4"].alias("i")).collect()]
    assert got == [
        (True, False, False),
        (False, False, False),
        (False, True, False),
        (False, True, False),
        (False, False, True),
        (False, False, False),
        (False, False, False),
        (False, False, False),
    ]
