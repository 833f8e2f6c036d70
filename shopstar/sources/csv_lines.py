"""Read raw CSV export files, given as one row per physical line.

Files are ``orders_<CODE>_<RUN>.csv`` and ``order_items_<CODE>_<RUN>.csv``:
UTF-8, comma separated, a header row (possibly behind a byte-order mark),
double-quote quoting with doubled quotes, an empty field meaning NULL and
times as ``yyyy-MM-dd HH:mm:ss`` (a quoted empty field ``""`` is an empty
string).  Column order differs by shop, so every
field is selected by its header name.  Parsing stays in the JVM
(regular expressions and array functions); nothing is read on the Spark
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.codes import normalize_code

# Expected columns of each export kind, in their canonical order.
ORDER_CSV_COLUMNS = (
    "store_code",
    "src_db",
    "order_id",
    "order_created_utc",
    "order_created_gmt",
    "status_raw",
    "net_revenue",
    "customer_key",
)
ITEM_CSV_COLUMNS = (
    "store_code",
    "src_db",
    "order_item_id",
    "order_id",
    "product_id",
    "variation_id",
    "sku",
    "quantity",
    "line_total",
)

FILE_PATTERN = r"^(orders|order_items)_(.+)_([^_]+)\.csv$"
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
ID_PATTERN = r"^[0-9]+$"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip the carriage return of every line and the byte-order mark of a
    header; tag each line with its file kind and the shop code of its name."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^﻿", "")).otherwise(line)
    return lines.select(
        "file_name",
        "line_no",
        line.alias("line"),
        F.regexp_extract("file_name", FILE_PATTERN, 1).alias("kind"),
        F.regexp_extract("file_name", FILE_PATTERN, 2).alias("file_code"),
    ).filter(F.col("kind") != "")


# A field behind its comma: quoted, with doubled quotes inside, or plain.
# Possessive repeats never look back, so a line takes time linear in its length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def _unquote(v: Column) -> Column:
    """A raw field as its value: an empty field is NULL; a quoted field
    loses its quotes and its doubled quotes (so ``""`` is an empty string)."""
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    inner = F.regexp_replace(F.regexp_replace(v, '^"|"$', ""), '""', '"')
    return F.when(quoted, inner).when(v != "", v)


def _fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1)), _unquote)


def headers(cleaned: DataFrame) -> DataFrame:
    """One row per file: its header names, quoted or not."""
    return cleaned.filter(F.col("line_no") == 1).select("file_name", "kind", _fields(F.col("line")).alias("header"))


def data_lines(cleaned: DataFrame) -> DataFrame:
    """Non-empty lines after the header, each with its parsed fields and its
    file's header."""
    body = cleaned.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return body.join(headers(cleaned).select("file_name", "header"), "file_name").withColumn("fields", _fields(F.col("line")))


def field(name: str) -> Column:
    """The field under header ``name`` (NULL if the file lacks the column)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def plain_id(v: Column) -> Column:
    """A plain integer 0..2^63-1, else NULL."""
    return F.when(v.rlike(ID_PATTERN), v.try_cast("long"))


def plain_decimal(v: Column, int_digits: int, places: int) -> Column:
    """A plain decimal with at most ``int_digits`` integer digits and
    ``places`` decimals (so it fits decimal(int_digits+places, places)),
    else NULL."""
    pattern = rf"^-?[0-9]{{1,{int_digits}}}(\.[0-9]{{1,{places}}})?$"
    return F.when(v.rlike(pattern), v.try_cast(f"decimal({int_digits + places},{places})"))


def wall_time(v: Column) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, else NULL."""
    parts = [F.regexp_extract(v, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(*parts)
    return F.when(v.rlike(TIME_PATTERN), made)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks])))


@dataclass(frozen=True)
class CsvRead:
    """Typed accepted rows and the rejected physical lines with reasons."""

    accepted: DataFrame
    rejected: DataFrame


def _store_code(code_field: Column) -> Column:
    return normalize_code(F.coalesce(code_field, F.col("file_code")))


def _line_hash() -> Column:
    """Tells repeats of a line without keeping its text."""
    return F.sha2("line", 256).alias("line_hash")


def _split_lines(judged: DataFrame, typed_names: list[str]) -> CsvRead:
    """Exact repeats of a line in one file count once; every repeat of a
    rejected line is listed under its own line number."""
    good = judged.filter(F.size("reasons") == 0)
    accepted = (
        good.groupBy("file_name", "line_hash")
        .agg(F.first(F.struct(*[F.col(c) for c in typed_names])).alias("_row"))
        .select("file_name", "_row.*")
    )
    rejected = judged.filter(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")
    return CsvRead(accepted, rejected)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the order files, typed, with its reasons."""
    parsed = data_lines(clean_lines(lines).filter(F.col("kind") == "orders"))
    order_id = plain_id(field("order_id"))
    revenue_text = field("net_revenue")
    revenue = plain_decimal(revenue_text, 10, 2)
    created = wall_time(field("order_created_utc"))
    code = _store_code(field("store_code"))
    typed = [
        code.alias("store_code"),
        field("src_db").alias("src_db"),
        order_id.alias("order_id"),
        created.alias("order_created_utc"),
        wall_time(field("order_created_gmt")).alias("order_created_gmt"),
        field("status_raw").alias("status_raw"),
        revenue.alias("net_revenue"),
        field("customer_key").alias("customer_key"),
    ]
    reasons = _reasons(
        [
            ("bad_order_id", order_id.isNull()),
            ("null_revenue", revenue_text.isNull()),
            ("bad_revenue", revenue_text.isNotNull() & revenue.isNull()),
            ("bad_time", created.isNull()),
            ("long_store_code", F.coalesce(F.length(code) > 10, F.lit(False))),
        ]
    )
    return parsed.select("file_name", "line_no", "line", _line_hash(), *typed, reasons.alias("reasons"))


def finish_orders(parsed: DataFrame) -> CsvRead:
    return _split_lines(parsed, list(ORDER_CSV_COLUMNS))


def read_order_csv(lines: DataFrame) -> CsvRead:
    """Typed order rows from the order export files."""
    return finish_orders(parse_order_lines(lines))


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the line files, typed, with the reasons that need
    no other file (the order check comes in ``finish_items``)."""
    parsed = data_lines(clean_lines(lines).filter(F.col("kind") == "order_items"))
    variation_text = field("variation_id")
    typed = {
        "store_code": _store_code(field("store_code")),
        "src_db": field("src_db"),
        "order_item_id": plain_id(field("order_item_id")),
        "order_id": plain_id(field("order_id")),
        "product_id": plain_id(field("product_id")),
        "variation_id": plain_id(variation_text),
        "sku": field("sku"),
        "quantity": plain_decimal(field("quantity"), 9, 3),
        "line_total": plain_decimal(field("line_total"), 10, 2),
    }
    staged = parsed.select(
        "file_name", "line_no", "line", _line_hash(), *[c.alias(n) for n, c in typed.items()], variation_text.alias("_variation_text")
    )
    reasons = _reasons(
        [
            ("bad_item_id", F.col("order_item_id").isNull()),
            ("bad_order_id", F.col("order_id").isNull()),
            ("bad_product_id", F.col("product_id").isNull()),
            ("bad_variation_id", F.col("_variation_text").isNotNull() & F.col("variation_id").isNull()),
            ("bad_quantity", F.col("quantity").isNull()),
            ("bad_line_total", F.col("line_total").isNull()),
            ("long_store_code", F.coalesce(F.length("store_code") > 10, F.lit(False))),
        ]
    )
    return staged.withColumn("reasons", reasons).drop("_variation_text")


def finish_items(parsed: DataFrame, orders: DataFrame) -> CsvRead:
    """Add the order check -- (shop, order id) among the accepted rows of
    ``orders`` -- and split accepted from rejected lines."""
    known = orders.select("store_code", "order_id").distinct().withColumn("_has_order", F.lit(True))
    checked = parsed.join(known, ["store_code", "order_id"], "left")
    orphan = F.col("order_id").isNotNull() & F.col("_has_order").isNull()
    reasons = F.array_sort(F.when(orphan, F.array_union(F.col("reasons"), F.array(F.lit("orphan_order")))).otherwise(F.col("reasons")))
    return _split_lines(checked.withColumn("reasons", reasons).drop("_has_order"), list(ITEM_CSV_COLUMNS))


def read_item_csv(lines: DataFrame, orders: DataFrame) -> CsvRead:
    """Typed line rows from the line export files; a line needs an order
    (same shop and order id) among the accepted rows of ``orders``."""
    return finish_items(parse_item_lines(lines), orders)


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, per file."""
    cleaned = clean_lines(lines)
    return cleaned.filter((F.col("line_no") > 1) & (F.col("line") != "")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines")
    )


def csv_reject_report(lines: DataFrame) -> DataFrame:
    """Every rejected data line of both export kinds with its reasons."""
    orders = read_order_csv(lines)
    items = read_item_csv(lines, orders.accepted)
    return orders.rejected.unionByName(items.rejected)


def csv_header_drift(lines: DataFrame) -> DataFrame:
    """Per file: expected columns missing, unexpected ones present, whether
    the expected ones are out of order, and the number of data lines."""
    cleaned = clean_lines(lines)
    expected = F.when(F.col("kind") == "orders", F.array(*[F.lit(c) for c in ORDER_CSV_COLUMNS])).otherwise(
        F.array(*[F.lit(c) for c in ITEM_CSV_COLUMNS])
    )
    heads = headers(cleaned).withColumn("expected", expected)
    present_expected = F.filter(F.col("header"), lambda h: F.array_contains(F.col("expected"), h))
    expected_present = F.filter(F.col("expected"), lambda e: F.array_contains(F.col("header"), e))
    counts = data_line_counts(lines)
    return heads.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        F.array_sort(F.array_except(F.col("expected"), F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), F.col("expected"))).alias("extra"),
        (present_expected != expected_present).alias("reordered"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
    )
