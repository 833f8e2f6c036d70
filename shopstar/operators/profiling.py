"""Profiles of the raw extract logs, taken before staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.calendar import months_between_dates, utc_wall_clock
from shopstar.functions.codes import canonical_status, normalize_code
from shopstar.operators.staging import normalize_codes, resolve_versions


def extract_duplicate_keys(extract: DataFrame, key: list[str], source_table: str) -> DataFrame:
    """Repeats and conflicting versions per shop of one extract log."""
    src = normalize_codes(extract)
    whole_rows = src.groupBy(*src.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_shop_rows = whole_rows.groupBy("store_code").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    versions = src.groupBy(*key, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per_key_versions = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("_loads"))
    resolved = resolve_versions(src, key).select(*key, "conflict").join(per_key_versions, list(key))
    per_shop_keys = resolved.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("key_count"),
        F.sum(F.when(F.col("_loads") > 1, 1).otherwise(0)).cast("long").alias("versioned_keys"),
        F.sum(F.when(F.col("conflict"), 1).otherwise(0)).cast("long").alias("conflicting_keys"),
    )
    out = per_shop_rows.join(per_shop_keys, "store_code")
    return out.select(
        F.lit(source_table).alias("source_table"),
        "store_code",
        F.col("row_count").cast("long"),
        "key_count",
        (F.col("row_count") - F.col("key_count")).cast("long").alias("surplus_rows"),
        (F.col("row_count") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
        "versioned_keys",
        "conflicting_keys",
    )


def extract_orphan_items(order_extract: DataFrame, item_extract: DataFrame) -> DataFrame:
    """Line keys whose order is in no order extract of the same shop."""
    orders = normalize_codes(order_extract).select("store_code", "order_id").distinct().withColumn("_known", F.lit(True))
    lines = normalize_codes(item_extract).select("store_code", "order_item_id", "order_id").distinct()
    flagged = lines.join(orders, ["store_code", "order_id"], "left")
    orphan = F.col("_known").isNull()
    return flagged.groupBy("store_code").agg(
        F.count_distinct("order_item_id").alias("lines"),
        F.count_distinct(F.when(orphan, F.col("order_item_id"))).alias("orphan_lines"),
        F.count_distinct(F.when(orphan, F.col("order_id"))).alias("orphan_orders"),
    )


def _count_if(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)


def extract_measure_sanity(order_extract: DataFrame, item_extract: DataFrame) -> DataFrame:
    rev = F.col("net_revenue")
    orders = normalize_codes(order_extract).groupBy("store_code").agg(
        _count_if(rev.isNull(), "null_net_revenue"),
        _count_if(rev < 0, "neg_net_revenue"),
        _count_if(rev == 0, "zero_net_revenue"),
    )
    qty, total = F.col("quantity"), F.col("line_total")
    items = normalize_codes(item_extract).groupBy("store_code").agg(
        _count_if(qty.isNull(), "null_qty"),
        _count_if(qty < 0, "neg_qty"),
        _count_if(qty == 0, "zero_qty"),
        _count_if(qty != F.floor(qty), "fractional_qty"),
        _count_if(total.isNull(), "null_line_total"),
        _count_if(total < 0, "neg_line_total"),
    )
    both = orders.join(items, "store_code", "full_outer")
    counts = [c for c in both.columns if c != "store_code"]
    return both.select("store_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def _cell(field: T.StructField) -> Column:
    """A value as text that is equal for equal values only."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(field.dataType, T.FractionalType) and not isinstance(field.dataType, T.DecimalType):
        c = c + F.lit(0.0)  # -0.0 equals 0.0
    return c.cast("string")


def extract_null_profile(table: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values and blank
    strings, from one pass over the table.

    Each value is counted as a short row of its own, so that a task holds only
    column and value of the distinct ones, however wide the table is.
    """
    fields = table.schema.fields
    cells = [F.struct(F.lit(i).alias("position"), _cell(f).alias("value")) for i, f in enumerate(fields)]
    counted = table.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.position", "c.value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counted.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("empty_strings"),
    )
    # One entry per column; an empty table has none, and zeros are reported.
    measures = ("row_count", "nulls", "distinct_values", "empty_strings")
    found = per_column.agg(F.map_from_entries(F.collect_list(F.struct("position", F.struct(*measures)))).alias("found"))
    names = F.array(*[F.lit(f.name) for f in fields])
    listed = found.select("found", F.posexplode(names).alias("position", "column_name"))
    of_column = F.try_element_at("found", F.col("position"))
    return listed.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[F.coalesce(of_column[m], F.lit(0)).cast("long").alias(m) for m in measures],
    )


def store_code_variants(order_extract: DataFrame, item_extract: DataFrame, dim_store: DataFrame) -> DataFrame:
    o = order_extract.groupBy(F.col("store_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("order_rows"))
    i = item_extract.groupBy(F.col("store_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("item_rows"))
    raw = o.join(i, "raw_code", "full_outer").withColumn("normalized", normalize_code("raw_code"))
    known = F.broadcast(dim_store.select(F.col("store_code").alias("normalized")).withColumn("known", F.lit(True)))
    return raw.join(known, "normalized", "left").select(
        "raw_code",
        "normalized",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("order_rows"), F.lit(0)).cast("long").alias("order_rows"),
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("long").alias("item_rows"),
    )


def unmapped_status_values(stg_orders: DataFrame) -> DataFrame:
    return (
        stg_orders.filter(canonical_status("status_raw") == "other")
        .groupBy("store_code", "status_raw")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def load_batch_summary(order_extract: DataFrame) -> DataFrame:
    """Per refresh batch and shop: rows, orders, new, re-sent and late."""
    src = normalize_codes(order_extract)
    per_batch_order = src.groupBy("loaded_at", "store_code", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("order_created_utc").alias("_created")
    )
    first_load = per_batch_order.groupBy("store_code", "order_id").agg(F.min("loaded_at").alias("_first_load"))
    joined = per_batch_order.join(first_load, ["store_code", "order_id"])
    is_new = F.col("loaded_at") == F.col("_first_load")
    load_month = F.trunc(F.to_date(utc_wall_clock("loaded_at")), "month")
    cutoff = F.add_months(load_month, -1)
    late = is_new & F.coalesce(F.to_date("_created") < cutoff, F.lit(False))
    agg = joined.groupBy("loaded_at", "store_code").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_orders"),
        _count_if(is_new, "new_orders"),
        _count_if(late, "late_orders"),
    )
    return agg.select(
        "loaded_at",
        "store_code",
        "row_count",
        "distinct_orders",
        "new_orders",
        (F.col("distinct_orders") - F.col("new_orders")).alias("resent_orders"),
        "late_orders",
    )


def order_load_lag(order_extract: DataFrame) -> DataFrame:
    src = normalize_codes(order_extract)
    per_load = src.groupBy("store_code", "order_id", "loaded_at").agg(F.min("order_created_utc").alias("_created"))
    first = per_load.groupBy("store_code", "order_id").agg(F.min(F.struct("loaded_at", "_created")).alias("_f"))
    known = first.filter(F.col("_f._created").isNotNull())
    lag = months_between_dates(F.to_date("_f._created"), F.to_date(utc_wall_clock("_f.loaded_at")))
    return known.groupBy("store_code", lag.alias("lag_months")).agg(F.count(F.lit(1)).alias("orders"))


# Shapes of personal data, matched against a whole trimmed value, any case.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"
PHONE_PATTERN = r"^\+?[0-9]+([- ][0-9]+)*$"
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def _is_ipv4(v: Column) -> Column:
    parts = [F.regexp_extract(v, IPV4_PATTERN, i).cast("int") for i in range(1, 5)]
    in_range = F.lit(True)
    for p in parts:
        in_range = in_range & (p <= 255)
    return v.rlike(IPV4_PATTERN) & in_range


def personal_data_kinds(value: Column) -> dict[str, Column]:
    v = F.lower(F.trim(value))
    digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
    return {
        "email": v.rlike(EMAIL_PATTERN) & (F.length(v) - F.length(F.regexp_replace(v, "@", "")) == 1),
        "phone": v.rlike(PHONE_PATTERN) & (digits >= 7),
        "ipv4": _is_ipv4(v),
    }


def personal_data_scan(table: DataFrame, table_name: str) -> DataFrame:
    """Values shaped like e-mail addresses, phone numbers or IPv4 addresses,
    per string column, counted in one pass over the table."""
    strings = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for name in strings:
        for kind, cond in personal_data_kinds(F.col(name)).items():
            aggs.append(F.sum(F.when(F.col(name).isNotNull() & cond, 1).otherwise(0)).cast("long").alias(f"{name}||{kind}"))
    wide = table.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"`{name}||{kind}`").alias("n"))
        for name in strings
        for kind in ("email", "phone", "ipv4")
    ]
    long = wide.select(F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "e.kind",
        F.col("e.n").alias("matching_values"),
    ).filter(F.col("matching_values") > 0)
