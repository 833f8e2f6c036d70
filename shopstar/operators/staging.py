"""Staging: one current, validated version per source key.

Extract logs hold every version of an order or line that any refresh
delivered, with exact repeats.  Staging keeps, per key, the rows of the
latest ``loaded_at``; if those still differ the key is rejected.

Resolving versions is one map-side-combinable aggregation per key: the greatest
and the least row of the latest load by their hash, which differ if that load
contradicts itself.  A key or a group of copies holding a large share of the
data is collapsed on each mapper before anything is shuffled, and no group is
ever collected into a list.  Refused source rows are looked up afterwards, by
the few keys that were rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.codes import normalize_code
from shopstar.schemas import ITEM_COLUMNS, ITEM_KEY, ITEM_WIDTHS, ORDER_COLUMNS, ORDER_KEY, ORDER_WIDTHS, PERSONAL_COLUMNS
from shopstar.session import materialize

Keep = Callable[[DataFrame], DataFrame]

REASONS = (
    "duplicate_key",
    "unknown_store",
    "negative_id",
    "too_long",
    "null_created",
    "null_revenue",
    "null_product",
    "null_quantity",
    "null_line_total",
    "orphan_order",
)


@dataclass(frozen=True)
class Staged:
    """Accepted rows plus one row per rejected key.

    ``rejected`` columns: the key, ``reasons`` (array of reason codes) and
    ``row`` (the staging columns of the latest version; NULL for conflicting keys).
    """

    accepted: DataFrame
    rejected: DataFrame


def normalize_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("store_code", normalize_code("store_code"))


def by_id_first(key: Sequence[str]) -> list[str]:
    """A source key with its id before its shop.  Grouping and joining sort by the
    key, and ids tell rows apart at the first comparison; shop codes rarely do."""
    return [c for c in key if c != "store_code"] + [c for c in key if c == "store_code"]


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row; a missing value differs from any other."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def resolve_versions(df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """One row per key: ``latest`` (the struct of ``columns`` at the latest
    ``loaded_at``) and ``conflict`` (latest rows differ, in whatever column).

    Rows are compared by their hash, so other columns, such as names and personal
    data, are read but never shuffled."""
    load = F.unix_micros("loaded_at")
    hashed = df.withColumn("_hash", row_hash(df))
    # Rows without a load time count as the oldest on both sides.
    per_key = hashed.groupBy(*by_id_first(key)).agg(
        F.max(F.struct(load.alias("load"), F.col("_hash"), *[F.col(c) for c in columns if c not in key])).alias("_hi"),
        F.min(F.struct(load.isNull().alias("no_load"), (-load).alias("load"), F.col("_hash"))).alias("_lo"),
    )
    latest = F.struct(*[F.col(c) if c in key else F.col(f"_hi.{c}").alias(c) for c in columns])
    conflict = (F.col("_hi._hash") != F.col("_lo._hash")).alias("conflict")
    return per_key.select(*key, *([latest.alias("latest")] if columns else []), conflict)


def _latest(name: str) -> Column:
    return F.col(f"latest.{name}")


def order_rules() -> list[tuple[str, Column]]:
    """What an order version must not be, whatever else is loaded."""
    return [
        ("negative_id", F.col("order_id") < 0),
        ("too_long", _latest_too_long(ORDER_WIDTHS)),
        ("null_created", _latest("order_created_utc").isNull()),
        ("null_revenue", _latest("net_revenue").isNull()),
    ]


def item_rules() -> list[tuple[str, Column]]:
    """What a line version must not be, whatever else is loaded."""
    return [
        ("too_long", _latest_too_long(ITEM_WIDTHS)),
        ("null_product", _latest("product_id").isNull()),
        ("null_quantity", _latest("quantity").isNull()),
        ("null_line_total", _latest("line_total").isNull()),
    ]


def reasons_of(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reasons that apply; differing rows of one load are judged no further."""
    found = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]))
    return F.when(F.col("conflict"), F.array(F.lit("duplicate_key"))).otherwise(found)


def _split(
    resolved: DataFrame, key: Sequence[str], columns: Sequence[str], checks: Sequence[tuple[str, Column]], keep: Keep | None = None
) -> Staged:
    """Turn resolved versions plus rule columns into accepted and rejected.

    Both read the same judged versions; ``keep`` may store those, so that the
    log is resolved once for the two.
    """
    judged = resolved.select(
        *[F.col(c) if c in key else _latest(c).alias(c) for c in columns], "conflict", reasons_of(checks).alias("reasons")
    )
    judged = keep(judged) if keep else judged
    accepted = judged.filter(F.size("reasons") == 0).select(*columns)
    rejected = judged.filter(F.size("reasons") > 0).select(
        *key,
        "reasons",
        F.when(~F.col("conflict"), F.struct(*columns)).alias("row"),
    )
    return Staged(accepted, rejected)


def _flag_membership(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Left join a set of distinct keys and flag the rows that found one."""
    marks = keys.select(*on).withColumn(flag, F.lit(True))
    return df.join(marks, by_id_first(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _missing_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The distinct keys on rows of ``df`` that a set of keys lacks; keys with NULLs aside."""
    return df.select(*by_id_first(on)).dropna().distinct().join(keys, by_id_first(on), "left_anti")


def judge_orders(resolved: DataFrame, store_codes: DataFrame, keep: Keep | None = None) -> Staged:
    """Apply the order rules to resolved versions (see ``resolve_versions``)."""
    known = _flag_membership(resolved, F.broadcast(store_codes.select("store_code").distinct()), ["store_code"], "_known")
    return _split(known, ORDER_KEY, ORDER_COLUMNS, [("unknown_store", ~F.col("_known")), *order_rules()], keep)


def stage_orders(order_extract: DataFrame, store_codes: DataFrame, keep: Keep | None = None) -> Staged:
    """Order staging under the warehouse rules.

    ``store_codes`` holds the ``store_code`` of every shop in the shop
    dimension (a bounded master table).  Personal-data columns take part in
    the version comparison but never reach the output.  ``keep`` may store the
    judged versions (see ``_split``).
    """
    src = normalize_codes(order_extract)
    return judge_orders(resolve_versions(src, ORDER_KEY, ORDER_COLUMNS), store_codes, keep)


def _latest_too_long(widths: Mapping[str, int]) -> Column:
    cond = F.lit(False)
    for name, width in widths.items():
        cond = cond | F.coalesce(F.length(_latest(name)) > width, F.lit(False))
    return cond


def stage_order_items(item_extract: DataFrame, staged_orders: DataFrame, keep: Keep | None = None) -> Staged:
    """Line staging: latest version per line, tied to a staged order of its
    shop (which also rules out unknown shops)."""
    src = normalize_codes(item_extract)
    resolved = resolve_versions(src, ITEM_KEY, ITEM_COLUMNS)
    with_order = resolved.withColumn("order_id", F.col("latest.order_id"))
    orders = staged_orders.select(*ORDER_KEY)
    if keep:
        # Stored first: of known size, few missing orders are broadcast and the lines aren't shuffled again.
        missing = keep(_missing_keys(src, orders, ORDER_KEY))
        flagged = _flag_membership(with_order, missing, ORDER_KEY, "_orphan")
        orphan = F.col("_orphan") | F.col("order_id").isNull() | F.col("store_code").isNull()
    else:
        flagged = _flag_membership(with_order, orders, ORDER_KEY, "_has_order")
        orphan = ~F.col("_has_order")
    judged = flagged.withColumn("_orphan", orphan).drop("order_id")
    return _split(judged, ITEM_KEY, ITEM_COLUMNS, [*item_rules(), ("orphan_order", F.col("_orphan"))], keep)


def quarantine_rows(extract: DataFrame, rejected: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rejected source rows themselves with their reasons: every row of a
    conflicting key, the latest-loaded rows of any other rejected key.  Columns
    with personal data are left out."""
    src = normalize_codes(extract)
    marks = rejected.select(
        *key,
        "reasons",
        F.col("row.loaded_at").alias("_latest_loaded_at"),
    )
    # Stored first: of known size, few keys are broadcast and the log isn't shuffled.
    marks = materialize(marks, "refused-keys")
    joined = src.join(marks, list(key), "inner")
    return joined.filter(
        F.col("_latest_loaded_at").isNull() | (F.col("loaded_at") == F.col("_latest_loaded_at"))
    ).drop("_latest_loaded_at", *PERSONAL_COLUMNS)


def reject_summary(refused: DataFrame, source_table: str, key: Sequence[str]) -> DataFrame:
    """Refused rows (see ``quarantine_rows``) and distinct keys per source
    table, shop and reason."""
    per_key = refused.groupBy(*key, "reasons").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        per_key.select("store_code", F.explode("reasons").alias("reason"), "row_count")
        .groupBy("store_code", "reason")
        .agg(F.sum("row_count").cast("long").alias("row_count"), F.count(F.lit(1)).alias("key_count"))
        .select(F.lit(source_table).alias("source_table"), "store_code", "reason", "row_count", "key_count")
    )
