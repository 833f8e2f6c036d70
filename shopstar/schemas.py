"""Declared columns and string widths of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

ORDER_COLUMNS = (
    "store_code",
    "src_db",
    "loaded_at",
    "order_id",
    "order_created_utc",
    "order_created_gmt",
    "status_raw",
    "net_revenue",
    "customer_key",
)
ORDER_KEY = ("store_code", "order_id")
ORDER_WIDTHS = {"src_db": 80, "status_raw": 50, "customer_key": 100}

ITEM_COLUMNS = (
    "store_code",
    "src_db",
    "loaded_at",
    "order_item_id",
    "order_id",
    "product_id",
    "variation_id",
    "sku",
    "quantity",
    "line_total",
)
ITEM_KEY = ("store_code", "order_item_id")
ITEM_WIDTHS = {"sku": 100}

STORE_COLUMNS = (
    "store_key",
    "store_code",
    "store_name",
    "currency_code",
    "timezone_iana",
    "src_db",
    "notes",
    "created_at",
    "updated_at",
)
STORE_ATTRIBUTES = ("store_name", "currency_code", "timezone_iana", "src_db", "notes")
STORE_WIDTHS = {"store_code": 10, "store_name": 100, "notes": 255, "src_db": 80, "timezone_iana": 64}
STORE_DEFAULTS = {"currency_code": "USD", "timezone_iana": "UTC"}

DATE_COLUMNS = (
    "date_key",
    "date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day",
    "day_of_week_iso",
    "day_name",
    "is_weekend",
    "iso_year",
    "iso_week",
    "iso_yearweek",
    "week_start_date",
    "week_end_date",
    "created_at",
)

PRODUCT_COLUMNS = (
    "product_key",
    "store_key",
    "store_code",
    "product_id",
    "variation_id",
    "sku",
    "created_at",
    "updated_at",
)

FACT_ORDER_COLUMNS = (
    "store_key",
    "store_code",
    "order_id",
    "order_created_utc",
    "date_key",
    "status_raw",
    "status_canonical",
    "net_revenue",
    "src_db",
    "loaded_at",
)

FACT_ITEM_COLUMNS = (
    "store_key",
    "store_code",
    "order_id",
    "order_item_id",
    "order_created_utc",
    "date_key",
    "product_key",
    "product_id",
    "variation_id",
    "sku",
    "quantity",
    "line_total",
    "src_db",
    "loaded_at",
)

@dataclass(frozen=True)
class ColumnRule:
    """A column as a warehouse table declares it."""

    name: str
    data_type: str
    required: bool
    width: int | None


# A column has one type and width wherever it stands.
_TYPES = {
    "bigint": ("order_id", "order_item_id", "product_id", "variation_id", "product_key"),
    "int": (
        "store_key", "date_key", "year", "quarter", "month", "day", "day_of_week_iso", "is_weekend",
        "iso_year", "iso_week", "iso_yearweek",
    ),
    "timestamp": ("loaded_at", "created_at", "updated_at"),
    "timestamp_ntz": ("order_created_utc", "order_created_gmt"),
    "date": ("date", "week_start_date", "week_end_date"),
    "decimal(12,2)": ("net_revenue", "line_total"),
    "decimal(12,3)": ("quantity",),
}
_TYPE_OF = {name: data_type for data_type, names in _TYPES.items() for name in names}
_WIDTHS = STORE_WIDTHS | ORDER_WIDTHS | ITEM_WIDTHS | {"currency_code": 3, "status_canonical": 20, "month_name": 12, "day_name": 12}
_OPTIONAL = {"src_db", "notes", "status_raw", "customer_key", "order_created_gmt"}


def _rules(columns: tuple[str, ...], *optional: str) -> tuple[ColumnRule, ...]:
    return tuple(
        ColumnRule(c, _TYPE_OF.get(c, "string"), c not in _OPTIONAL.union(optional), _WIDTHS.get(c)) for c in columns
    )


TABLES = {
    "stg_orders": _rules(ORDER_COLUMNS),
    "stg_order_items": _rules(ITEM_COLUMNS, "variation_id", "sku"),
    "dim_store": _rules(STORE_COLUMNS),
    "dim_date": _rules(DATE_COLUMNS),
    "dim_product": _rules(PRODUCT_COLUMNS),
    "fact_orders": _rules(FACT_ORDER_COLUMNS, "loaded_at"),
    "fact_order_items": _rules(FACT_ITEM_COLUMNS, "loaded_at"),
}

# Columns that identify a person or a single order; never published to BI.
PERSONAL_COLUMNS = ("customer_key", "billing_email", "billing_phone", "customer_ip")
ROW_LEVEL_COLUMNS = ("order_id", "order_item_id")
