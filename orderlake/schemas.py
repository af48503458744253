"""Explicit schemas. The library never uses schema inference on text sources."""

import re
from collections.abc import Iterable

# Required columns for every order file, in the order used for messages and exports.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "total_amount",
    "status",
    "order_date",
    "updated_at",
)
CLEAN_ORDER_COLUMNS = tuple(
    "order_status" if name == "status" else name for name in ORDER_COLUMNS
)

# Valid order statuses after cleaning.
ORDER_STATUSES = ("completed", "shipped", "processing", "cancelled")

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(23,2)"
PERCENT = "decimal(5,2)"
# Raw tables keep fractional cents and units; the silver layer rounds them.
UNROUNDED = "decimal(16,6)"

ORDER_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": MONEY,
    "discount_pct": PERCENT,
    "total_amount": MONEY,
    "status": "string",
    "order_date": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}
RAW_ORDER_TYPES = {**ORDER_TYPES, "unit_price": UNROUNDED, "total_amount": UNROUNDED}
RAW_CUSTOMER_TYPES = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "state": "string",
    "membership_tier": "string",
    "created_at": "string",
}
RAW_PRODUCT_TYPES = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": UNROUNDED,
    "active": "boolean",
}
RAW_INVENTORY_TYPES = {
    "product_id": "bigint",
    "warehouse": "string",
    "quantity_on_hand": UNROUNDED,
    "reorder_level": "int",
    "last_updated": "string",
}
REQUEST_TYPES = {
    "request_id": "bigint",
    "batch_date": "date",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "discount_pct": PERCENT,
    "status": "string",
    "order_date": "timestamp_ntz",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def undeclared_columns(
    source_columns: Iterable[str], declared: Iterable[str]
) -> dict[str, str]:
    """Map each undeclared source column to a sanitized, unique name for the raw table."""
    declared, column_mapping = set(declared), {}
    used_names = {*declared, "loaded_at", "batch"}
    for name in source_columns:
        if name not in declared:
            safe_name = re.sub(r"\W", "_", name) or "unnamed"
            while safe_name.lower() in used_names:
                safe_name += "_"
            used_names.add(safe_name.lower())
            column_mapping[name] = safe_name
    return column_mapping
