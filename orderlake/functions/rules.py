"""Business rules shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_STATUSES

# Daily order files are named orders_YYYY-MM-DD.csv, so sorting by name gives delivery order.
ORDER_FILE_PREFIX = "orders_"
ORDER_FILE_SUFFIX = ".csv"
ORDER_FILE_PATTERN = f"{ORDER_FILE_PREFIX}*{ORDER_FILE_SUFFIX}"

# Stock statuses, most severe first.
OUT_OF_STOCK, LOW_STOCK, HEALTHY = STOCK_STATUSES = (
    "OUT_OF_STOCK",
    "LOW_STOCK",
    "HEALTHY",
)


def is_order_file() -> Column:
    """Check whether `file_name` matches the daily order file pattern (case-sensitive)."""
    file_name = F.col("file_name")
    return file_name.startswith(ORDER_FILE_PREFIX) & file_name.endswith(
        ORDER_FILE_SUFFIX
    )


def normalize_status() -> Column:
    """Trim and lowercase the raw `status`; null if the field is empty."""
    return F.lower(F.trim(F.nullif("status", F.lit(""))))


def has_unknown_status() -> Column:
    """Check whether the raw `status` is outside the accepted values; null if it is missing."""
    return ~normalize_status().isin(*ORDER_STATUSES)


def has_missing_required_value() -> Column:
    """Check whether a typed order has a null customer id, product id or quantity."""
    return F.expr("customer_id IS NULL OR product_id IS NULL OR quantity IS NULL")


def is_cancelled() -> Column:
    """Check whether a cleaned order was cancelled; null if its status is null."""
    return F.col("order_status") == "cancelled"


def is_sale() -> Column:
    """Check whether a cleaned order is a sale. Includes open orders and excludes null statuses."""
    return F.col("order_status") != "cancelled"


def stock_status() -> Column:
    """Classify an inventory row. A null quantity or reorder level does not imply a shortage."""
    quantity = F.col("quantity_on_hand")
    return (
        F.when(quantity == 0, OUT_OF_STOCK)
        .when(quantity <= F.col("reorder_level"), LOW_STOCK)
        .otherwise(HEALTHY)
    )
