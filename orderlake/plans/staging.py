"""Silver layer: clean and cast raw tables without filtering, deduplicating or imputing.

Columns are SQL expression strings so that one definition serves both DataFrames and stored views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlake.functions.parsing import fail_if_invalid, parse_timestamp_ntz
from orderlake.schemas import MONEY, ORDER_TYPES, PERCENT


@dataclass(frozen=True)
class StagingModel:
    """Column transformations that clean the raw table named `source`."""

    source: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"stg_{self.source}"

    def __call__(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Clean `raw_df`, keeping `passthrough_columns` unchanged."""
        return raw_df.selectExpr(*self.columns, *passthrough_columns)

    def query(self, relation: str, *passthrough_columns: str) -> str:
        """Return the equivalent SQL query over a table name or parenthesized subquery."""
        return (
            f"SELECT {', '.join([*self.columns, *passthrough_columns])} FROM {relation}"
        )

    def publish(self, raw_df: DataFrame) -> DataFrame:
        """Register the temporary view `silver_<name>` over `raw_df` and return the cleaned columns.

        The view also includes `loaded_at` if `raw_df` has it.
        """
        cleaned_df = self(raw_df, *{"loaded_at"}.intersection(raw_df.columns))
        cleaned_df.createOrReplaceTempView(f"silver_{self.name}")
        return cleaned_df.drop("loaded_at")


clean_orders = StagingModel(
    "orders",
    (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        f"CAST(unit_price AS {MONEY}) AS unit_price",
        f"CAST(discount_pct AS {PERCENT}) AS discount_pct",
        f"CAST(total_amount AS {MONEY}) AS total_amount",
        "lower(trim(status)) AS order_status",
        "order_date",
        "updated_at",
    ),
)

clean_customers = StagingModel(
    "customers",
    (
        "customer_id",
        "trim(first_name) AS first_name",
        "trim(last_name) AS last_name",
        "lower(trim(email)) AS email",
        "upper(trim(state)) AS state",
        "trim(membership_tier) AS membership_tier",
        f"date({fail_if_invalid('created_at', parse_timestamp_ntz('created_at'))}) AS customer_created_date",
    ),
)

clean_products = StagingModel(
    "products",
    (
        "product_id",
        "trim(product_name) AS product_name",
        "trim(category) AS category",
        f"CAST(price AS {MONEY}) AS product_price",
        "active AS is_active",
    ),
)

clean_inventory = StagingModel(
    "inventory",
    (
        "product_id",
        "trim(warehouse) AS warehouse",
        "CAST(bround(quantity_on_hand) AS int) AS quantity_on_hand",
        "reorder_level",
        f"{fail_if_invalid('last_updated', parse_timestamp_ntz('last_updated'))} AS last_updated",
    ),
)

STAGING_MODELS = (clean_orders, clean_customers, clean_products, clean_inventory)


def round_order_amounts(raw_orders: DataFrame) -> DataFrame:
    """Round raw order amounts to cents, preserving the original status and `source_file`."""
    columns = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in ORDER_TYPES.items()
    )
    return raw_orders.selectExpr(*columns, "source_file")
