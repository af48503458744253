"""Control totals: small aggregates for reconciling the source and target of a transfer.

They group by unnormalized values, so whitespace and case changes are also detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum


def key_totals(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and distinct key count."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_ids")
    )


def customer_totals(raw_customers: DataFrame) -> DataFrame:
    """Compute control totals for raw customers by state."""
    text_columns = ("first_name", "last_name", "email", "membership_tier", "created_at")
    return raw_customers.groupBy("state").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("distinct_ids"),
        _count_nulls("email").alias("null_emails"),
        _count_characters(*text_columns).alias("text_length"),
    )


def order_totals(raw_orders: DataFrame) -> DataFrame:
    """Compute control totals for raw orders by order day, using unrounded amounts."""
    return raw_orders.groupBy(F.col("order_date").cast("date").alias("order_day")).agg(
        F.count("*").alias("row_count"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").cast("decimal(23,3)").alias("amount"),
        _count_nulls("status").alias("null_statuses"),
        F.max("updated_at").alias("last_updated_at"),
    )


def inventory_totals(raw_inventory: DataFrame) -> DataFrame:
    """Compute control totals for raw inventory by warehouse."""
    return raw_inventory.groupBy("warehouse").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity_on_hand").cast("decimal(23,1)").alias("units"),
        _count_nulls("quantity_on_hand").alias("null_quantities"),
        _count_nulls("last_updated").alias("undated_rows"),
    )


def catalog_totals(raw_products: DataFrame) -> DataFrame:
    """Compute control totals for the catalog by category, using unrounded prices."""
    return raw_products.groupBy("category").agg(
        F.count("*").alias("records"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_if("active").alias("active_records"),
        F.sum("price").cast("decimal(23,3)").alias("price_total"),
        _count_characters("product_name").alias("name_length"),
    )


def sales_totals(daily_sales: DataFrame) -> DataFrame:
    """Compute control totals for the daily sales mart by sales date."""
    return daily_sales.groupBy("sales_date").agg(
        F.count("*").alias("mart_rows"),
        F.count_distinct("category").alias("categories"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    )


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _count_characters(*columns: str) -> Column:
    return F.sum(F.length(F.concat_ws("", *columns)))
