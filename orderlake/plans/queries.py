"""The nine warehouse models, each built from a folder of extracts.

Silver models are published as temporary views. Gold models are written as tables and read back.
They are stored under `target` if given, and otherwise in the cluster's shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import Dataset
from orderlake.plans import marts, staging
from orderlake.sources.tables import write_and_reload


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders with amounts rounded to cents and a normalized status."""
    return staging.clean_orders.publish(Dataset(spark, data_dir).table("order_history"))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with standardized names, emails, states and creation dates."""
    return staging.clean_customers.publish(
        Dataset(spark, data_dir).table("crm_customers")
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products with trimmed names and prices rounded to cents."""
    return staging.clean_products.publish(
        Dataset(spark, data_dir).table("product_catalog")
    )


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage inventory with integer quantities and parsed timestamps."""
    return staging.clean_inventory.publish(
        Dataset(spark, data_dir).table("inventory_feed")
    )


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild the customer dimension."""
    return write_and_reload(Dataset(spark, data_dir).customers(), target)


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild the product dimension, including inactive products."""
    return write_and_reload(Dataset(spark, data_dir).products(), target)


def fct_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild the order fact table."""
    return write_and_reload(Dataset(spark, data_dir).fact(), target)


def mart_daily_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate sales by day, category and customer state."""
    return write_and_reload(
        marts.daily_sales(Dataset(spark, data_dir).order_lines()), target
    )


def mart_inventory_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Classify each product's inventory in each warehouse as out of stock, low or healthy."""
    dataset = Dataset(spark, data_dir)
    return write_and_reload(
        marts.inventory_health(dataset.inventory(), dataset.products()), target
    )
