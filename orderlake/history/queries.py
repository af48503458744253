"""Change history queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import HISTORY_END, LANDING_END, Dataset
from orderlake.history import orders, snapshots
from orderlake.sources.tables import write_and_reload


def order_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the full order version history and write it as a table."""
    dataset = Dataset(spark, data_dir)
    return write_and_reload(
        orders.build_order_versions(dataset.table("order_history"), dataset.arrivals()),
        target,
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of order status transitions."""
    dataset = Dataset(spark, data_dir)
    return orders.summarize_status_transitions(
        dataset.table("order_history"), dataset.arrivals()
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers added, removed or changed between the two extracts."""
    dataset = Dataset(spark, data_dir)
    return snapshots.diff_customer_snapshots(
        dataset.customers(), dataset.customers("crm_customers_next")
    )


def customer_dimension_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension and write it as a table."""
    dataset = Dataset(spark, data_dir)
    extracts = {
        HISTORY_END.date(): dataset.customers(),
        LANDING_END.date(): dataset.customers("crm_customers_next"),
    }
    return write_and_reload(snapshots.build_customer_scd2(extracts), target)


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from the saved catalog pulls."""
    return snapshots.build_price_history(
        Dataset(spark, data_dir).table("catalog_responses")
    )
