"""Run data quality checks and audits on a folder of extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import HISTORY_END, Dataset, open_dataset
from orderlake.functions.rules import is_order_file
from orderlake.history.snapshots import build_price_history
from orderlake.jobs.incremental import refresh_fact
from orderlake.jobs.loads import replace_raw
from orderlake.jobs.restore import restore_after_daily_files
from orderlake.operators.joins import upserted
from orderlake.plans.facts import build_order_fact
from orderlake.plans.order_files import (
    validate_files,
    get_last_arrivals,
    cast_order_columns,
)
from orderlake.plans.staging import clean_orders
from orderlake.quality import checks, drift, layers, quarantine, sources
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.tables import Table


def validate_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order file can be loaded and, if not, the first rejection reason."""
    dataset = Dataset(spark, data_dir)
    files = dataset.landing_files().filter(is_order_file())
    typed_records = cast_order_columns(
        dataset.table("landing_orders").filter(is_order_file())
    )
    return validate_files(files, typed_records).drop("offending_rows")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each of the fourteen checks on the latest data."""
    return checks.check_report(_build_latest_models(Dataset(spark, data_dir)))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, rows and values that fail a check on the latest data."""
    return checks.check_violations(_build_latest_models(Dataset(spark, data_dir)))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids that are referenced but missing from the master data."""
    dataset = open_dataset(spark, data_dir)
    return sources.find_orphan_ids(
        dataset.orders(), dataset.inventory(), dataset.customers(), dataset.products()
    )


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = HISTORY_END
) -> DataFrame:
    """Report which feeds have missed their daily cadence."""
    dataset = open_dataset(spark, data_dir)
    feeds = map(dataset.table, ("order_history", "crm_customers", "inventory_feed"))
    return sources.check_feed_freshness(*feeds, checked_at)


def quarantine_order_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split landing rows into the `accepted` and `quarantine` tables and list the rejected rows."""
    output_dir = target or create_scratch_folder(spark, "screened")
    accepted = Table(spark, f"{output_dir}/accepted")
    rejected = Table(spark, f"{output_dir}/quarantine")
    records = Dataset(spark, data_dir).table("landing_orders").filter(is_order_file())
    quarantine.split_order_rows(records, accepted, rejected)
    return rejected.read().select("line_id", "file_name", "order_id", "reason")


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is missing or off by more than a cent."""
    return sources.find_amount_mismatches(open_dataset(spark, data_dir).orders())


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming orders whose unit price differs from the catalog price on the order date."""
    dataset = Dataset(spark, data_dir)
    price_history = build_price_history(dataset.table("catalog_responses"))
    return sources.find_mispriced_orders(
        clean_orders(get_last_arrivals(dataset.arrivals())), price_history
    )


def order_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each order file's distribution drift relative to the other files."""
    records = Dataset(spark, data_dir).table("landing_orders").filter(is_order_file())
    return drift.compute_file_drift(cast_order_columns(records))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of landing files that share records."""
    return sources.find_overlapping_files(
        Dataset(spark, data_dir).table("landing_orders")
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that duplicate a purchase within a minute."""
    return sources.find_duplicate_submissions(open_dataset(spark, data_dir).orders())


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing or stale in the fact table because of the lookback window."""
    dataset = Dataset(spark, data_dir)
    arrivals = dataset.arrivals()
    return layers.find_fact_drift(
        clean_orders(get_last_arrivals(arrivals)), dataset.merged(arrivals)
    )


def history_reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions left in the fact table after a history reload removes them from raw."""
    dataset = Dataset(spark, data_dir)
    warehouse = restore_after_daily_files(dataset)
    replace_raw(warehouse, "orders", dataset.table("order_history"))
    refresh_fact(warehouse)
    differences = layers.find_fact_drift(
        warehouse.silver(clean_orders), warehouse.fact.read()
    )
    return differences.filter("drift != 'MISSING'").select(
        "order_id",
        "drift",
        "fact_status",
        "fact_amount",
        "fact_updated_at",
        "raw_status",
        "raw_amount",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the incrementally built gold layer against the raw layer for each day."""
    dataset = Dataset(spark, data_dir)
    arrivals = dataset.arrivals()
    unchanged_orders = dataset.orders().join(
        arrivals.select("order_id"), "order_id", "left_anti"
    )
    source_orders = unchanged_orders.unionByName(
        clean_orders(get_last_arrivals(arrivals))
    )
    merged_orders = unchanged_orders.unionByName(
        dataset.merged(arrivals).drop("file_name")
    )
    fact = build_order_fact(
        merged_orders, dataset.customers(), dataset.products(), attributes=()
    )
    return layers.reconcile_days(source_orders, fact)


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that each candidate lookback window would miss."""
    dataset = Dataset(spark, data_dir)
    return layers.evaluate_lookback_windows(
        dataset.table("order_history"), dataset.arrivals()
    )


def _build_latest_models(dataset: Dataset) -> dict[str, DataFrame]:
    """Build the models to check, with the daily files and the later customer extract applied."""
    orders = upserted(
        dataset.orders(),
        clean_orders(get_last_arrivals(dataset.arrivals())),
        ["order_id"],
    )
    customers = dataset.customers("crm_customers_next")
    products = dataset.products()
    return {
        "stg_orders": orders,
        "stg_customers": customers,
        "stg_products": products,
        "stg_inventory": dataset.inventory(),
        "fct_orders": build_order_fact(orders, customers, products, attributes=()),
    }
