"""Restore a temporary warehouse from a directory of extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderlake.dataset import RAW_EXTRACTS, Dataset
from orderlake.jobs.incremental import build_fact_rows, refresh_fact
from orderlake.jobs.loads import replace_raw, upsert_orders
from orderlake.jobs.parallel import run_in_parallel
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.lookback import simulate_incremental_merges
from orderlake.plans.order_files import get_last_arrivals
from orderlake.plans.staging import clean_orders


def restore_warehouse(data: Dataset, *sources: str, ledger: bool = False) -> Warehouse:
    """Create a warehouse with the given raw tables (all four by default) and no gold tables."""
    warehouse = Warehouse.temporary(data.spark)

    def load_source(source: str) -> None:
        replace_raw(warehouse, source, data.table(RAW_EXTRACTS[source]))

    load_tasks = [partial(load_source, source) for source in sources or RAW_EXTRACTS]
    if ledger:
        load_tasks.append(
            partial(warehouse.ledger.restore, data.table("ingestion_control"))
        )
    run_in_parallel(data.spark, load_tasks)
    return warehouse


def restore_fact(data: Dataset) -> Warehouse:
    """Create a warehouse with the fact table built from the order history."""
    warehouse = restore_warehouse(data, "orders", "customers", "products")
    refresh_fact(warehouse)
    return warehouse


def restore_before_daily_files(data: Dataset) -> tuple[Warehouse, DataFrame]:
    """Return the `restore_fact` warehouse and the pending rows from the loadable daily files."""
    warehouse, arrivals = run_in_parallel(
        data.spark, [partial(restore_fact, data), data.arrivals]
    )
    return warehouse, arrivals


def restore_after_daily_files(data: Dataset) -> Warehouse:
    """Restore a warehouse to its state after one incremental fact merge per loadable daily file."""
    warehouse, arrivals = restore_before_daily_files(data)
    # Unlike the extract, raw orders are bucketed by order id and can be joined without a shuffle.
    merged = simulate_incremental_merges(
        warehouse.silver(clean_orders), clean_orders(arrivals, "file_name")
    )
    upsert_orders(warehouse, get_last_arrivals(arrivals))
    warehouse.fact.upsert(
        build_fact_rows(warehouse, merged.filter("file_name IS NOT NULL"))
    )
    return warehouse


def load_latest(
    warehouse: Warehouse, arrivals: DataFrame, customers: DataFrame
) -> None:
    """Load the daily files and a newer customer extract into raw, leaving gold unchanged."""
    run_in_parallel(
        warehouse.spark,
        [
            partial(upsert_orders, warehouse, get_last_arrivals(arrivals)),
            partial(replace_raw, warehouse, "customers", customers),
        ],
    )
