"""Incrementally refresh the order fact table without rebuilding history."""

from __future__ import annotations

from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import shop_time_literal
from orderlake.jobs.loads import upsert_orders
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.facts import build_order_fact
from orderlake.plans.lookback import LOOKBACK, compute_cutoff
from orderlake.plans.staging import clean_customers, clean_orders, clean_products
from orderlake.sources.buckets import BucketSpec
from orderlake.sources.files import FileSystemClient
from orderlake.sources.tables import KeyedTable


def get_lookback_cutoff(fact: KeyedTable, lookback: timedelta = LOOKBACK) -> datetime:
    """Return the cutoff timestamp for the fact table's next merge."""
    return compute_cutoff(fact.newest(), lookback)


def build_fact_rows(
    warehouse: Warehouse, orders: DataFrame, bucket_spec: BucketSpec | None = None
) -> DataFrame:
    """Build fact rows by enriching cleaned orders with current dimension attributes."""
    dimensions = warehouse.silver(clean_customers), warehouse.silver(clean_products)
    return build_order_fact(orders, *dimensions, lying_in=bucket_spec)


def refresh_fact(
    warehouse: Warehouse,
    *,
    full_refresh: bool = False,
    lookback: timedelta = LOOKBACK,
    run_id: str | None = None,
) -> datetime | None:
    """Merge orders updated since the cutoff into the fact table, and return that cutoff.

    Other fact rows keep the attributes from their last merge, and orders are never deleted.
    Versions with an older or null `updated_at` are only picked up by a full refresh, which runs
    on request or when the fact table does not exist, and returns None.

    A merge can itself move the cutoff. Retries with the same `run_id` reuse the first attempt's
    cutoff, which makes them idempotent.
    """
    if full_refresh or not warehouse.fact.exists():
        orders = warehouse.silver(clean_orders)
        bucket_spec = warehouse.orders.buckets()
        warehouse.fact.replace(
            build_fact_rows(warehouse, orders, bucket_spec), bucket_spec
        )
        return None
    cutoff = _get_run_cutoff(warehouse, lookback, run_id)
    _merge_since(warehouse, cutoff)
    return cutoff


def merge_arrivals(warehouse: Warehouse, incoming_orders: DataFrame) -> None:
    """Upsert validated files in name order, merging into the fact table after each, without checks.

    Dimensions do not change between merges. Unless the cutoff moves backward, the previous merge
    has therefore already covered every order since the cutoff, except those in the new file.
    """
    up_to_date_since = datetime.max
    for (file_name,) in sorted(
        incoming_orders.select("file_name").distinct().collect()
    ):
        upsert_orders(
            warehouse, incoming_orders.filter(F.col("file_name") == file_name)
        )
        cutoff = get_lookback_cutoff(warehouse.fact)
        _merge_since(warehouse, cutoff, up_to_date_since)
        up_to_date_since = cutoff


def _merge_since(
    warehouse: Warehouse, cutoff: datetime, up_to_date_since: datetime = datetime.max
) -> None:
    """Upsert orders updated since `cutoff` into the fact table.

    Assumes that from `up_to_date_since` onward, only the latest batch of raw orders is unmerged.
    """
    raw_orders = warehouse.orders
    if cutoff < up_to_date_since:
        orders_to_merge = raw_orders.since(cutoff)
    else:
        is_recent = F.col("updated_at") >= shop_time_literal(cutoff)
        orders_to_merge = raw_orders.read_batch(raw_orders.batches()[-1]).filter(
            is_recent
        )
    warehouse.fact.upsert(build_fact_rows(warehouse, clean_orders(orders_to_merge)))


def _get_run_cutoff(
    warehouse: Warehouse, lookback: timedelta, run_id: str | None
) -> datetime:
    if run_id is None:
        return get_lookback_cutoff(warehouse.fact, lookback)
    fs = FileSystemClient(warehouse.spark)
    cutoff_path = f"{warehouse.root}/runs/cutoff-{quote(run_id, safe='')}.txt"
    if not fs.exists(cutoff_path):
        fs.create_text(
            cutoff_path, get_lookback_cutoff(warehouse.fact, lookback).isoformat()
        )
    return datetime.fromisoformat(fs.first_line(cutoff_path))
