"""Incrementally update raw orders and the daily sales mart from a stream of order records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.jobs.loads import to_raw_schema
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import get_last_per_key_skew_aware, filter_to_range
from orderlake.plans.corrections import apply_changes_to_totals, totals_to_daily_sales
from orderlake.plans.facts import order_lines
from orderlake.plans.marts import daily_totals
from orderlake.plans.order_files import filter_unloaded_records, cast_order_columns
from orderlake.plans.staging import clean_orders
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import Table, write_and_reload
from orderlake.streaming.batches import start_materialized_stream


def start_order_upsert(
    records: DataFrame,
    warehouse: Warehouse,
    folder: str,
    *,
    every: str | None = None,
    before_upsert: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Upsert streamed order records into raw orders, quarantining invalid rows individually.

    For each order, the last row by file name and line number wins regardless of arrival order.
    Rows with a null key or an unparseable value are written unchanged to `<folder>/quarantine`.
    `before_upsert` receives each batch's deduplicated changes and ID before raw orders are updated.
    """
    quarantine = Table(warehouse.spark, f"{folder}/quarantine")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = filter_unloaded_records(batch_df, warehouse.ledger.read())
        valid_df = pending_df.filter("reason IS NULL")
        rejected_df = pending_df.filter("reason IS NOT NULL")
        quarantine_df = rejected_df.select(
            "file_name", "line_id", "original.*", "reason"
        )
        quarantine.write_batch(quarantine_df, batch_id)
        changes = _filter_newer_than_stored(
            warehouse, valid_df.drop("reason", "original")
        )
        if before_upsert:
            changes = write_and_reload(changes, f"{folder}/winners")
            before_upsert(changes, batch_id)
        warehouse.orders.upsert(changes)
        warehouse.orders.compact_if_due()

    return start_materialized_stream(
        _validate_records(records), folder, upsert_batch, every=every
    )


def start_daily_sales(
    records: DataFrame,
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert like `start_order_upsert`, and update the daily sales mart for each batch.

    Cancelling or moving an order reverses its earlier sale. No lookback window or quality gate
    applies. History is aggregated once; each batch then joins and groups only its customers' orders.
    This must therefore be the only writer of raw orders, and new dimensions require a new `folder`.
    """
    mart = warehouse.gold["mart_daily_sales"]
    totals = Table(warehouse.spark, f"{folder}/totals")
    build_order_lines = partial(order_lines, customers=customers, products=products)

    def update_mart(changes: DataFrame, batch_id: int) -> None:
        # The totals record how many batches they include, so a replay is not applied twice.
        if totals.read().filter(F.col("batches") > batch_id).isEmpty():
            previous_totals = totals.read().drop("batches")
            orders = warehouse.silver(clean_orders)
            updated_totals = apply_changes_to_totals(
                previous_totals,
                orders,
                clean_orders(changes),
                build_order_lines,
                folder,
            )
            totals.replace(updated_totals.withColumn("batches", F.lit(batch_id + 1)))
        mart.replace(totals_to_daily_sales(totals.read()))

    if not totals.exists():
        initial_totals = daily_totals(build_order_lines(warehouse.silver(clean_orders)))
        totals.replace(initial_totals.withColumn("batches", F.lit(0)))
    if not mart.exists():
        mart.replace(totals_to_daily_sales(totals.read()))
    return start_order_upsert(
        records, warehouse, folder, every=every, before_upsert=update_mart
    )


def _validate_records(records: DataFrame) -> DataFrame:
    typed_df = cast_order_columns(
        records.withColumn("original", F.struct(*ORDER_COLUMNS))
    )
    reason = F.when(F.isnull("order_id"), "NULL_KEY").when(
        F.col("has_bad_value"), "BAD_VALUE"
    )
    return typed_df.select(
        "file_name",
        "line_id",
        *ORDER_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("original")).alias("original"),
    )


def _filter_newer_than_stored(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Return each order's last row in the raw schema, unless it or a later row is already stored."""
    latest_df = to_raw_schema(
        warehouse,
        "orders",
        get_last_per_key_skew_aware(batch_df, ["order_id"], ["file_name", "line_id"]),
    )
    if not warehouse.orders.exists():
        return latest_df
    source_position = F.struct("source_file", "source_line")
    candidates = filter_to_range(warehouse.orders.read(), batch_df, "order_id")
    stored_df = candidates.filter("source_file IS NOT NULL")
    joined_df = latest_df.join(
        stored_df.select("order_id", source_position.alias("stored_place")),
        "order_id",
        "left",
    )
    return joined_df.filter(
        F.coalesce(source_position > F.col("stored_place"), F.lit(True))
    ).drop("stored_place")
