"""Run the streaming jobs over a folder of extracts until all available data is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import LANDING_END, Dataset
from orderlake.jobs.restore import restore_warehouse
from orderlake.plans.staging import clean_orders, round_order_amounts
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.tables import KeyedTable, Table
from orderlake.streaming import monitors, orders, sales


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing records into raw orders and return the updated table."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    warehouse = restore_warehouse(dataset, "orders", ledger=True)
    orders.start_order_upsert(
        dataset.stream("landing_orders"), warehouse, folder
    ).awaitTermination()
    return round_order_amounts(warehouse.orders.read())


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing records into the daily sales mart and return the updated mart."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    warehouse = restore_warehouse(dataset, "orders", ledger=True)
    orders.start_daily_sales(
        dataset.stream("landing_orders"),
        warehouse,
        dataset.customers(),
        dataset.products(),
        folder,
    ).awaitTermination()
    return warehouse.gold["mart_daily_sales"].read()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per category from the order stream."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    totals = KeyedTable(spark, f"{folder}/hourly_sales", sales.HOUR_KEY)
    stream = clean_orders(dataset.stream("order_history"))
    sales.start_hourly_sales(
        stream, dataset.current_products(), totals, folder
    ).awaitTermination()
    return totals.read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shopping sessions from the order stream."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    sessions = KeyedTable(spark, f"{folder}/sessions", sales.SESSION_KEY, "session_end")
    stream = clean_orders(dataset.stream("order_history"))
    sales.start_customer_sessions(stream, sessions, folder).awaitTermination()
    return sessions.read()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, now: datetime = LANDING_END
) -> DataFrame:
    """Return the streamed orders that stayed in processing for more than two days."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    findings = KeyedTable(
        spark, f"{folder}/findings", monitors.ORDER_MONITOR_KEY, "deadline"
    )
    monitors.start_order_monitor(
        dataset.stream("landing_orders"), findings, folder
    ).awaitTermination()
    return monitors.find_overdue_orders(findings.read(), now)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock status changes in a stream of the archived inventory feeds."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    alerts = KeyedTable(spark, f"{folder}/alerts", monitors.ALERT_KEY, "snapshot_date")
    monitors.start_stock_alerts(
        dataset.stream("inventory_archive"), alerts, folder
    ).awaitTermination()
    return alerts.read()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates and rule violations per file in the stream of landing records."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    file_counts = Table(spark, f"{folder}/file_counts")
    monitors.start_feed_monitor(
        dataset.stream("landing_orders"), file_counts, folder
    ).awaitTermination()
    return file_counts.read()
