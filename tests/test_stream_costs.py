"""Check that a micro-batch reads and rewrites only the state relevant to its rows."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from orderlake.dataset import EXTRACT_SCHEMAS
from orderlake.plans.staging import clean_customers, clean_orders, clean_products
from orderlake.sources.tables import KeyedTable, Table
from orderlake.streaming import monitors, orders, sales
from tests.support import (
    build_arrow_table,
    at,
    create_extract_df,
    overwrite_raw_tables,
    order,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

START = at("2026-07-01")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a function that runs rows as a job's next micro-batch and returns pushed filters."""
    input_dir = tmp_path / "parts"
    plans = []
    original_write_batch = Table.write_batch
    input_dir.mkdir()

    def capture_plan(table, df, *args):
        plans.append(get_query_plan(df))
        original_write_batch(table, df, *args)

    def run_batch(extract_name, rows, start_query):
        plans.clear()
        schema = EXTRACT_SCHEMAS[extract_name]
        pq.write_table(
            build_arrow_table(rows, schema),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            start_query(
                spark.readStream.schema(schema).parquet(str(input_dir))
            ).awaitTermination()
        return " ".join(re.findall(r"PushedFilters: .*", "\n".join(plans)))

    monkeypatch.setattr(Table, "write_batch", capture_plan)
    return run_batch


def version(order_id, status, offset_hours):
    timestamp = (START + timedelta(hours=offset_hours)).isoformat()
    fields = {
        "order_id": order_id,
        "status": status,
        "order_date": timestamp,
        "updated_at": timestamp,
    }
    return {
        "file_name": "orders_1.csv",
        "line_id": offset_hours,
        "customer_id": 1,
        **fields,
    }


def test_order_for_high_volume_customer_rewrites_only_adjacent_sessions(
    spark, tmp_path, deliver
):
    sessions = KeyedTable(
        spark, f"{tmp_path}/sessions", sales.SESSION_KEY, "session_end"
    )

    def start_query(df):
        return sales.start_customer_sessions(clean_orders(df), sessions, str(tmp_path))

    hourly_orders = [
        order(n, order_date=START + timedelta(hours=n)) for n in range(200)
    ]
    deliver("order_history", hourly_orders, start_query)
    filters = deliver(
        "order_history", [order(200, order_date="2026-07-02T23:30:00")], start_query
    )
    assert "GreaterThanOrEqual(session_end,2026-07-02T23:00)" in filters
    rewritten_df = sessions.read_batch(1).select(
        "session_start", "session_end", "order_count"
    )
    assert collect_sorted_rows(rewritten_df) == [
        (at("2026-07-02T23:00"), at("2026-07-03T00:00"), 3)
    ]
    assert sessions.read().count() == 199


def test_order_monitor_prunes_redundant_events_from_state(spark, tmp_path, deliver):
    findings = KeyedTable(spark, f"{tmp_path}/findings", monitors.ORDER_MONITOR_KEY)

    def start_query(df):
        return monitors.start_order_monitor(df, findings, str(tmp_path))

    updates = [
        version(7, status, n)
        for n in range(100, 300)
        for status in ("processing", "shipped")
    ]
    deliver("landing_orders", [*updates, version(7, "shipped", 60)], start_query)
    assert findings.read().isEmpty()
    filters = deliver("landing_orders", [version(7, "processing", 0)], start_query)
    assert "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,7)" in filters
    assert collect_sorted_rows(findings.read().select("left_at", "finding")) == [
        (at("2026-07-03T12"), "LATE")
    ]
    events = KeyedTable(
        spark, f"{tmp_path}/events", ["order_id", "at", "is_processing"]
    )
    assert events.read().count() == 4


def test_sales_correction_pushes_down_batch_id_and_date_ranges(
    spark, warehouse, tmp_path, deliver
):
    overwrite_raw_tables(
        warehouse,
        orders=[order(n, order_date=START + timedelta(days=n)) for n in range(20)],
    )
    customers_df = clean_customers(create_extract_df(spark, "crm_customers", []))
    products_df = clean_products(create_extract_df(spark, "product_catalog", []))
    filters = deliver(
        "landing_orders",
        [version(3, "cancelled", 100)],
        lambda df: orders.start_daily_sales(
            df, warehouse, customers_df, products_df, str(tmp_path)
        ),
    )
    assert (
        filters.count("GreaterThanOrEqual(order_id,3), LessThanOrEqual(order_id,3)")
        >= 2
    )
    assert (
        "(order_date,2026-07-04T00:00), LessThanOrEqual(order_date,2026-07-06T00:00)"
        in filters
    )
    assert warehouse.built("mart_daily_sales").count() == 19
