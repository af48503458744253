"""Tests for the warehouse build's data quality gates and incremental fact table loads."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderlake.errors import BuildFailed
from orderlake.jobs.build import build_warehouse
from orderlake.jobs.incremental import merge_arrivals, refresh_fact
from orderlake.jobs.loads import upsert_orders
from orderlake.jobs.repairs import backfill_customers, repair_fact
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import union_all
from orderlake.plans.lookback import EARLIEST_CUTOFF, simulate_incremental_merges
from orderlake.plans.staging import clean_orders
from orderlake.quality import checks
from tests.support import (
    at,
    customer,
    create_extract_df,
    overwrite_raw_tables,
    order,
    product,
    collect_sorted_rows,
    stock,
)

VALID_SOURCES = {
    "orders": [order(1), order(2)],
    "customers": [customer(1), customer(2)],
    "products": [product(1), product(2)],
    "inventory": [stock(1), stock(2)],
}
HISTORY = [
    order(1, order_date="2026-08-20T00:00:00"),
    order(2, order_date="2026-08-21T12:00:00"),
    order(3, order_date="2026-08-23T12:00:00"),
    order(4, order_date=None),
]


def upsert(warehouse, *orders):
    upsert_orders(
        warehouse, create_extract_df(warehouse.spark, "order_history", orders)
    )


def fact(warehouse, column):
    return dict(collect_sorted_rows(warehouse.fact.read().select("order_id", column)))


@pytest.fixture
def built(warehouse):
    """Return a warehouse whose fact table's next incremental cutoff is 2026-08-21 12:00."""
    overwrite_raw_tables(
        warehouse, orders=HISTORY, customers=[customer(1)], products=[product(1)]
    )
    assert refresh_fact(warehouse) is None
    return warehouse


def test_valid_build_passes_all_models_and_checks(spark, tmp_path):
    warehouse = overwrite_raw_tables(
        Warehouse(spark, str(tmp_path / "warehouse"), catalog=True), **VALID_SOURCES
    )
    report = build_warehouse(warehouse)
    report.raise_if_failed()
    assert report.tally() == {
        "passed": 23,
        "warned": 0,
        "failed": 0,
        "skipped": 0,
    }  # 9 models + 14 checks
    upsert(warehouse, order(3, status=" Shipped"))
    assert (
        spark.table("silver.stg_orders").filter("order_status = 'shipped'").count() == 1
    )


@pytest.mark.parametrize(
    ("source", "bad_row", "skipped"),
    [
        ("orders", order(3, status="returned"), {"fct_orders", "mart_daily_sales"}),
        ("orders", order(3, total_amount="-0.005"), {"mart_daily_sales"}),
        ("customers", customer(1), {"dim_customers", "fct_orders", "mart_daily_sales"}),
        (
            "products",
            product(None),
            {"dim_products", "fct_orders", "mart_daily_sales", "mart_inventory_health"},
        ),
        ("inventory", stock(3, warehouse=None), {"mart_inventory_health"}),
    ],
)
def test_failed_check_skips_only_downstream_models(warehouse, source, bad_row, skipped):
    initial_sources = {name: rows[:1] for name, rows in VALID_SOURCES.items()}
    assert build_warehouse(overwrite_raw_tables(warehouse, **initial_sources)).ok
    next_sources = {
        **VALID_SOURCES,
        "orders": [order(1), order(2, order_date="2026-07-21")],
    }
    report = build_warehouse(
        overwrite_raw_tables(
            warehouse, **{**next_sources, source: [*next_sources[source], bad_row]}
        )
    )
    assert {
        name for name, result in report.models.items() if result.status != "BUILT"
    } == skipped
    assert {
        name for name, table in warehouse.gold.items() if table.read().count() == 1
    } == skipped
    with pytest.raises(BuildFailed, match="has 1 .* failures"):
        report.raise_if_failed()


def test_model_error_fails_build_without_blocking_other_models(warehouse):
    overwrite_raw_tables(
        warehouse, **{**VALID_SOURCES, "customers": [customer(1, created_at="soon")]}
    )
    report = build_warehouse(warehouse)
    assert report.tally() == {"passed": 22, "warned": 0, "failed": 1, "skipped": 0}
    assert "invalid created_at: soon" in report.models["dim_customers"].error
    assert not warehouse.gold["dim_customers"].exists()


def test_build_supports_custom_checks(warehouse):
    quantity_check = checks.Check(
        "stg_orders", "at_most_ten", "quantity", "quantity > 10"
    )
    overwrite_raw_tables(
        warehouse, **{**VALID_SOURCES, "orders": [order(1, quantity=11), order(2)]}
    )
    report = build_warehouse(
        warehouse, checks=[*checks.WAREHOUSE_CHECKS, quantity_check]
    )
    assert report.models["stg_orders"].failed_checks == [quantity_check]
    assert report.models["mart_daily_sales"].blocked_by == ("stg_orders",)


def test_warning_is_reported_without_skipping_models(warehouse):
    overwrite_raw_tables(
        warehouse, **{**VALID_SOURCES, "customers": [customer(1, state=None)]}
    )
    report = build_warehouse(
        warehouse, checks=[checks.warning(checks.not_null("stg_customers", "state"))]
    )
    assert report.ok
    assert report.tally() == {"passed": 9, "warned": 1, "failed": 0, "skipped": 0}
    assert report.problems() == ["stg_customers.state has 1 not_null failures"]


def test_merge_includes_only_orders_updated_since_cutoff(built):
    upsert(
        built,
        order(1, quantity=2, order_date="2026-09-01", updated_at="2026-08-24"),
        order(3, quantity=2, updated_at="2026-08-01"),
        order(5, quantity=2, updated_at="2026-08-21T12:00:00"),
        order(6, quantity=2, updated_at="2026-08-21T11:59:59.999999"),
        order(7, quantity=2, updated_at=None),
    )
    assert refresh_fact(built) == at("2026-08-21T12:00:00")
    assert built.fact.read().count() == 5
    assert fact(built, "quantity") == {1: 2, 2: 1, 3: 1, 4: 1, 5: 2}
    refresh_fact(built, full_refresh=True)
    assert fact(built, "quantity") == {1: 2, 2: 1, 3: 2, 4: 1, 5: 2, 6: 2, 7: 2}


def test_dimension_attributes_are_not_updated_outside_lookback_window(built):
    overwrite_raw_tables(built, customers=[customer(1, state="CA")])
    refresh_fact(built)
    assert fact(built, "customer_state") == {1: "TX", 2: "CA", 3: "CA", 4: "TX"}
    refresh_fact(built, lookback=timedelta(days=30))
    assert fact(built, "customer_state")[1] == "CA"


def test_future_timestamp_advances_cutoff_except_on_retry(built):
    upsert(built, order(5, updated_at="2027-01-01"))
    initial_cutoff = refresh_fact(built, run_id="orders 1/2")
    assert (
        refresh_fact(Warehouse(built.spark, built.root), run_id="orders 1/2")
        == initial_cutoff
    )
    assert refresh_fact(built, run_id="next") == at("2026-12-30")


def test_empty_fact_table_loads_all_timestamped_orders(warehouse):
    overwrite_raw_tables(warehouse, orders=[], customers=[], products=[])
    refresh_fact(warehouse)
    upsert(warehouse, *HISTORY)
    assert refresh_fact(warehouse) == EARLIEST_CUTOFF
    assert fact(warehouse, "category") == {1: None, 2: None, 3: None}


def test_repair_propagates_deletes_but_merge_does_not(built):
    late_orders = [order(1, quantity=2), order(5, updated_at=None)]
    overwrite_raw_tables(
        built, orders=[*late_orders, *HISTORY[2:]], customers=[customer(1, state="CA")]
    )
    refresh_fact(built)
    assert fact(built, "quantity") == {1: 1, 2: 1, 3: 1, 4: 1}
    drift_df = repair_fact(built).select("drift", "orders")
    assert collect_sorted_rows(drift_df) == [
        ("DIFFERENT", 1),
        ("MISSING", 1),
        ("VANISHED", 1),
    ]
    assert fact(built, "customer_state") == {1: "CA", 3: "CA", 4: "TX", 5: "CA"}
    assert repair_fact(built).isEmpty()


def test_backlog_merge_handles_non_monotonic_cutoff(built):
    def make_order(order_id, quantity, day):
        return order(
            order_id, quantity=quantity, updated_at=day and f"2026-08-{day}T12:00:00"
        )

    # File d lowers the maximum updated_at and therefore the cutoff, so order 6 from file c
    # is picked up two merges late.
    files = {
        "a": [make_order(8, 3, 10), make_order(5, 3, 24)],
        "b": [make_order(5, 4, 28), make_order(6, 4, 22)],
        "c": [make_order(5, 5, 29), make_order(6, 5, 25), make_order(1, 5, None)],
        "d": [make_order(5, 6, 27), make_order(7, 6, 24)],
        "e": [make_order(2, 7, 25)],
    }
    incoming_df = union_all(
        [
            create_extract_df(built.spark, "order_history", rows).withColumn(
                "file_name", F.lit(name)
            )
            for name, rows in files.items()
        ]
    )
    simulated_df = simulate_incremental_merges(
        built.silver(clean_orders), clean_orders(incoming_df, "file_name")
    )
    assert dict(collect_sorted_rows(simulated_df.select("order_id", "quantity"))) == {
        1: 1,
        2: 7,
        5: 6,
        6: 5,
    }
    merge_arrivals(built, incoming_df)
    assert fact(built, "quantity") == {1: 1, 2: 7, 3: 1, 4: 1, 5: 6, 6: 5}
    raw_quantities = dict(
        collect_sorted_rows(built.orders.read().select("order_id", "quantity"))
    )
    assert raw_quantities == {1: 5, 2: 7, 3: 1, 4: 1, 5: 6, 6: 5, 7: 6, 8: 3}


def test_backfill_fills_only_missing_attributes_for_unambiguous_customers(warehouse):
    orders = [order(n, customer_id=n) for n in range(1, 5)]
    overwrite_raw_tables(
        warehouse, orders=orders, customers=[customer(1)], products=[product(1)] * 2
    )
    refresh_fact(warehouse)
    updated_customers = [customer(n, state="CA") for n in (1, 2, 2, 3)] + [customer(3)]
    overwrite_raw_tables(warehouse, customers=updated_customers)
    assert collect_sorted_rows(backfill_customers(warehouse)) == [(2, 2, "CA", "Basic")]
    assert fact(warehouse, "customer_state") == {1: "TX", 2: "CA", 3: None, 4: None}
    assert warehouse.fact.read().count() == 8
    assert backfill_customers(warehouse).isEmpty()
