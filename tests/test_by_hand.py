"""Test each report and audit on small edge-case inputs against hand-calculated results.

The SQL statements could misinterpret a rule the same way as the code; these cases are independent.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from orderlake.cli import discover_queries
from orderlake.sources.scratch import create_scratch_folder
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    customer,
    order,
    product,
    stock,
    write_extracts,
)

CASES = {}


def case(name, columns, expected, where="true", orders=(), **tables):
    """Register a query's expected `columns` for the given order overrides and input tables."""
    history = [
        order(order_id, **overrides) for order_id, overrides in enumerate(orders, 1)
    ]
    defaults = {
        "crm_customers": [customer(1)],
        "product_catalog": [product(1, record_no=1)],
    }
    CASES[name] = (
        {"order_history": history, **defaults, **tables},
        where,
        columns.split(),
        expected,
    )


def order_file_row(line_id, file_name="orders_1.csv", **fields):
    return {
        "line_id": line_id,
        "file_name": file_name,
        "order_id": line_id,
        "product_id": 1,
        **fields,
    }


def inventory_snapshot_row(day, units):
    return {
        "snapshot_date": day,
        "product_id": 1,
        "warehouse": "Reno",
        "quantity_on_hand": units,
    }


def listed(day, price):
    body = f'[{{"product_id": 1, "price": {price}}}]'
    return {
        "response_id": day,
        "pull_date": date(2026, 8, day),
        "http_status": 200,
        "body": body,
    }


case(
    "replenishment_plan",
    "product_id reorder_point order_units",
    [(1, 14, 14)],
    orders=[
        {
            "product_id": item,
            "quantity": 2,
            "order_date": at("2026-07-31") - timedelta(days=age),
        }
        for item in (1, 2, 3)
        for age in range(60)
    ],
    product_catalog=[
        product(item, record_no=item, active=item != 3) for item in (1, 2, 3)
    ],
    inventory_feed=[
        stock(item, quantity_on_hand=Decimal(13 + item)) for item in (1, 2)
    ],
)
case(
    "order_file_drift",
    "file_name measure distance",
    [("orders_7.csv", "quantity", 1.0)],
    where="has_drifted",
    landing_orders=[
        order_file_row(
            line_id,
            f"orders_{line_id % 10}.csv",
            quantity="9" if line_id % 10 == 7 else "1",
        )
        for line_id in range(500)
    ],
)
case(
    "order_price_audit",
    "order_id catalog_price overcharge",
    [(2, 12, -6)],
    catalog_responses=[listed(1, 10), listed(5, 12)],
    landing_files=[{"file_name": "orders_1.csv", "header_line": HEADER}],
    landing_orders=[
        order_file_row(
            1, quantity="3", unit_price="10", order_date="2026-08-04T23:59:59"
        ),
        order_file_row(2, quantity="3", unit_price="10", order_date="2026-08-05"),
        order_file_row(3, quantity="3", unit_price="12", order_date="2026-08-05"),
        order_file_row(4, quantity="3", unit_price="99", order_date="2026-07-31"),
    ],
)
case(
    "customer_dimension_history",
    "customer_id state valid_from valid_to",
    [
        (1, "TX", date(2026, 8, 1), None),
        (2, "TX", date(2026, 8, 1), date(2026, 8, 14)),
        (2, "NV", date(2026, 8, 14), None),
        (3, "TX", date(2026, 8, 1), date(2026, 8, 14)),
    ],
    crm_customers=[customer(1), customer(2), customer(3)],
    crm_customers_next=[customer(1, state=" tx"), customer(2, state="NV")],
)
case(
    "sales_cube",
    "all_categories category total_orders unique_customers average_order_value",
    [
        (True, None, 3, 1, Decimal("0.01")),
        (False, None, 2, 1, 0),
        (False, "Wallets", 1, 1, Decimal("0.01")),
    ],
    where="all_months AND all_states",
    orders=[
        {"total_amount": "0.01"},
        {"product_id": 9, "total_amount": "0"},
        {"product_id": 9, "total_amount": None},
    ],
)
case(
    "sales_trend",
    "revenue revenue_7d revenue_mtd week_change",
    [(10, 11, 10, None), (100, 110, 110, 99)],
    where="sales_date >= '2026-07-04'",
    orders=[
        {"order_date": "2026-06-28", "total_amount": "1"},
        {"order_date": "2026-07-04", "total_amount": "10"},
        {"order_date": "2026-07-05", "total_amount": "100"},
    ],
)
case(
    "sales_anomalies",
    "sales_date total_orders usual_orders spread direction",
    [(date(2026, 7, 11), 7, 1.0, 1.0, "SPIKE")],
    orders=[
        {"order_date": f"2026-07-{day:02}"}
        for day in [*range(1, 22), *[3] * 5, *[11] * 6]
    ],
)
case(
    "tier_discount_report",
    "order_rows cancel_rate gross_revenue discount_cost",
    [(3, 0.5, 20, -1)],
    orders=[
        {"status": " Cancelled"},
        {"status": None},
        {"quantity": 2, "total_amount": "21"},
    ],
)
case(
    "discount_response",
    "category slope intercept r_squared",
    [("Wallets", 0.2, 1.0, 1.0), (None, 0.0, 2.0, None)],
    orders=[
        {"product_id": item, "discount_pct": discount, "quantity": units}
        for item, discount, units in [
            (1, "0", 1),
            (1, "10", 3),
            (9, "0", 2),
            (9, "10", 2),
        ]
    ],
)
case(
    "top_products",
    "position product_id revenue_share",
    [(10, 20, 1 / 11)],
    where="position >= 10",
    orders=[{"product_id": item} for item in range(21, 10, -1)],
)
case(
    "product_abc_classes",
    "product_id abc_class",
    [(80, "A"), (15, "B"), (5, "C")],
    orders=[
        {"product_id": share, "total_amount": str(share)} for share in (5, 15, 80, 0)
    ],
)
BASKETS = [
    {"customer_id": customer_id, "product_id": item}
    for customer_id in (1, 2)
    for item in (1, 2, 2)
] + [
    {
        "customer_id": 3,
        "product_id": item,
        "order_date": f"2026-07-01T00:00:00.00000{item}",
    }
    for item in (1, 2)
]
case(
    "products_bought_together",
    "pair_baskets a_baskets lift",
    [(2, 3, 8 / 9)],
    orders=BASKETS,
)
case("product_affinity_rank", "link_weight score", [(2, 0.5), (2, 0.5)], orders=BASKETS)
case(
    "customer_value",
    "total_orders cancelled_orders longest_gap_days top_category",
    [(2, 1, 3, "Zips")],
    orders=[
        {"order_date": "2026-07-01T23:59:59"},
        {"order_date": "2026-07-02", "status": "cancelled"},
        {"order_date": "2026-07-04", "product_id": 2},
    ],
    product_catalog=[product(1, category="belts"), product(2, category="Zips")],
)
case(
    "customer_rfm",
    "customer_id recency_days r_score m_score",
    [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 3), (4, 1, 1, 4), (5, 1, 1, 5)],
    orders=[{"customer_id": 6, "order_date": "2026-08-01"}]
    + [
        {
            "customer_id": customer_id,
            "total_amount": amount,
            "order_date": "2026-07-31T23:59:59",
        }
        for customer_id, amount in enumerate("11234", 1)
    ],
)
case(
    "cohort_retention",
    "months_since cohort_size retention",
    [(0, 2, 1.0), (2, 2, 0.5)],
    orders=[
        {"order_date": "2026-05-31T23:59:59"},
        {"order_date": "2026-07-01"},
        {"order_date": "2026-07-31"},
        {"order_date": "2026-05-01", "customer_id": 2},
    ],
)
case(
    "customer_identity_clusters",
    "customer_id cluster_id cluster_size",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    crm_customers=[
        customer(n, email=email)
        for n, email in enumerate(["é", " É ", "b", "", " "], 1)
    ],
    crm_customers_next=[customer(2, email="b")],
)
case(
    "stock_days_of_cover",
    "stock_units recent_units days_of_cover",
    [(2, 4, 14.0)],
    orders=[
        {"order_date": timestamp, "quantity": 4}
        for timestamp in ("2026-07-03T23:59:59", "2026-07-04", "2026-08-01")
    ],
    inventory_feed=[
        stock(1, quantity_on_hand=Decimal("2.5")),
        stock(1, warehouse=" Dallas"),
    ],
)
case(
    "stock_valuation",
    "warehouse empty_positions stock_value inactive_value",
    [("Dallas", 0, Decimal("4.04"), 0), ("Reno", 1, 0, 0)],
    product_catalog=[
        product(1, record_no=2, price=Decimal("1.005")),
        product(1, record_no=1, active=False),
    ],
    inventory_feed=[
        stock(1, quantity_on_hand=Decimal("3.5")),
        stock(1, warehouse="Reno", quantity_on_hand=Decimal(-2)),
    ],
)
case(
    "stock_transfer_plan",
    "from_warehouse to_warehouse units",
    [("C", "B", 4), ("a", "B", 2)],
    inventory_feed=[
        stock(1, warehouse=warehouse, quantity_on_hand=Decimal(units))
        for warehouse, units in {"A": 11, "B": 5, "C": 15, "a": 20}.items()
    ],
)
case(
    "stockout_episodes",
    "first_out_date readings days_out",
    [(date(2026, 5, 1), 2, 21), (date(2026, 5, 29), 1, None)],
    inventory_archive=[
        inventory_snapshot_row(date(2026, 5, day), units)
        for day, units in {1: 0, 8: None, 15: 0, 22: -1, 29: 0}.items()
    ],
)
case(
    "orders_against_stock",
    "order_id stock_units is_short",
    [(1, None, None), (2, 5, False), (3, 4, True)],
    orders=[
        {"order_date": timestamp, "quantity": 5}
        for timestamp in ("2026-07-10T23:59:59", "2026-07-17T23:59:59", "2026-07-18")
    ],
    inventory_archive=[
        inventory_snapshot_row(date(2026, 7, 10), 5),
        inventory_snapshot_row(date(2026, 7, 17), 4),
    ],
)
case(
    "double_submitted_orders",
    "order_id previous_order_id gap_seconds",
    [(2, 1, 60)],
    orders=[
        {"order_date": f"2026-07-01T12:{time}"}
        for time in ("00:00", "01:00", "02:00.000001")
    ],
)
case(
    "amount_reconciliation",
    "order_id finding",
    [(2, "OVERCHARGED"), (4, "UNDERCHARGED"), (5, "MISSING")],
    orders=[
        {"total_amount": amount}
        for amount in ("10.014", "10.015", "9.985", "9.984", None)
    ],
)


def compare(spark, _, name):
    tables, where, columns, expected = CASES[name]
    extracts_dir = write_extracts(
        Path(create_scratch_folder(spark, "test").removeprefix("file:")), **tables
    )
    assert_same_rows(
        discover_queries()[name](spark, extracts_dir).filter(where).select(columns),
        expected,
    )


@pytest.mark.parametrize("scene", ["empty"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(comparison, scene, name):
    comparison.result()
