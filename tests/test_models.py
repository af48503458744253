"""Test the data models on handwritten rows against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from orderlake.plans import facts, marts, queries, staging
from tests.support import (
    assert_same_rows,
    customer,
    create_extract_df,
    order,
    product,
    collect_sorted_rows,
    stock,
    write_extracts,
)

ORDERS = [
    order(1, order_date="2026-08-20T00:00:00"),
    order(
        2,
        customer_id=2,
        total_amount="10.005",
        status=" Shipped ",
        order_date="2026-08-20T23:59",
    ),
    order(
        3,
        quantity=5,
        total_amount="50",
        status="CANCELLED",
        order_date="2026-08-20T12:00",
    ),
    order(4, status=None, order_date="2026-08-20T12:00"),
    order(
        5, customer_id=9, product_id=9, total_amount="0", order_date="2026-08-21T12:00"
    ),
    order(6, product_id=2, total_amount=None, order_date="2026-08-23T08:00"),
    order(
        7,
        product_id=2,
        total_amount="40",
        status="processing",
        order_date="2026-08-23T12:00",
    ),
]
CUSTOMERS = [customer(1, state=" tx "), customer(2)]
PRODUCTS = [product(1, category=" Wallets "), product(2, category="Jewelry")]


def build_staging_dfs(spark, orders, customers=CUSTOMERS, products=PRODUCTS):
    return (
        staging.clean_orders(create_extract_df(spark, "order_history", orders)),
        staging.clean_customers(create_extract_df(spark, "crm_customers", customers)),
        staging.clean_products(create_extract_df(spark, "product_catalog", products)),
    )


def test_daily_sales(spark):
    assert_same_rows(
        marts.daily_sales(facts.order_lines(*build_staging_dfs(spark, ORDERS))),
        [
            (
                date(2026, 8, 20),
                "Wallets",
                "TX",
                2,
                2,
                2,
                Decimal("20.01"),
                Decimal("10.01"),
            ),
            (date(2026, 8, 21), None, None, 1, 1, 1, 0, 0),
            (date(2026, 8, 23), "Jewelry", "TX", 2, 1, 2, 40, 40),
        ],
    )


def test_duplicate_dimension_keys_multiply_amounts_but_not_order_count(spark):
    inputs = build_staging_dfs(spark, [order(1)], [customer(1)] * 2, [product(1)] * 3)
    assert facts.build_order_fact(*inputs).count() == 6
    assert facts.build_order_fact(*inputs, attributes=()).count() == 6
    for lines in (
        facts.order_lines(*inputs),
        facts.fold_fact(facts.build_order_fact(*inputs)),
    ):
        assert collect_sorted_rows(marts.daily_sales(lines))[0][3:] == (1, 1, 6, 60, 10)


def test_average_order_value_is_rounded_only_once(spark):
    amounts = ["100", *["0"] * 20_000]
    orders = [
        order(order_id, total_amount=amount) for order_id, amount in enumerate(amounts)
    ]
    mart_df = marts.daily_sales(facts.order_lines(*build_staging_dfs(spark, orders)))
    assert mart_df.first().average_order_value == 0


def test_inventory_status_classification(spark):
    cases = [
        ("0", 10, "OUT_OF_STOCK"),
        ("0.5", None, "OUT_OF_STOCK"),
        ("10.5", 10, "LOW_STOCK"),
        ("-1", 10, "LOW_STOCK"),
        ("11", 10, "HEALTHY"),
        (None, 10, "HEALTHY"),
        ("5", None, "HEALTHY"),
    ]
    rows = [
        stock(
            product_id,
            quantity_on_hand=quantity and Decimal(quantity),
            reorder_level=level,
        )
        for product_id, (quantity, level, _) in enumerate(cases)
    ]
    inventory_df = staging.clean_inventory(
        create_extract_df(spark, "inventory_feed", rows)
    )
    health_df = marts.inventory_health(inventory_df, build_staging_dfs(spark, [])[2])
    statuses = [
        status
        for _, status in collect_sorted_rows(
            health_df.select("product_id", "inventory_status")
        )
    ]
    assert statuses == [status for *_, status in cases]


def test_cleaning_trims_only_spaces_and_uses_unicode_case_mapping(spark):
    row = customer(1, first_name="\tAda ", email=" ΣΑΣ@Example.test", state=" straße ")
    (cleaned,) = staging.clean_customers(
        create_extract_df(spark, "crm_customers", [row])
    ).collect()
    assert (cleaned.first_name, cleaned.email, cleaned.state) == (
        "\tAda",
        "σας@example.test",
        "STRASSE",
    )


def test_invalid_date_fails_only_models_that_read_it(spark, tmp_path):
    output_path = str(tmp_path / "dim_customers")
    valid_dir = write_extracts(tmp_path / "good", crm_customers=[customer(2)])
    queries.dim_customers(spark, valid_dir, output_path)
    customers = [customer(1, created_at="31/07/2026")]
    invalid_dir = write_extracts(
        tmp_path / "bad", crm_customers=customers, order_history=[order(1)]
    )
    with pytest.raises(SparkRuntimeException, match="invalid created_at"):
        queries.dim_customers(spark, invalid_dir, output_path)
    assert collect_sorted_rows(
        spark.read.parquet(output_path).select("customer_id")
    ) == [(2,)]
    assert queries.fct_orders(spark, invalid_dir).first().customer_state == "TX"


def test_silver_view_includes_load_timestamp(spark):
    raw_df = create_extract_df(spark, "order_history", ORDERS).selectExpr(
        "*", "now() AS loaded_at"
    )
    assert "loaded_at" not in staging.clean_orders.publish(raw_df).columns
    assert "loaded_at" in spark.table("silver_stg_orders").columns
