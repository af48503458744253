"""Test that the sales mart build shuffles one row per group and task, not per customer."""

import re

from orderlake.jobs.build import build_warehouse
from orderlake.operators import sizes
from orderlake.plans.facts import fold_fact, lines_of_unique_fact
from orderlake.plans.marts import daily_sales, daily_sales_from_stored_fact
from orderlake.sources.tables import Table
from tests.support import (
    assert_same_rows,
    customer,
    overwrite_raw_tables,
    order,
    get_query_plan,
    product,
    collect_sorted_rows,
)


def test_customers_are_shuffled_as_sets_and_large_groups_are_salted(
    warehouse, monkeypatch
):
    orders = [order(n, customer_id=n % 7 or None, product_id=n % 2) for n in range(60)]
    overwrite_raw_tables(
        warehouse,
        orders=orders,
        customers=[customer(1)],
        products=[product(1)],
        inventory=[],
    )
    plans = {}
    original_write_batch = Table.write_batch

    def capture_plan(table, df, *args):
        plans[table] = get_query_plan(df)
        original_write_batch(table, df, *args)

    monkeypatch.setattr(Table, "write_batch", capture_plan)
    monkeypatch.setattr(sizes, "TASK_BYTES", 4000, raising=False)
    assert build_warehouse(warehouse, checks=[]).ok
    mart = warehouse.gold["mart_daily_sales"]
    assert "customer_id" not in " ".join(
        re.findall(r"hashpartitioning\(.*", plans[mart])
    )
    assert "pmod(hash(customer_id" in plans[mart]
    assert_same_rows(
        mart.read(), collect_sorted_rows(daily_sales(fold_fact(warehouse.fact.read())))
    )


def test_buckets_are_coalesced_before_partial_aggregation(spark, many_tasks):
    cores = spark.sparkContext.defaultParallelism
    fact_df = spark.range(0, 300, 1, 4 * cores).selectExpr(
        "id AS order_id",
        "id % 7 AS customer_id",
        "2 AS quantity",
        "CAST(10 AS decimal(12,2)) AS total_amount",
        "'completed' AS order_status",
        "timestamp_ntz '2026-07-20' AS order_date",
        "'TX' AS customer_state",
        "string(id % 2) AS category",
    )
    mart_df = daily_sales_from_stored_fact(lines_of_unique_fact(fact_df))
    assert re.search(
        rf"partial_collect_set.*Coalesce {cores}\b",
        get_query_plan(mart_df, "simple"),
        re.S,
    )
    measures_df = mart_df.select(
        "total_orders", "unique_customers", "units_sold", "revenue"
    )
    assert collect_sorted_rows(measures_df) == [(150, 7, 300, 1500)] * 2
