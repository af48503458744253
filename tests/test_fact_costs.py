"""Test that a full refresh of the fact table shuffles ids and attributes, not full order rows."""

import re

import pytest

from orderlake.jobs.incremental import build_fact_rows, refresh_fact
from orderlake.plans.staging import clean_orders
from orderlake.sources.buckets import BucketSpec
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


@pytest.mark.parametrize("last_id", [4, None])
def test_orders_are_shuffled_only_if_an_order_id_is_null(
    warehouse, no_broadcast, monkeypatch, last_id
):
    ids = [(1, 1, 1), (1, 1, 1), (1, 2, 2), (2, None, 1), (3, 9, None), (last_id, 2, 1)]
    overwrite_raw_tables(
        warehouse,
        orders=[
            order(order_id, customer_id=customer_id, product_id=product_id)
            for order_id, customer_id, product_id in ids
        ],
        customers=[customer(1), customer(1), customer(2, state="WY"), customer(None)],
        products=[product(1), product(2), product(2, category="Toys"), product(None)],
    )
    plans = []
    original_write_batch = Table.write_batch

    def spy_write_batch(table, df, *args):
        plans.append(get_query_plan(df))
        original_write_batch(table, df, *args)

    monkeypatch.setattr(Table, "write_batch", spy_write_batch)
    refresh_fact(warehouse, full_refresh=True)
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plans[0]))
    assert ("total_amount" in shuffled_columns) == (last_id is None)
    expected_df = build_fact_rows(warehouse, warehouse.silver(clean_orders))
    assert_same_rows(warehouse.fact.read(), collect_sorted_rows(expected_df))


def test_customer_id_is_shuffled_back_only_for_multi_customer_orders(
    warehouse, no_broadcast, monkeypatch
):
    ids = [(1, 600), (1, 600), (2, 700), (2, 800), (3, 900), (3, None)]
    overwrite_raw_tables(
        warehouse,
        orders=[
            order(order_id, customer_id=customer_id) for order_id, customer_id in ids
        ],
        customers=[
            customer(customer_id, state=f"S{customer_id}")
            for customer_id in (600, 700, 800, 900)
        ],
        products=[product(1)],
    )
    shuffled_values = set()
    original_repartition = BucketSpec.deal

    def spy_repartition(bucket_spec, df):
        if "total_amount" not in df.columns:
            shuffled_values.update(value for row in df.collect() for value in row)
        return original_repartition(bucket_spec, df)

    monkeypatch.setattr(BucketSpec, "deal", spy_repartition)
    refresh_fact(warehouse, full_refresh=True)
    assert shuffled_values & {600, 700, 800, 900} == {700, 800, 900}
    expected_df = build_fact_rows(warehouse, warehouse.silver(clean_orders))
    assert_same_rows(warehouse.fact.read(), collect_sorted_rows(expected_df))
