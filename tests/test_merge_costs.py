"""Test that merging a backlog file by file avoids rewriting orders already in the fact table."""

from pyspark.sql import functions as F

from orderlake.jobs.incremental import merge_arrivals, refresh_fact
from orderlake.operators.joins import union_all
from tests.support import (
    customer,
    create_extract_df,
    overwrite_raw_tables,
    order,
    product,
    collect_sorted_rows,
)


def updated(day_by_order_id):
    return [
        order(order_id, updated_at=f"2026-07-{day}")
        for order_id, day in day_by_order_id.items()
    ]


def test_earlier_files_are_remerged_only_when_cutoff_moves_backward(spark, warehouse):
    overwrite_raw_tables(
        warehouse,
        orders=updated({1: 20}),
        customers=[customer(1)],
        products=[product(1)],
    )
    refresh_fact(warehouse)
    file_updates = [{2: 21}, {3: 29}, {4: 22}, {3: 27}, {3: 25}, {3: 23}, {5: 23}]
    arrival_dfs = [
        create_extract_df(spark, "order_history", updated(updates)).withColumn(
            "file_name", F.lit(f"{index}.csv")
        )
        for index, updates in enumerate(file_updates)
    ]
    merge_arrivals(warehouse, union_all(arrival_dfs))

    fact = warehouse.fact
    ids_per_batch = [
        {row.order_id for row in fact.read_batch(n).collect()}
        for n in fact.batches()[1:]
    ]
    assert ids_per_batch == [{1, 2}, {3}, set(), {3}, {3}, {3}, {2, 3, 4, 5}]
    update_days_df = fact.read().selectExpr("order_id", "day(updated_at)")
    assert collect_sorted_rows(update_days_df) == [
        (1, 20),
        (2, 21),
        (3, 23),
        (4, 22),
        (5, 23),
    ]
