"""Check that sort and aggregation parallelism scales with input size, regardless of config."""

import re
from orderlake.jobs.queries import daily_sales_restatement
from orderlake.operators import joins
from orderlake.plans.marts import daily_sales
from orderlake.plans.order_files import get_last_arrivals
from orderlake.statements import statement
from orderlake.streaming.queries import stream_daily_sales, stream_order_upsert
from tests.support import assert_matches_sql, order, get_query_plan, write_extracts


def get_shuffle_partition_counts(key, plan):
    """Return the partition count of each shuffle whose first partitioning column is `key`."""
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", plan)
    ]


def test_micro_batch_is_sorted_in_partitions_of_bounded_size(
    spark, tmp_path, many_tasks, written_plans
):
    rows = [
        {"file_name": "orders_1.csv", "line_id": n, "order_id": n // 2}
        for n in range(2000)
    ]
    input_dir = write_extracts(
        tmp_path, order_history=[order(-1), order(1)], landing_orders=rows
    )
    orders_df = stream_order_upsert(spark, input_dir)
    (plan,) = (
        plan for path, plan in written_plans.items() if path.endswith("_changes")
    )
    assert set(get_shuffle_partition_counts("order_id", plan)) == {many_tasks}
    assert_matches_sql(orders_df, statement("stream_order_upsert"), input_dir)


def test_deduplication_keeps_last_row_for_hot_rare_and_null_keys(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, id div 2, nullif(id % 2, 0)) AS key", "id"
    )
    latest_rows = joins.get_last_per_key_skew_aware(df, ["key"], ["id"]).collect()
    assert len(latest_rows) == 501
    assert dict(latest_rows) == dict(df.collect())


def test_backlog_is_repartitioned_before_sorting(spark, many_tasks):
    arrivals_df = spark.range(30).selectExpr(
        "id % 10 AS order_id", "string(id div 10) AS file_name"
    )
    latest_df = get_last_arrivals(arrivals_df)
    plan = get_query_plan(latest_df, "simple")
    assert get_shuffle_partition_counts("order_id", plan) == [many_tasks]
    assert "Sort" not in plan.partition("Exchange")[2]
    assert sorted(latest_df.collect()) == [(order_id, "2") for order_id in range(10)]
