"""Check physical plan properties whose performance impact is not visible on small inputs."""

import re

import pytest

from orderlake.dataset import Dataset
from orderlake.jobs.build import build_warehouse
from orderlake.jobs.incremental import refresh_fact
from orderlake.plans import marts
from orderlake.plans.order_files import cast_order_columns
from orderlake.plans.staging import clean_orders
from orderlake.schemas import ORDER_COLUMNS, RAW_ORDER_TYPES
from orderlake.sources.csv_files import open_csv, read_csv, read_csv_text
from orderlake.sources.tables import KeyedTable
from tests.support import (
    customer,
    data_dir,
    overwrite_raw_tables,
    order,
    get_query_plan,
    record,
    collect_sorted_rows,
    settings,
    write_csv,
)

# The JVM does not JIT-compile methods above this size, which makes a scan several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, data_dir("sf0.001"))


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_query_plan(df, "simple"))


def test_daily_sales_prunes_columns_and_avoids_order_id_shuffle(data, no_broadcast):
    mart_df = marts.daily_sales(data.order_lines())
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", get_query_plan(mart_df)))
    assert not re.search(
        "unit_price|updated_at|email|created_at|product_name", read_schemas
    )
    assert "order_id" not in get_shuffle_keys(mart_df)


def test_customer_aggregation_reuses_salted_join_shuffle(data, no_broadcast):
    plan = get_query_plan(marts.daily_sales(data.order_lines()), "simple")
    assert re.search(r"Exchange hashpartitioning\(customer_id#\w+, salt", plan)
    assert not re.search(r"Exchange hashpartitioning\(sales_date[^)]*, salt", plan)


def test_category_report_avoids_customer_id_shuffle(data):
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    with settings(data.spark, broadcast_conf):
        assert "customer_id" in get_shuffle_keys(
            data.fact("category", "customer_state")
        )
        assert "customer_id" not in get_shuffle_keys(data.fact("category"))


def test_lookback_filter_is_pushed_down_to_snapshot_and_change_scans(
    warehouse, monkeypatch
):
    overwrite_raw_tables(warehouse, orders=[order(1)], customers=[], products=[])
    refresh_fact(warehouse)
    warehouse.orders.upsert(warehouse.orders.read())
    plans = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df: plans.append(get_query_plan(df))
    )
    refresh_fact(warehouse)
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(updated_at", plans[0]))
        == 2
    )


def test_build_deduplicates_fact_only_when_orders_repeat(
    warehouse, monkeypatch, no_broadcast
):
    written_dfs = []
    mart = warehouse.gold["mart_daily_sales"]
    mart.replace(warehouse.spark.range(0))
    monkeypatch.setattr(mart, "replace", written_dfs.append)
    overwrite_raw_tables(
        warehouse, orders=[order(1)], customers=[customer(1)], products=[], inventory=[]
    )
    build_warehouse(warehouse).raise_if_failed()
    assert "order_id" not in get_query_plan(written_dfs[0], "simple")

    overwrite_raw_tables(warehouse, customers=[customer(1)] * 2)
    build_warehouse(warehouse, checks=[]).raise_if_failed()
    assert collect_sorted_rows(written_dfs[1].select("total_orders", "units_sold")) == [
        (1, 2)
    ]


def test_clean_orders_does_not_shuffle(data):
    assert "Exchange" not in get_query_plan(clean_orders(data.table("order_history")))


def test_csv_parsing_codegen_stays_below_jit_limit(spark, tmp_path):
    path = write_csv(tmp_path / "orders.csv", record(1))
    text_df = read_csv_text(spark, [open_csv(spark, path)], ORDER_COLUMNS)
    for df in (read_csv(spark, path, RAW_ORDER_TYPES), cast_order_columns(text_df)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES
