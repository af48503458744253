"""Check the storage, shuffle and sort costs of keyed tables."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderlake.dataset import Dataset
from orderlake.jobs.loads import replace_raw
from orderlake.sources import tables
from orderlake.sources.tables import KeyedTable
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def test_sorted_timestamps_use_delta_encoding(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "time")
    df = spark.range(4000).selectExpr(
        "id", "to_timestamp_ntz(timestamp_seconds(id)) AS time"
    )
    table.replace(df)
    table.upsert(df)
    files = list(Path(table.path).rglob("*.parquet"))
    assert {file.parent.name for file in files} == {"batch=0", "batch=1"}
    for file in files:
        assert (
            "DELTA_BINARY_PACKED"
            in pq.read_metadata(file).row_group(0).column(1).encodings
        )


@pytest.mark.parametrize("digits", [12, 23])
def test_parquet_page_skipping_reads_all_types_correctly(spark, tmp_path, digits):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id",
        "if(id % 11 = 0, NULL, lpad(id, 90, '0')) AS label",
        "md5(string(id)) AS name",
        "id % 3 = 0 AS flag",
        f"CAST(id / 7 AS decimal({digits},2)) AS amount",
    )
    table.replace(df.limit(1))
    table.upsert(df)
    predicate = "label BETWEEN lpad(45000, 90, '0') AND lpad(45100, 90, '0')"
    assert_same_rows(
        table.read().filter(predicate), collect_sorted_rows(df.filter(predicate))
    )


def test_order_load_excludes_constant_columns_from_shuffle(
    warehouse, odd_dir, written_plans
):
    history_df = Dataset(warehouse.spark, odd_dir).table("order_history")
    replace_raw(warehouse, "orders", history_df)
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput (.*)", written_plans[warehouse.orders.path]
    )
    assert re.findall(r"(\w+)#", shuffle_input) == history_df.columns
    loaded_df = warehouse.orders.read().filter(
        "loaded_at IS NOT NULL AND source_file IS NULL"
    )
    assert_same_rows(
        loaded_df.select(*history_df.columns), collect_sorted_rows(history_df)
    )


def test_read_sorts_snapshot_only_when_changes_exceed_bucket_capacity(
    spark, tmp_path, no_broadcast, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(4).selectExpr("id", "'old' AS value"))
    table.upsert(
        spark.range(3, 5).selectExpr("id", "'new' AS value"), replacing=spark.range(1)
    )
    expected = [(1, "old"), (2, "old"), (3, "new"), (4, "new")]
    assert "Sort" not in get_query_plan(table.read(), "simple")
    assert_same_rows(table.read(), expected)

    monkeypatch.setattr(tables, "BUCKET_BYTES", 1)
    assert "SortMergeJoin" in get_query_plan(table.read(), "simple")
    assert_same_rows(table.read(), expected)


def test_typed_backlog_uses_zstd_compression(spark, odd_dir):
    paths = (
        urlparse(file).path for file in Dataset(spark, odd_dir).arrivals().inputFiles()
    )
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in paths
    } == {"ZSTD"}
