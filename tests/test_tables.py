"""Test table overwrites, upserts, compaction and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from orderlake.sources import buckets, scratch, tables
from orderlake.sources.files import FileSystemClient
from orderlake.sources.scratch import (
    create_control_df,
    materialize,
    create_scratch_folder,
)
from orderlake.sources.tables import KeyedTable, Table
from tests.support import assert_same_rows, at, get_query_plan, collect_sorted_rows


def create_key_value_df(spark, *rows):
    return create_control_df(spark, rows, "key int, value int")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(create_key_value_df(spark, (1, 1)))
    return table


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])
    table.replace(create_key_value_df(spark, (1, 1), (2, 8), (2, 9), (3, 3)))
    return table


def test_replace_overwrites_rows_and_schema(spark, table):
    table.replace(spark.range(2))
    assert collect_sorted_rows(Table(spark, table.path).read()) == [(0,), (1,)]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_replace_with_empty_df_clears_rows_and_preserves_columns(spark, table):
    table.replace(create_key_value_df(spark))
    assert collect_sorted_rows(table.read()) == []
    assert Table(spark, table.path).read().columns == ["key", "value"]


def test_failed_write_does_not_modify_or_create_table(spark, table, tmp_path):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('broken')) AS key"
    )
    new_table = Table(spark, str(tmp_path / "new"))
    for target in (table, new_table):
        with pytest.raises(SparkRuntimeException, match="broken"):
            target.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert not new_table.exists()


def test_upsert_replaces_all_rows_for_key_and_supports_deletes(spark, keyed):
    original_df = keyed.read()
    keyed.upsert(
        create_key_value_df(spark, (2, None), (4, 4)),
        replacing=create_key_value_df(spark, (3, 0), (4, 0)),
    )
    expected = [(1, 1), (2, None), (4, 4)]
    assert_same_rows(keyed.read(), expected)
    assert_same_rows(spark.sql(keyed.query()), expected)
    assert original_df.count() == 4


def test_latest_timestamp_ignores_superseded_rows(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "times"), ["key"], "time")
    batches = {1: 11, 2: 19, 3: 13}, {2: 12}, {3: None}, {4: 20}
    for day_by_key, expected_day in zip(batches, (19, 13, 12, 20), strict=True):
        rows = [(key, day and at(f"2026-07-{day}")) for key, day in day_by_key.items()]
        table.upsert(create_control_df(spark, rows, "key int, time timestamp_ntz"))
        assert table.newest() == at(f"2026-07-{expected_day}")
    monkeypatch.delattr(KeyedTable, "read")
    assert table.newest() == at("2026-07-20")


def test_incremental_read_skips_older_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "times"), ["key"], "time")
    for day_by_key in (
        {1: 10, 2: 10},
        {3: 11},
        {1: 20, 4: 20, 5: 20, 6: 19},
        {4: 12, 5: None, 2: 21},
    ):
        rows = [(key, day and at(f"2026-07-{day}")) for key, day in day_by_key.items()]
        table.upsert(create_control_df(spark, rows, "key int, time timestamp_ntz"))
    recent_df = table.since(at("2026-07-20"))
    assert collect_sorted_rows(recent_df) == [
        (1, at("2026-07-20")),
        (2, at("2026-07-21")),
    ]
    assert {path.split("/")[-2] for path in recent_df.inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    assert collect_sorted_rows(table.since(at("2026-01-01"))) == collect_sorted_rows(
        table.read().dropna()
    )


def test_compaction_merges_small_batches_without_rewriting_snapshot(spark, keyed):
    snapshot_files = sorted(Path(keyed.path).glob("*/*.parquet"))
    keyed.upsert(
        create_key_value_df(spark), replacing=create_key_value_df(spark, (3, 0))
    )
    for value in range(40):
        keyed.upsert(create_key_value_df(spark, (2, value), (100 + value, 0)))
        keyed.compact_if_due()
    assert snapshot_files == sorted(Path(keyed.path).glob("*/*.parquet")) != []
    assert len(keyed.batches()) < tables.MERGE_BATCH_THRESHOLD
    expected = [(1, 1), (2, 39), *((key, 0) for key in range(100, 140))]
    assert_same_rows(keyed.read(), expected)
    assert_same_rows(spark.sql(keyed.query()), expected)


def test_compaction_merges_large_changes_into_snapshot(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_MIN_BYTES", 0)
    changes = [(key, key) for key in range(2, 5000)]
    keyed.upsert(create_key_value_df(spark, *changes))
    keyed.compact_if_due()
    assert keyed.batches() == [0]
    assert_same_rows(keyed.read(), [(1, 1), *changes])


def test_read_after_initial_load_and_upsert_shuffles_only_changes(
    spark, tmp_path, no_broadcast
):
    table = KeyedTable(spark, str(tmp_path / "large table"), ["key"], "value")
    expected = {key: -key for key in range(100)}
    table.replace(create_key_value_df(spark, *expected.items()))
    table.upsert(create_key_value_df(spark, (5, None), (100, 1)))
    expected |= {5: None, 100: 1}

    reopened_table = KeyedTable(spark, table.path, ["key"], "value")
    totals_df = reopened_table.read().groupBy("key").sum("value")
    plan = get_query_plan(totals_df, "simple")
    assert "Bucketed: true" in plan
    assert "ENSURE_REQUIREMENTS" not in plan
    assert_same_rows(totals_df, expected.items())
    table.compact()
    assert_same_rows(spark.sql(table.query()), expected.items())
    assert not spark.catalog.listTables(pattern="orderlake_*")

    for rows in ([(1, 1), (2, 2)], []):
        table.replace(create_key_value_df(spark, *rows))
        assert_same_rows(reopened_table.read().groupBy("key").sum("value"), rows)


def test_replace_is_atomic_on_failure(spark, keyed, monkeypatch):
    keyed.upsert(create_key_value_df(spark, (1, 5)))
    with pytest.raises(SparkRuntimeException, match="broken"):
        keyed.replace(
            keyed.read().selectExpr("key", "int(raise_error('broken')) AS value")
        )
    assert_same_rows(keyed.read(), [(1, 5), (2, 8), (2, 9), (3, 3)])

    monkeypatch.delattr(FileSystemClient, "create_text")
    with pytest.raises(AttributeError):
        keyed.replace(create_key_value_df(spark, (1, 7)))
    assert (
        collect_sorted_rows(keyed.read())
        == collect_sorted_rows(spark.sql(keyed.query()))
        == [(1, 7)]
    )


def test_bucket_count_scales_with_table_size():
    counts = [
        buckets.bucket_count(size)
        for size in (0, 1 << 30, 10 << 30, 3 << 40, 100 << 40)
    ]
    assert counts == [8, 128, 1024, buckets.MAX_BUCKETS, buckets.MAX_BUCKETS]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 9)), max_size=3
    )
)
def test_upserts_keep_latest_value_per_key_and_are_idempotent(spark, batches):
    table = KeyedTable(spark, create_scratch_folder(spark, "test"), ["key"])
    expected = {}
    for batch in [{}, *batches, *batches[-1:]]:
        table.upsert(create_key_value_df(spark, *batch.items()))
        expected |= batch
    assert_same_rows(table.read(), expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)
