"""Tests for daily order file ingestion: validation, upserts and the ledger."""

from datetime import datetime, timedelta, timezone
from itertools import count

import pytest

from orderlake.errors import SourceRejected
from orderlake.jobs import ingest
from orderlake.jobs.ingest import (
    ingest_order_file,
    ingest_order_files,
    read_order_files,
)
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.staging import clean_orders
from orderlake.schemas import ORDER_COLUMNS
from tests.support import (
    HEADER,
    at,
    overwrite_raw_tables,
    order,
    record,
    collect_sorted_rows,
    write_csv,
)

FILE_NAME = "orders_2026-08-01.csv"


def entry(warehouse, file_name=FILE_NAME):
    return Warehouse(warehouse.spark, warehouse.root).ledger.entries([file_name])[
        file_name
    ]


def get_order_quantities(warehouse):
    return collect_sorted_rows(warehouse.orders.read().select("order_id", "quantity"))


def test_rejects_entire_file_with_first_validation_error(warehouse, tmp_path):
    overwrite_raw_tables(warehouse, orders=[order(1)])
    valid = record(1, quantity=9)
    null_key = record(None)
    other_columns = ",".join(
        name for name in ORDER_COLUMNS if name not in ("order_id", "status")
    )
    cases = {
        "a": ("EMPTY", HEADER, []),
        "b": ("EMPTY", "", []),
        "c": (
            "MISSING_COLUMNS: the header lacks order_id,status",
            f"Status,{other_columns}",
            [valid],
        ),
        "d": ("NULL_KEY", HEADER, [valid, valid, null_key, null_key]),
        "e": ("DUPLICATE_KEY", HEADER, [valid, valid, record(2, quantity="x")]),
        "f": ("BAD_VALUE", HEADER, [valid, record(2, order_date="yesterday-ish")]),
        "g": ("BAD_VALUE", HEADER, [valid, record(2, discount_pct="1000")]),
        "h": ("BAD_VALUE", HEADER, [valid, record(2)[:9]]),
    }
    paths = [
        write_csv(tmp_path / name, *records, header=header)
        for name, (_, header, records) in cases.items()
    ]
    for result in ingest_order_files(warehouse, paths):
        assert result.outcome == "REJECTED"
        assert result.reason.startswith(cases[result.file_name][0])
    assert get_order_quantities(warehouse) == [(1, 1)]
    assert {
        entry.status for entry in warehouse.ledger.entries(list(cases)).values()
    } == {"FAILED"}


def test_upsert_is_last_write_wins_regardless_of_updated_at(warehouse, tmp_path):
    overwrite_raw_tables(warehouse, orders=[order(1), order(2)])
    stale_record = record(1, quantity=None, status="returned", updated_at="2020-01-01")
    later_path = write_csv(tmp_path / "orders_2.csv", stale_record)
    earlier_path = write_csv(
        tmp_path / "orders_1.csv", record(1, quantity=5), record(3)
    )
    ingest_order_files(warehouse, [later_path, earlier_path])
    assert get_order_quantities(warehouse) == [(1, None), (2, 1), (3, 1)]
    updated_order = warehouse.silver(clean_orders).filter("order_id = 1").first()
    assert (updated_order.order_status, updated_order.updated_at) == (
        "returned",
        at("2020-01-01"),
    )


def test_deduplicates_files_by_name_not_content(warehouse, tmp_path):
    ingest_order_file(warehouse, write_csv(tmp_path / FILE_NAME, record(1)))
    same_name_path = write_csv(
        tmp_path / "elsewhere" / FILE_NAME, record(1, quantity=2)
    )
    assert ingest_order_file(warehouse, same_name_path).outcome == "SKIPPED"
    assert get_order_quantities(warehouse) == [(1, 1)]
    ingest_order_file(
        warehouse, write_csv(tmp_path / "orders_again.csv", record(1, quantity=2))
    )
    assert get_order_quantities(warehouse) == [(1, 2)]


def test_ledger_tracks_failure_and_successful_retry(spark, tmp_path):
    start = datetime(2026, 8, 1, tzinfo=timezone.utc)
    ticks = (start + timedelta(seconds=second) for second in count())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), clock=ticks.__next__)
    with pytest.raises(SourceRejected, match="DUPLICATE_KEY"):
        ingest_order_file(
            warehouse, write_csv(tmp_path / FILE_NAME, record(1), record(1))
        )
    failed = entry(warehouse)
    assert (failed.status, failed.source_name, failed.row_count) == (
        "FAILED",
        "orders",
        None,
    )
    assert failed.error_message
    assert start == failed.started_at < failed.completed_at

    entries_by_step = {}
    corrected_path = write_csv(tmp_path / FILE_NAME, record(1), record(2))
    ingest_order_file(
        warehouse,
        corrected_path,
        lambda _, step: entries_by_step.update({step: entry(warehouse)}),
    )
    for running in (entries_by_step["started"], entries_by_step["upserted"]):
        assert running.status == "RUNNING"
        assert running.completed_at is running.error_message is None
    loaded = entries_by_step["loaded"]
    assert (loaded.status, loaded.row_count, loaded.error_message) == (
        "SUCCESS",
        2,
        None,
    )
    assert failed.completed_at < loaded.started_at < loaded.completed_at


def test_only_configured_null_markers_are_parsed_as_null(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), null_words=["NA"])
    with pytest.raises(SourceRejected, match="BAD_VALUE"):
        ingest_order_file(
            warehouse, write_csv(tmp_path / FILE_NAME, record(1, quantity="null"))
        )
    ingest_order_file(
        warehouse, write_csv(tmp_path / FILE_NAME, record(1, quantity="NA"), record(2))
    )
    assert get_order_quantities(warehouse) == [(1, None), (2, 1)]


def test_missing_path_does_not_write_to_ledger(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_order_file(warehouse, str(tmp_path / FILE_NAME))
    assert not warehouse.ledger.exists()


def test_load_error_is_recorded_and_reraised(warehouse, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("this failure is made up for the test")

    monkeypatch.setattr(ingest, "upsert_orders", raise_os_error)
    with pytest.raises(OSError, match="made up"):
        ingest_order_file(warehouse, write_csv(tmp_path / FILE_NAME, record(1)))
    assert entry(warehouse).status == "FAILED"
    assert "made up" in entry(warehouse).error_message


def test_read_flags_bad_values_and_skips_files_with_missing_columns(spark, tmp_path):
    reordered_header = ",".join(["note", *reversed(ORDER_COLUMNS)])
    fields = reversed(record(2, quantity="2.5", status=" Shipped").split(","))
    paths = [
        write_csv(tmp_path / "a.csv", record(1, quantity="many")),
        write_csv(
            tmp_path / "b.csv",
            ",".join(['"x,\n""y"""', *fields]),
            header=reordered_header,
        ),
        write_csv(tmp_path / "c.csv", "3", header="order_id"),
    ]
    df = read_order_files(spark, paths).select(
        "file_name", "quantity", "status", "has_bad_value"
    )
    assert collect_sorted_rows(df) == [
        ("a.csv", None, "completed", True),
        ("b.csv", 2, " Shipped", False),
    ]
