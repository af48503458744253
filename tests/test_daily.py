"""Tests for the daily job in batch and streaming modes, including crash recovery at each step."""

import gzip
import os
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.errors import BuildFailed, SourceRejected
from orderlake.jobs.daily import clear_backlog, list_pending_files, run_daily
from orderlake.jobs.warehouse import Warehouse
from orderlake.sources.landing import LandingFolder
from orderlake.streaming.landing import start_daily_runs
from tests.support import (
    customer,
    overwrite_raw_tables,
    order,
    product,
    record,
    collect_sorted_rows,
    stock,
    write_csv,
)


class SimulatedKill(BaseException):
    """Simulate a killed process, bypassing any cleanup in `except Exception` handlers."""


@pytest.fixture
def ready(warehouse):
    raw_tables = {
        "customers": [customer(1)],
        "products": [product(1)],
        "inventory": [stock(1)],
    }
    return overwrite_raw_tables(warehouse, orders=[order(1)], **raw_tables)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, inbox):
    return LandingFolder(spark, str(inbox))


def names(folder):
    return sorted(path.name for path in folder.glob("[!.]*") if path.is_file())


def sold(warehouse):
    return (
        warehouse.gold["mart_daily_sales"]
        .read()
        .selectExpr("sum(total_orders)")
        .first()[0]
    )


def test_pending_files_are_ordered_by_name_regardless_of_size(ready, landing, inbox):
    with pytest.raises(FileNotFoundError):
        run_daily(ready, landing)
    for name in ("orders_b.csv", "orders_B.csv", "Orders_a.csv", "orders_a.csv.tmp"):
        (inbox / name).touch()
    with pytest.raises(SourceRejected, match="EMPTY"):
        run_daily(ready, landing)
    assert collect_sorted_rows(list_pending_files(landing, ready.ledger.read())) == [
        ("orders_B.csv", 1, "FAILED", True, True),
        ("orders_b.csv", 2, None, True, False),
    ]


def test_failed_build_keeps_file_and_retries_without_reloading(ready, landing, inbox):
    write_csv(inbox / "orders_1.csv", record(2))
    overwrite_raw_tables(ready, customers=[customer(1, email=None)])
    with pytest.raises(BuildFailed):
        run_daily(ready, landing)
    assert names(inbox) == ["orders_1.csv"]
    overwrite_raw_tables(ready, customers=[customer(1)])
    assert run_daily(ready, landing).load.outcome == "SKIPPED"
    assert (names(inbox), names(inbox / "archive"), sold(ready)) == (
        [],
        ["orders_1.csv"],
        2,
    )


def test_restart_is_idempotent_after_crash_at_each_step(ready, landing, inbox):
    write_csv(inbox / "orders_1.csv", record(2))
    run_daily(ready, landing)
    # The first merge lowers the latest updated_at, so a second merge would pick up older rows.
    backdated_records = record(1, updated_at="2026-07-19"), record(
        2, updated_at="2026-07-19"
    )
    write_csv(
        inbox / "orders_2.csv", *backdated_records, record(3, updated_at="2026-07-18")
    )
    for crash_step in ("started", "upserted", "loaded", "built"):

        def simulate_crash(_, step, crash_step=crash_step):
            if step == crash_step:
                raise SimulatedKill

        with pytest.raises(SimulatedKill):
            run_daily(Warehouse(ready.spark, ready.root), landing, simulate_crash)
    restarted = Warehouse(ready.spark, ready.root)
    run_daily(restarted, landing)
    assert (restarted.orders.read().count(), sold(restarted)) == (3, 2)
    assert names(inbox / "archive") == ["orders_1.csv", "orders_2.csv"]


def test_archive_keeps_both_files_on_name_collision(landing, inbox):
    for _ in range(2):
        write_csv(inbox / "orders_1.csv")
        landing.archive(landing.waiting()[0])
    assert names(inbox / "archive") == ["orders_1.csv", "orders_1.csv.1"]


def test_backlog_quarantines_invalid_files_with_reason(ready, landing, inbox):
    write_csv(inbox / "orders_1.csv", record(2), record(2))
    write_csv(
        inbox / "orders_2.csv",
        record(3),
        record(4, customer_id=None, total_amount="-1"),
    )
    write_csv(inbox / "orders_3.csv", record(1), record(5))
    assert collect_sorted_rows(clear_backlog(ready, landing)) == [
        ("orders_1.csv", "REJECTED", None, 1),
        ("orders_2.csv", "HELD", 1, 1),
        ("orders_3.csv", "LOADED", 0, 2),
    ]
    assert names(inbox) == ["orders_3.csv"]
    assert "DUPLICATE_KEY" in (inbox / "failed/orders_1.csv.reason.txt").read_text()
    statuses = [
        status
        for _, status in collect_sorted_rows(
            ready.ledger.read().select("file_name", "status")
        )
    ]
    assert statuses == ["FAILED", "FAILED", "SUCCESS"]


def test_backlog_quarantines_only_unreadable_files(ready, landing, inbox):
    # Two files are deliberately corrupt: the second has an oversized header, the third is truncated.
    write_csv(inbox / "orders_1.csv", record(2))
    write_csv(inbox / "orders_2.csv", record(3), header="x" * 200_000)
    part_file = inbox / "orders_3.csv/part.csv.gz"
    write_csv(part_file, *map(record, range(20_000)))
    part_file.write_bytes(gzip.compress(part_file.read_bytes())[:-5000])
    write_csv(inbox / "orders_4.csv", record(4))
    outcomes = [row[1] for row in collect_sorted_rows(clear_backlog(ready, landing))]
    assert outcomes == ["LOADED", "REJECTED", "REJECTED", "LOADED"]
    assert [file.name for file in landing.waiting()] == ["orders_1.csv", "orders_4.csv"]
    statuses = [
        status
        for _, status in collect_sorted_rows(
            ready.ledger.read().select("file_name", "status")
        )
    ]
    assert statuses == ["SUCCESS", "FAILED", "FAILED", "SUCCESS"]
    assert collect_sorted_rows(ready.orders.read().select("order_id")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_stream_builds_and_archives_redelivered_file_name(
    ready, landing, inbox, tmp_path
):
    stream_dir = str(tmp_path / "stream")
    steps = Queue()
    for _ in range(2):
        write_csv(inbox / "orders_1.csv", record(2))
        start_daily_runs(ready, landing, stream_dir).awaitTermination()
        assert names(inbox) == []

    query = start_daily_runs(
        ready,
        landing,
        stream_dir,
        every="1 second",
        progress=lambda _, step: steps.put(step),
    )
    try:
        write_csv(inbox / "orders_1.csv", record(3))
        assert [steps.get(timeout=120), steps.get(timeout=120)] == ["built", "archived"]
    finally:
        query.stop()
    assert (len(names(inbox / "archive")), sold(ready)) == (3, 2)


def test_stream_loads_in_name_order_stops_at_invalid_file_and_resumes(
    ready, landing, inbox, tmp_path
):
    events = []

    def process_available_files():
        start_daily_runs(
            Warehouse(ready.spark, ready.root),
            landing,
            str(tmp_path / "stream"),
            progress=lambda *event: events.append(event),
            maxFilesPerTrigger=1,
        ).awaitTermination()

    process_available_files()
    write_csv(inbox / "orders_1.csv", record(2))
    (inbox / "orders_2.csv").touch()
    os.utime(write_csv(inbox / "orders_3.csv", record(2, status="cancelled")), (1, 1))
    with pytest.raises(StreamingQueryException, match="EMPTY"):
        process_available_files()
    assert (names(inbox), sold(ready)) == (["orders_2.csv", "orders_3.csv"], 2)

    write_csv(inbox / "orders_2.csv", record(3), record(4))
    process_available_files()
    loaded_files = [name for name, step in events if step == "loaded"]
    assert (
        loaded_files
        == names(inbox / "archive")
        == ["orders_1.csv", "orders_2.csv", "orders_3.csv"]
    )
    assert sold(ready) == 3


def test_stream_fails_on_single_zero_byte_file(ready, landing, inbox, tmp_path):
    (inbox / "orders_1.csv").touch()
    with pytest.raises(StreamingQueryException, match="EMPTY"):
        start_daily_runs(ready, landing, str(tmp_path / "stream")).awaitTermination()
