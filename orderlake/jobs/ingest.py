"""Exactly-once ingestion of daily order files: ledger tracking, validation and upsert."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import SourceRejected, summarize_error
from orderlake.jobs.ledger import SUCCESS
from orderlake.jobs.loads import upsert_orders
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.order_files import (
    validate_files,
    get_last_arrivals,
    cast_order_columns,
)
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.csv_files import CsvSource, open_csv, read_csv_text
from orderlake.sources.files import FileSystemClient
from orderlake.sources.scratch import create_control_df

log = logging.getLogger(__name__)

# Called with the file name and the step that just completed.
ProgressCallback = Callable[[str, str], None]

_REJECTION_MESSAGES = {
    "EMPTY": "the file has no rows",
    "MISSING_COLUMNS": "the header lacks {missing_columns}",
    "NULL_KEY": "a row has no order_id",
    "DUPLICATE_KEY": "an order_id occurs more than once",
    "BAD_VALUE": "a number or time cannot be read, or a record does not match the header",
}


@dataclass(frozen=True)
class FileResult:
    """The result of ingesting one file.

    `outcome` is LOADED, SKIPPED (already loaded), REJECTED (invalid) or HELD (fails a data quality
    check).
    """

    file_name: str
    outcome: str
    row_count: int | None = None
    offending_rows: int | None = None
    reason: str | None = None


def log_progress(file_name: str, step: str) -> None:
    log.info("%s: %s", file_name, step)


def read_order_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read typed records from the files that have all ten order columns, without ingesting them.

    An unparseable value becomes null and sets `has_bad_value`.
    """
    sources = (open_csv(spark, path) for path in paths)
    complete_sources = [
        source for source in sources if set(ORDER_COLUMNS) <= set(source.columns or ())
    ]
    return _read_typed_records(spark, complete_sources)


def ingest_order_file(
    warehouse: Warehouse, path: str, progress: ProgressCallback = log_progress
) -> FileResult:
    """Load one file unless its name was already loaded. Raise SourceRejected if invalid."""
    (result,) = ingest_order_files(warehouse, [path], progress=progress)
    if result.reason:
        raise SourceRejected(f"{result.file_name}: {result.reason}")
    return result


def ingest_order_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    *,
    hold_offenders: bool = False,
    progress: ProgressCallback = log_progress,
) -> list[FileResult]:
    """Load files in a single pass, with the same result as loading them sequentially by name.

    A missing path raises before the ledger is updated. Invalid or unreadable files are not loaded
    and do not block the others. With `hold_offenders`, the same applies to files that would fail
    the build. The job is safe to interrupt: a file left RUNNING is reloaded idempotently.
    """
    fs = FileSystemClient(warehouse.spark)
    paths_by_name = dict(sorted((fs.describe(path).name, path) for path in paths))
    if len(paths_by_name) < len(paths):
        raise ValueError(
            "the ledger knows files by base name, so their names must differ"
        )
    entries = warehouse.ledger.entries(list(paths_by_name)).values()
    attempts = [
        entry.started(warehouse.clock()) for entry in entries if entry.status != SUCCESS
    ]
    results = {name: FileResult(name, "SKIPPED") for name in paths_by_name}
    if not attempts:
        return list(results.values())

    warehouse.ledger.record(attempts)
    for attempt in attempts:
        progress(attempt.file_name, "started")
    try:
        pending_paths = {
            entry.file_name: paths_by_name[entry.file_name] for entry in attempts
        }
        results |= {
            result.file_name: result
            for result in _stage_and_validate(warehouse, pending_paths, hold_offenders)
        }
        accepted_files = [
            name for name, result in results.items() if result.outcome == "LOADED"
        ]
        _upsert_staged(warehouse, accepted_files)
    except Exception as error:
        now, reason = warehouse.clock(), summarize_error(error)
        warehouse.ledger.record(entry.failed(now, reason) for entry in attempts)
        raise
    for name in accepted_files:
        progress(name, "upserted")

    now = warehouse.clock()
    outcomes = [(entry, results[entry.file_name]) for entry in attempts]
    warehouse.ledger.record(
        (
            entry.failed(now, result.reason)
            if result.reason
            else entry.succeeded(now, result.row_count)
        )
        for entry, result in outcomes
    )
    for _, result in outcomes:
        progress(result.file_name, result.outcome.lower())
    return list(results.values())


def _read_typed_records(
    spark: SparkSession, sources: list[CsvSource], null_words: Sequence[str] = ()
) -> DataFrame:
    typed_df = cast_order_columns(
        read_csv_text(spark, sources, ORDER_COLUMNS, null_words)
    )
    return typed_df.select("file_name", *ORDER_COLUMNS, "has_bad_value")


def _stage_and_validate(
    warehouse: Warehouse, paths: dict[str, str], hold_offenders: bool
) -> list[FileResult]:
    """Stage and validate `paths`, keyed by file name, in a single pass.

    If staging fails, reject the unreadable files and retry with the rest.
    """
    read_errors = {}
    try:
        validation_results = _stage_files(warehouse, list(paths.values()))
    except Exception:
        read_results = {
            name: _get_read_error(warehouse.spark, path) for name, path in paths.items()
        }
        if not (
            read_errors := {
                name: error for name, error in read_results.items() if error
            }
        ):
            raise
        validation_results = _stage_files(
            warehouse, [paths[name] for name in paths if name not in read_errors]
        )
    return [_decide(result, hold_offenders) for result in validation_results] + [
        FileResult(name, "REJECTED", reason=f"UNREADABLE: {error}")
        for name, error in read_errors.items()
    ]


def _get_read_error(spark: SparkSession, path: str) -> str | None:
    """Return the file's read error, if any. Uses the noop sink to rule out warehouse errors."""
    try:
        _read_typed_records(spark, [open_csv(spark, path)]).write.format("noop").mode(
            "append"
        ).save()
    except Exception as error:
        return summarize_error(error)
    return None


def _stage_files(warehouse: Warehouse, paths: list[str]) -> list[Row]:
    """Parse the files once into the staging table, and return each file's validation result."""
    spark = warehouse.spark
    sources = [open_csv(spark, path) for path in paths]
    typed_df = _read_typed_records(spark, sources, warehouse.null_words)
    warehouse.order_stage.replace(
        typed_df.withColumn("loaded_at", F.lit(warehouse.clock()))
    )
    headers = create_control_df(
        spark,
        [(source.entry.name, source.columns) for source in sources],
        "file_name string, columns array<string>",
    )
    return validate_files(headers, warehouse.order_stage.read()).collect()


def _decide(verdict: Row, hold_offenders: bool) -> FileResult:
    name = verdict.file_name
    row_count = verdict.row_count
    invalid_count = verdict.offending_rows
    if verdict.verdict != "OK":
        reason = f"{verdict.verdict}: {_REJECTION_MESSAGES[verdict.verdict].format(**verdict.asDict())}"
        return FileResult(name, "REJECTED", row_count, reason=reason)
    if hold_offenders and invalid_count:
        return FileResult(
            name,
            "HELD",
            row_count,
            invalid_count,
            f"{invalid_count} rows would fail the build",
        )
    return FileResult(name, "LOADED", row_count, invalid_count)


def _upsert_staged(warehouse: Warehouse, file_names: list[str]) -> None:
    if file_names:
        staged_orders = warehouse.order_stage.read().filter(
            F.col("file_name").isin(file_names)
        )
        upsert_orders(
            warehouse,
            get_last_arrivals(staged_orders) if len(file_names) > 1 else staged_orders,
        )
