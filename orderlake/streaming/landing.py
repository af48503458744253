"""Run the daily job as a stream over the landing folder."""

from __future__ import annotations

import posixpath
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.rules import ORDER_FILE_PATTERN
from orderlake.jobs.daily import run_daily
from orderlake.jobs.ingest import ProgressCallback, log_progress
from orderlake.jobs.warehouse import Warehouse
from orderlake.sources.files import FileEntry
from orderlake.sources.landing import LandingFolder
from orderlake.streaming.batches import start_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_daily_runs(
    warehouse: Warehouse,
    landing: LandingFolder,
    folder: str,
    *,
    every: str | None = None,
    progress: ProgressCallback = log_progress,
    **source_options: str | int,
) -> StreamingQuery:
    """Run the daily job for each incoming order file, in file name order.

    The stream delivers whole files, since each has its own header and is accepted or rejected as a
    unit. The source orders files by modification time and skips empty files and previously seen
    names. A batch therefore also processes pending files that sort before its own and skipped files
    immediately after them. A trigger that finds no new file name processes all pending files.

    A failed load or build terminates the query with that error. The file stays in the landing
    folder, and its batch is replayed on restart.
    """
    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(ignoreMissingFiles=True, maxFileAge="36500d", **source_options)
        .load(posixpath.join(landing.path, ORDER_FILE_PATTERN))
        .select("path")
    )
    # The heartbeat makes every trigger produce a batch, even when there are no new files.
    heartbeat_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def process_pending_files(batch_df: DataFrame, batch_id: int) -> None:
        (last_path,) = batch_df.selectExpr("coalesce(max(path), '')").first()
        pending_files = landing.waiting()
        ledger_entries = (
            warehouse.ledger.entries([file.name for file in pending_files])
            if pending_files
            else {}
        )

        def should_process(file: FileEntry) -> bool:
            return (
                file.path <= last_path
                or not file.size
                or ledger_entries[file.name].status is not None
            )

        for _ in (
            takewhile(should_process, pending_files) if last_path else pending_files
        ):
            run_daily(warehouse, landing, progress)

    trigger_stream = file_stream.union(heartbeat_stream.selectExpr("'' AS path"))
    return start_stream(trigger_stream, folder, process_pending_files, every=every)
