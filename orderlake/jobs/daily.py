"""The daily job, and backlog processing that quarantines bad files so they do not block others."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import BuildFailed, SourceRejected
from orderlake.functions.money import money_sum_or_zero
from orderlake.jobs.build import BuildReport, build_warehouse
from orderlake.jobs.ingest import (
    FileResult,
    ProgressCallback,
    ingest_order_file,
    ingest_order_files,
    log_progress,
)
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.order_files import build_processing_queue
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.landing import LandingFolder
from orderlake.sources.scratch import create_control_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    load: FileResult
    build: BuildReport
    archived_at: str


def list_pending_files(landing: LandingFolder, ledger: DataFrame) -> DataFrame:
    """List landing files in processing order, showing which need loading and which is next."""
    file_names = [(file.name,) for file in landing.waiting()]
    return build_processing_queue(
        create_control_df(ledger.sparkSession, file_names, "file_name string"), ledger
    )


def run_daily(
    warehouse: Warehouse,
    landing: LandingFolder,
    progress: ProgressCallback = log_progress,
) -> DailyRun:
    """Load the first landing file in name order, build the warehouse and archive the file.

    An invalid file raises SourceRejected and a failed build raises BuildFailed. In both
    cases the file stays in the landing folder and blocks later files, so days never load out of
    order. The next run retries the same file, skipping the load if it already succeeded.
    """
    pending_files = landing.waiting()
    if not pending_files:
        raise FileNotFoundError(f"there is no order file in {landing.path}")
    file = pending_files[0]
    load_result = ingest_order_file(warehouse, file.path, progress)
    build_report = build_warehouse(warehouse, run_id=f"{file.name}-{file.modified}")
    build_report.raise_if_failed()
    progress(file.name, "built")
    archive_path = landing.archive(file)
    progress(file.name, "archived")
    warehouse.orders.compact_if_due()
    warehouse.fact.compact_if_due()
    return DailyRun(load_result, build_report, archive_path)


def catch_up(warehouse: Warehouse, landing: LandingFolder) -> DataFrame:
    """Repeat the daily job until no files remain or one fails, and return one row per file.

    `outcome` is ARCHIVED, LOAD_FAILED, BUILD_FAILED or WAITING. Archived files also report the raw
    order and fact row counts and the mart's total revenue as of the end of their run.
    """
    file_names = [file.name for file in landing.waiting()]
    outcomes = dict.fromkeys(file_names, "WAITING")
    metrics = dict.fromkeys(file_names, (None, None, None))
    for name in file_names:
        try:
            run = run_daily(warehouse, landing)
        except (SourceRejected, BuildFailed) as error:
            log.error("%s", error)
            outcomes[name] = (
                "BUILD_FAILED" if isinstance(error, BuildFailed) else "LOAD_FAILED"
            )
            break
        outcomes[name], metrics[name] = "ARCHIVED", _get_build_metrics(
            warehouse, run.build
        )
    entries = warehouse.ledger.entries(file_names)
    return create_control_df(
        warehouse.spark,
        [
            (name, outcomes[name], entries[name].status, *metrics[name])
            for name in file_names
        ],
        "file_name string, outcome string, ledger_status string, "
        f"raw_rows bigint, fact_rows bigint, revenue {MONEY_TOTAL}",
    )


def clear_backlog(warehouse: Warehouse, landing: LandingFolder) -> DataFrame:
    """Load all valid landing files and quarantine those that would fail the load or the build.

    Returns each file's `outcome`, its `offending_rows`, and the running `raw_rows` count. Loaded
    files stay in the landing folder until the daily job has built and archived them.
    """
    existing_ids = warehouse.orders.read().select("order_id")
    pending_files = landing.waiting()
    results = ingest_order_files(
        warehouse, [file.path for file in pending_files], hold_offenders=True
    )
    for file, result in zip(pending_files, results, strict=True):
        if result.reason:
            landing.set_aside(file, result.reason)

    insert_counts = {}
    if loaded_files := [
        result.file_name for result in results if result.outcome == "LOADED"
    ]:
        staged_orders = warehouse.order_stage.read().filter(
            F.col("file_name").isin(loaded_files)
        )
        new_orders = staged_orders.join(existing_ids, "order_id", "left_anti")
        first_seen = new_orders.groupBy("order_id").agg(
            F.min("file_name").alias("file_name")
        )
        insert_counts = dict(first_seen.groupBy("file_name").count().collect())
    report_rows = []
    raw_row_count = existing_ids.count()
    for result in results:
        raw_row_count += insert_counts.get(result.file_name, 0)
        report_rows.append(
            (result.file_name, result.outcome, result.offending_rows, raw_row_count)
        )
    return create_control_df(
        warehouse.spark,
        report_rows,
        "file_name string, outcome string, offending_rows bigint, raw_rows bigint",
    )


def _get_build_metrics(warehouse: Warehouse, report: BuildReport) -> tuple:
    (revenue,) = (
        warehouse.built("mart_daily_sales").agg(money_sum_or_zero("revenue")).first()
    )
    return (
        report.models["stg_orders"].order_rows,
        report.models["fct_orders"].order_rows,
        revenue,
    )
