"""Parse and validate raw order records to produce typed rows that are ready to load.

Three DataFrames describe a landing folder, whether it is read from disk or from an extract:
`files` has `file_name` and `columns`, the names in its header; `records` has `file_name`,
`line_id` and the ten raw order fields; `ledger` has each `file_name` with its load `status`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parsing
from orderlake.functions.rules import (
    has_unknown_status,
    is_order_file,
    has_missing_required_value,
)
from orderlake.operators.joins import get_last_per_key, lookup_join
from orderlake.operators.ordering import add_row_numbers
from orderlake.operators.sizes import repartition_by_size
from orderlake.schemas import ORDER_COLUMNS, ORDER_TYPES
from orderlake.sources.tables import write_and_reload

_TIME_COLUMNS = ("order_date", "updated_at")


def cast_order_columns(records: DataFrame) -> DataFrame:
    """Cast string order columns to their target types, preserving all other columns.

    Invalid or overflowing values become null and set `has_bad_number` or `has_bad_time`.
    `has_bad_value` is true if either flag is set or the record does not match its header.
    """
    string_columns = [
        name
        for name, dtype in records.dtypes
        if name in ORDER_TYPES and dtype == "string"
    ]
    parsed = records.selectExpr(
        "*",
        *(
            f"{parsing.parse(name, ORDER_TYPES[name])} AS parsed_{name}"
            for name in string_columns
        ),
    )

    def any_invalid(names: list[str]) -> str:
        return " OR ".join(
            ["false", *(parsing.is_invalid(n, f"parsed_{n}") for n in names)]
        )

    has_bad_number = any_invalid(
        [name for name in string_columns if name not in ("status", *_TIME_COLUMNS)]
    )
    has_bad_time = any_invalid(
        [name for name in string_columns if name in _TIME_COLUMNS]
    )
    is_ragged = "is_ragged" if "is_ragged" in records.columns else "false"
    return parsed.selectExpr(
        *(
            f"parsed_{name} AS {name}" if name in string_columns else name
            for name in records.columns
        ),
        f"{has_bad_number} AS has_bad_number",
        f"{has_bad_time} AS has_bad_time",
        f"{has_bad_number} OR {has_bad_time} OR {is_ragged} AS has_bad_value",
    )


def validate_files(files: DataFrame, typed_records: DataFrame) -> DataFrame:
    """Accept or reject each file as a whole, reporting the first rule that fails.

    The result has `verdict`, `row_count`, `missing_columns`, and `offending_rows`: the number of
    rows that would load but then fail a data quality check in the build. Rows are aggregated by key
    before they are aggregated by file, so a large file is distributed across all tasks.
    """
    fails_checks = (
        has_missing_required_value()
        | has_unknown_status()
        | (F.col("total_amount") < 0)
    )
    file_stats = typed_records.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count("order_id").alias("keyed_rows"),
        F.count_distinct("order_id").alias("keys"),
        F.bool_or("has_bad_value").alias("has_bad_value"),
        F.count_if(fails_checks).alias("offending_rows"),
    )
    missing_columns = F.array_except(F.lit(list(ORDER_COLUMNS)), "columns")
    verdict = (
        F.when(F.col("columns").isNull() | F.col("rows").isNull(), "EMPTY")
        .when(F.size(missing_columns) > 0, "MISSING_COLUMNS")
        .when(F.col("keyed_rows") < F.col("rows"), "NULL_KEY")
        .when(F.col("keys") < F.col("rows"), "DUPLICATE_KEY")
        .when(F.col("has_bad_value"), "BAD_VALUE")
        .otherwise("OK")
    )
    return files.join(file_stats, "file_name", "left").select(
        "file_name",
        verdict.alias("verdict"),
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.when(verdict == "MISSING_COLUMNS", F.array_join(missing_columns, ",")).alias(
            "missing_columns"
        ),
        "offending_rows",
    )


def filter_unloaded_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return records of order files not marked as loaded in the ledger, matching by name only."""
    loaded_files = ledger.filter("status = 'SUCCESS'").select("file_name")
    order_records = records.filter(is_order_file())
    return lookup_join(
        order_records, loaded_files, "file_name", spread="line_id", how="left_anti"
    )


def get_loadable_orders(
    files: DataFrame, records: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the arrivals: typed rows from valid files not yet loaded, with their `file_name`.

    `order_id` is unique within each file.
    """
    typed_records = cast_order_columns(filter_unloaded_records(records, ledger))
    typed_records = write_and_reload(
        typed_records.select("file_name", *ORDER_COLUMNS, "has_bad_value")
    )
    valid_files = (
        validate_files(files, typed_records)
        .filter("verdict = 'OK'")
        .select("file_name")
        .collect()
    )
    return typed_records.filter(
        F.col("file_name").isin([name for (name,) in valid_files])
    ).drop("has_bad_value")


def get_last_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep each order's row from the last file by name, even if an earlier file has a newer one."""
    return get_last_per_key(
        repartition_by_size(arrivals, "order_id"), ["order_id"], ["file_name"]
    )


def build_processing_queue(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the order files with their queue position and ledger status.

    The first file is next even if already loaded, because its build and archiving are pending.
    """
    queue = add_row_numbers(
        files.filter(is_order_file()).select("file_name"), ["file_name"], "position"
    )
    statuses = ledger.selectExpr("file_name", "status AS ledger_status")
    return queue.join(statuses, "file_name", "left").selectExpr(
        "file_name",
        "CAST(position AS int) AS position",
        "ledger_status",
        "ledger_status IS DISTINCT FROM 'SUCCESS' AS needs_load",
        "position = 1 AS is_next",
    )
