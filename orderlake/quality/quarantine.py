"""Row-level order validation, for feeds that quarantine bad rows instead of rejecting the file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import has_unknown_status, has_missing_required_value
from orderlake.operators.joins import lookup_join
from orderlake.plans.order_files import cast_order_columns
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table


def validate_rows(records: DataFrame) -> DataFrame:
    """Cast the records and add the first applicable rejection `reason`, or null for valid rows.

    Rejected rows keep their raw fields in `original`. When a file has duplicates of an order id,
    all of them are rejected, since there is no way to tell which one is correct.
    """
    key_columns = ["file_name", "order_id"]
    key_counts = (
        records.filter("order_id IS NOT NULL")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
    )
    with_counts = lookup_join(
        records,
        materialize(key_counts.filter("copies > 1")),
        key_columns,
        spread="line_id",
    )
    typed_records = cast_order_columns(
        with_counts.withColumn("original", F.struct(*ORDER_COLUMNS))
    )
    reason = (
        F.when(F.col("order_id").isNull(), "NULL_KEY")
        .when(F.col("copies").isNotNull(), "DUPLICATE_KEY")
        .when(F.col("has_bad_number"), "BAD_NUMBER")
        .when(F.col("has_bad_time"), "BAD_TIME")
        .when(has_missing_required_value(), "MISSING_VALUE")
        .when(has_unknown_status(), "BAD_STATUS")
        .when(F.col("total_amount") < 0, "NEGATIVE_AMOUNT")
    )
    return typed_records.select(
        "line_id",
        "file_name",
        *ORDER_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("original")).alias("original"),
    )


def split_order_rows(records: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Overwrite `accepted` with the typed valid rows and `quarantine` with the rejected rows."""
    validated = materialize(validate_rows(records))
    rejected = validated.filter("reason IS NOT NULL")
    quarantine.replace(rejected.select("line_id", "file_name", "original.*", "reason"))
    accepted.replace(validated.filter("reason IS NULL").drop("reason", "original"))
