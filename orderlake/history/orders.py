"""Change tracking for incoming order records.

Each order's records are sequenced as its existing row, if any, then its daily file rows by file
name. An order has at most one row per file, which bounds the size of every window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from orderlake.functions.times import day_of, seconds_between
from orderlake.plans.staging import clean_orders
from orderlake.schemas import CLEAN_ORDER_COLUMNS

_VALUE_COLUMNS = CLEAN_ORDER_COLUMNS[1:]
_VERSION_OUTPUT_COLUMNS = (
    "order_status",
    "quantity",
    "total_amount",
    "order_date",
    "updated_at",
)


def count_changes_by_file(raw_orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count the inserted, updated and unchanged orders in each file.

    Among the updates, `backdated` ones overwrite a newer version and `moved` ones change the day.
    """
    is_insert = F.col("previous").isNull()
    day_changed = ~is_insert & ~day_of("order_date").eqNullSafe(
        day_of("previous.order_date")
    )
    return (
        _with_previous_version(raw_orders, arrivals)
        .filter("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_insert).alias("inserted"),
            F.count_if(~F.col("differs")).alias("unchanged"),
            F.count_if(F.col("differs") & ~is_insert).alias("updated"),
            F.count_if(F.col("updated_at") < F.col("previous.updated_at")).alias(
                "backdated"
            ),
            F.count_if(day_changed).alias("moved"),
        )
    )


def build_order_versions(raw_orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Number each order's versions by arrival, with the files that created and superseded them.

    Unchanged records do not create a version. Orders with no incoming records bypass the window.
    """
    arrival_versions = (
        _with_previous_version(raw_orders, arrivals)
        .filter("differs")
        .select(
            "order_id",
            F.row_number().over(_arrival_window()).alias("version_no"),
            F.col("file_name").alias("source_file"),
            F.lead("file_name").over(_arrival_window()).alias("replaced_by_file"),
            *_VERSION_OUTPUT_COLUMNS,
        )
    )
    unmatched = clean_orders(raw_orders).join(
        arrivals.select("order_id"), "order_id", "left_anti"
    )
    first_versions = unmatched.select(
        "order_id", F.lit(1).alias("version_no"), *_VERSION_OUTPUT_COLUMNS
    )
    return arrival_versions.unionByName(
        first_versions, allowMissingColumns=True
    ).selectExpr(
        "order_id",
        "version_no",
        "source_file",
        "replaced_by_file",
        "replaced_by_file IS NULL AS is_current",
        *_VERSION_OUTPUT_COLUMNS,
    )


def summarize_status_transitions(
    raw_orders: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Summarize the count and duration in hours of each order status transition.

    A negative duration means that a stale file reverted the order. It is counted as
    `backdated` and excluded from the duration statistics.
    """
    seconds = seconds_between(F.col("previous.updated_at"), F.col("updated_at"))
    hours = F.when(seconds >= 0, seconds.cast("double") / 3600)
    return (
        _with_previous_version(raw_orders, arrivals)
        .filter(
            "previous IS NOT NULL AND order_status IS DISTINCT FROM previous.order_status"
        )
        .groupBy(
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.count_if(seconds < 0).alias("backdated"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def _with_previous_version(raw_orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Clean and union incoming and matching existing rows, adding each row's `previous` version."""
    existing = clean_orders(raw_orders).join(
        arrivals.select("order_id"), "order_id", "left_semi"
    )
    values = F.struct(*_VALUE_COLUMNS)
    return (
        existing.unionByName(
            clean_orders(arrivals, "file_name"), allowMissingColumns=True
        )
        .withColumn("previous", F.lag(values).over(_arrival_window()))
        .withColumn("differs", ~values.eqNullSafe(F.col("previous")))
    )


def _arrival_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy(F.asc_nulls_first("file_name"))
