"""Streaming monitors for overdue orders, stock alerts and order feed data quality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.parsing import parse_timestamp_ntz
from orderlake.functions.rules import (
    HEALTHY,
    STOCK_STATUSES,
    normalize_status,
    has_unknown_status,
    is_order_file,
    stock_status,
)
from orderlake.functions.times import shop_time_literal
from orderlake.operators.joins import lookup_join, filter_to_range
from orderlake.quality.sources import raw_record_key
from orderlake.schemas import ORDER_STATUSES
from orderlake.sources.tables import KeyedTable, Table, write_and_reload
from orderlake.streaming.batches import merge_into_state, start_materialized_stream

PROCESSING_SLA = timedelta(hours=48)
ORDER_MONITOR_KEY = ("order_id",)
ALERT_KEY = ("product_id", "warehouse")


def start_order_monitor(
    records: DataFrame,
    findings: KeyedTable,
    folder: str,
    *,
    sla: timedelta = PROCESSING_SLA,
    every: str | None = None,
) -> StreamingQuery:
    """Track orders that left processing LATE or are still OPEN in `findings`.

    The table is keyed by `ORDER_MONITOR_KEY`. Late data can retract a finding. Open orders are
    stored with their deadline, so `find_overdue_orders` can evaluate any point in time without
    waiting for another batch.
    """
    events = (
        records.filter(is_order_file() & normalize_status().isin(*ORDER_STATUSES))
        .select(
            "order_id",
            F.expr(parse_timestamp_ntz("updated_at")).alias("at"),
            (normalize_status() == "processing").alias("is_processing"),
        )
        .dropna()
    )
    event_table = KeyedTable(records.sparkSession, f"{folder}/events", events.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = batch_df
        if event_table.exists():
            order_ids = batch_df.select("order_id").distinct()
            candidates = filter_to_range(event_table.read(), batch_df, "order_id")
            stored_events = lookup_join(
                candidates,
                order_ids,
                "order_id",
                spread="at",
                how="left_semi",
                sized_like=batch_df,
            )
            history = write_and_reload(
                stored_events.unionByName(batch_df), f"{folder}/history"
            )
        intervals = write_and_reload(
            _compute_processing_intervals(history), f"{folder}/progress"
        )
        # Late data can only move both timestamps earlier, so later events can be discarded.
        is_relevant = F.expr(
            "coalesce(at <= if(is_processing, processing_at, left_at), true)"
        )
        event_table.upsert(
            lookup_join(batch_df, intervals, "order_id", spread="at").filter(
                is_relevant
            )[event_table.key]
        )
        findings.upsert(_find_sla_breaches(intervals, sla), replacing=intervals)
        event_table.compact_if_due()
        findings.compact_if_due()

    return start_materialized_stream(
        events, folder, process_batch, prepare=DataFrame.distinct, every=every
    )


def find_overdue_orders(findings: DataFrame, now: datetime) -> DataFrame:
    """Return the monitored orders that missed their deadline before `now`, in shop time."""
    is_overdue = (F.col("finding") == "LATE") | (
        F.col("deadline") < shop_time_literal(now)
    )
    return findings.filter(is_overdue).select(
        "order_id", "processing_at", "left_at", "finding"
    )


def _compute_processing_intervals(events: DataFrame) -> DataFrame:
    processing_events = events.filter("is_processing")
    start_times = processing_events.groupBy("order_id").agg(
        F.min("at").alias("processing_at")
    )
    return (
        lookup_join(events, start_times, "order_id", spread="at", how="inner")
        .groupBy("order_id", "processing_at")
        .agg(
            F.expr(
                "min(at) FILTER (WHERE NOT is_processing AND at >= processing_at) AS left_at"
            )
        )
    )


def _find_sla_breaches(intervals: DataFrame, sla: timedelta) -> DataFrame:
    return (
        intervals.withColumn("deadline", F.col("processing_at") + F.lit(sla))
        .filter("left_at IS NULL OR left_at > deadline")
        .withColumn("finding", F.expr("if(left_at IS NULL, 'OPEN', 'LATE')"))
    )


def start_stock_alerts(
    feeds: DataFrame, alerts: KeyedTable, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Record stock status changes per product and warehouse in `alerts`, keyed by `ALERT_KEY`.

    Conflicting counts resolve to the most severe status. A late snapshot corrects adjacent alerts.
    """
    ranked_df = feeds.dropna(subset=list(ALERT_KEY)).select(
        "product_id",
        F.trim("warehouse").alias("warehouse"),
        "snapshot_date",
        F.array_position(F.lit(list(STOCK_STATUSES)), stock_status())
        .cast("int")
        .alias("rank"),
    )
    snapshots = KeyedTable(feeds.sparkSession, f"{folder}/snapshots", ALERT_KEY)

    def select_worst_status(df: DataFrame) -> DataFrame:
        return df.groupBy(*ALERT_KEY, "snapshot_date").agg(F.min("rank").alias("rank"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Merging can only worsen a status, so a key with alerts never needs to be deleted.
        alerts.upsert(
            _detect_status_changes(
                merge_into_state(snapshots, batch_df, batch_id, select_worst_status)
            )
        )
        alerts.compact_if_due()

    return start_materialized_stream(
        ranked_df, folder, process_batch, prepare=select_worst_status, every=every
    )


def _detect_status_changes(snapshots: DataFrame) -> DataFrame:
    status = F.element_at(F.lit(list(STOCK_STATUSES)), F.col("rank"))
    date_window = Window.partitionBy(*ALERT_KEY).orderBy("snapshot_date")
    return snapshots.select(
        *ALERT_KEY,
        "snapshot_date",
        F.lag(status).over(date_window).alias("previous_status"),
        status.alias("inventory_status"),
    ).filter(F.col("inventory_status") != F.coalesce("previous_status", F.lit(HEALTHY)))


def start_feed_monitor(
    records: DataFrame, file_counts: Table, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain per-file row, null key, unknown status and duplicate counts in `file_counts`.

    Each distinct record counts as an original in the first file by name that contains it; all other
    occurrences are duplicates. If an earlier file arrives late, the original is reassigned to it.
    """
    spark = records.sparkSession
    # Records are identified by digest. The order ID leads the key to enable data skipping.
    key = ["order_key", "digest"]
    origins = KeyedTable(spark, f"{folder}/origins", key)
    count_state = KeyedTable(spark, f"{folder}/tallies", ["file_name"])
    flagged_df = records.select(
        "file_name",
        F.coalesce("order_id", F.lit(0)).alias("order_key"),
        F.unhex(F.sha2(F.to_json(raw_record_key(records)), 256)).alias("digest"),
        F.isnull("order_id").alias("has_null_key"),
        has_unknown_status().alias("has_unknown_status"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_occurrences = batch_df.groupBy(*key).agg(
            F.min("file_name").alias("file_name")
        )
        if origins.exists():
            stored_origins = filter_to_range(
                origins.read(), batch_df, "order_key"
            ).toDF(*key, "lost_by")
            joined_df = first_occurrences.join(stored_origins, key, "left")
            first_occurrences = joined_df.filter(
                "lost_by IS NULL OR file_name < lost_by"
            )
        else:
            first_occurrences = first_occurrences.withColumn(
                "lost_by", F.lit(None).cast("string")
            )
        origin_changes = Table(spark, f"{folder}/moves")
        origin_changes.replace(first_occurrences)
        # Update counts first: once the origins are upserted, a replay cannot recompute the deltas.
        merge_into_state(
            count_state,
            _compute_count_deltas(batch_df, origin_changes.read()),
            batch_id,
            _sum_file_counts,
        )
        origins.upsert(origin_changes.read().drop("lost_by"))
        origins.compact_if_due()
        duplicate_count = F.col("row_count") - F.col("originals")
        file_counts.replace(
            count_state.read()
            .withColumn("repeated_rows", duplicate_count)
            .drop("originals")
        )

    return start_materialized_stream(flagged_df, folder, process_batch, every=every)


def _compute_count_deltas(batch_df: DataFrame, origin_changes: DataFrame) -> DataFrame:
    """Compute the per-file count deltas for one batch."""
    batch_counts = batch_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if("has_null_key").alias("null_keys"),
        F.count_if("has_unknown_status").alias("unknown_statuses"),
    )
    origin_deltas = origin_changes.selectExpr(
        "stack(2, file_name, 1, lost_by, -1) AS (file_name, originals)"
    )
    return _sum_file_counts(
        batch_counts.unionByName(origin_deltas.dropna(), allowMissingColumns=True)
    )


def _sum_file_counts(tallies: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return tallies.groupBy("file_name").agg(
        *map(sum_or_zero, tallies.drop("file_name").columns)
    )
