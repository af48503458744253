"""Lookback window logic, and simulation of incremental fact merges over a backlog of files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import shop_time_literal
from orderlake.operators.joins import filter_by_keys
from orderlake.operators.sizes import repartition_by_size
from orderlake.schemas import CLEAN_ORDER_COLUMNS
from orderlake.sources.scratch import materialize

LOOKBACK = timedelta(days=2)
# Cutoff used when the fact table exists but has no timestamped rows.
EARLIEST_CUTOFF = datetime(1900, 1, 1)


def compute_cutoff(
    watermark: datetime | None, lookback: timedelta = LOOKBACK
) -> datetime:
    """Return the earliest update time a merge accepts, given the fact table's high watermark.

    The cutoff is independent of wall-clock time, so pausing the pipeline loses no data. However,
    a single future-dated row advances the cutoff for all orders.
    """
    return (
        EARLIEST_CUTOFF
        if watermark is None
        else max(watermark, datetime.min + lookback) - lookback
    )


def simulate_incremental_merges(
    orders: DataFrame, updates: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the final version of each order in `updates` after simulating one merge per file.

    The simulation starts from a fact table built from `orders`, and both inputs must be cleaned.
    `file_name` is null if the version from `orders` is still current. No fact table is written,
    and orders absent from `updates` are unaffected.

    Each cutoff depends on the preceding merges. Cutoffs are first estimated assuming the watermark
    never decreases, then verified in a single pass that corrects at least the first wrong one.
    This repeats until they are stable; the initial estimates are usually correct.
    """
    max_updated_by_file = dict(
        sorted(updates.groupBy("file_name").agg(F.max("updated_at")).collect())
    )
    updated_ids = updates.select("order_id")
    (base_watermark,) = (
        filter_by_keys(orders, updated_ids, "anti").agg(F.max("updated_at")).first()
    )
    timeline = _build_version_timeline(
        filter_by_keys(orders, updated_ids, "semi"), updates, list(max_updated_by_file)
    )

    watermarks = list(
        accumulate(
            max_updated_by_file.values(),
            _null_safe_max,
            initial=base_watermark or datetime.min,
        )
    )[:-1]
    while True:
        merged = _merged(
            timeline, [compute_cutoff(watermark, lookback) for watermark in watermarks]
        )
        merge_watermarks = _watermarks_by_merge(merged, len(max_updated_by_file))
        new_watermarks = [
            _null_safe_max(base_watermark, merge_watermarks.get(step))
            for step in range(len(max_updated_by_file))
        ]
        if new_watermarks == watermarks:
            return merged.filter("left_at IS NULL").select(
                *CLEAN_ORDER_COLUMNS, "file_name"
            )
        watermarks = new_watermarks


def _build_version_timeline(
    existing_orders: DataFrame, updates: DataFrame, file_names: list[str]
) -> DataFrame:
    """Return all order versions, each current in the raw layer from `step` until `replaced_at`.

    Versions from `existing_orders` have step 0.
    """
    file_array = F.lit(file_names).cast("array<string>")
    step = F.coalesce(F.array_position(file_array, F.col("file_name")), F.lit(0)).cast(
        "int"
    )
    versions = updates.unionByName(
        existing_orders, allowMissingColumns=True
    ).withColumn("step", step)
    versions = repartition_by_size(versions, "order_id", sized_like=updates)
    replaced_at = F.lead("step", 1, len(file_names) + 1)
    version_window = Window.partitionBy("order_id").orderBy("step")
    return materialize(
        versions.withColumn("replaced_at", replaced_at.over(version_window))
    )


def _merged(timeline: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the merged versions, each in the fact table from `entered_at` until `left_at`."""
    cutoff_array = F.array(*map(shop_time_literal, [EARLIEST_CUTOFF, *cutoffs]))
    candidate_steps = F.sequence("step", F.col("replaced_at") - 1)
    eligible_steps = F.filter(
        candidate_steps,
        lambda step: (step == 0) | (F.col("updated_at") >= cutoff_array[step]),
    )
    accepted = timeline.withColumn("entered_at", F.array_min(eligible_steps)).dropna(
        subset="entered_at"
    )
    version_window = Window.partitionBy("order_id").orderBy("step")
    return accepted.withColumn("left_at", F.lead("entered_at").over(version_window))


def _watermarks_by_merge(
    merged: DataFrame, num_merges: int
) -> dict[int, datetime | None]:
    intervals = merged.groupBy("entered_at", "left_at").agg(
        F.max("updated_at").alias("updated_at")
    )
    step = F.explode(
        F.sequence("entered_at", F.coalesce(F.col("left_at") - 1, F.lit(num_merges)))
    )
    watermarks = (
        intervals.withColumn("merge", step).groupBy("merge").agg(F.max("updated_at"))
    )
    return dict(watermarks.collect())


def _null_safe_max(first: datetime | None, second: datetime | None) -> datetime | None:
    return max(filter(None, (first, second)), default=None)
