"""Broadcast and partitioning decisions based on file size statistics, without running a job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# When sorted and aggregated per buyer, orders take about 30 times their Parquet size in memory.
TASK_BYTES = 8 << 20
MAX_TASKS = 1 << 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the session's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the query plan's inputs, excluding those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def task_count(rows: DataFrame) -> int | None:
    """Return a task count at which each partition fits in memory, or None if one task is enough."""
    required_tasks = min(math.ceil(input_bytes(rows) / TASK_BYTES), MAX_TASKS)
    return (
        max(required_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def repartition_by_size(
    rows: DataFrame, *key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by `key` if needed, using the `task_count` of `sized_like` (default: `rows`)."""
    num_partitions = task_count(sized_like or rows)
    return rows.repartition(num_partitions, *key) if num_partitions else rows
