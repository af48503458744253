"""Distributed sorting with sampled range boundaries, using only built-in functions.

`repartitionByRange` does not expose its boundaries and resamples them each time it is planned. Here
they are sampled once and embedded as a literal, so a row's range id is an ordinary column: windows
partitioned by range need no second shuffle, and a retried task receives the same rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake.operators.sizes import shuffle_partitions

SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 2_000_000


def with_range_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Assign rows to contiguous, roughly equal-sized ranges of `order_by`, one per shuffle partition.

    Adds the zero-based `range` and the flag `on_edge`, set when rows with the same first `order_by`
    value may also fall in another range. A skewed value with too many rows for one task is split by
    the remaining columns. `df` is counted and sampled first, so it should be materialized.
    """
    key = F.struct(
        *(_to_column(col).alias(f"part_{index}") for index, col in enumerate(order_by))
    )
    num_ranges = shuffle_partitions(df)
    boundaries = _sample_range_boundaries(df, key, num_ranges)

    def binary_search_step(range_id: Column, step: Column) -> Column:
        exceeds_boundary = F.get(boundaries, range_id + step - 1) < F.col("_key")
        return F.when(exceeds_boundary, range_id + step).otherwise(range_id)

    def matches_boundary(index: Column) -> Column:
        return F.get(boundaries, index)["part_0"].eqNullSafe(F.col("_key.part_0"))

    step_sizes = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    return (
        df.withColumn("_key", key)
        .withColumn("range", F.aggregate(step_sizes, F.lit(0), binary_search_step))
        .withColumn(
            "on_edge",
            matches_boundary(F.col("range") - 1) | matches_boundary(F.col("range")),
        )
        .drop("_key")
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Shuffle each `range` into its own partition."""
    return df.repartitionById(shuffle_partitions(df), "range")


def with_offset(
    df: DataFrame, order_by: list[Column | str], size: Column, name: str
) -> DataFrame:
    """Add column `name`: the exclusive prefix sum of the integer `size`, ordered by `order_by`."""
    return with_offset_from_ranges(
        with_range_id(df, *order_by), order_by, size, name
    ).drop("range", "on_edge")


def with_offset_from_ranges(
    df: DataFrame, order_by: list[Column | str], size: Column, name: str
) -> DataFrame:
    """Like `with_offset`, but use an existing `range` column. Collects one sum per range to the driver."""
    sums = dict(df.groupBy("range").agg(F.sum(size)).collect())
    offsets = accumulate(
        (sums.get(index, 0) for index in range(max(sums, default=0))), initial=0
    )
    range_offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[F.col("range")]
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return repartition_by_range_id(df).withColumn(
        name, range_offset + F.sum(size).over(window) - size
    )


def _sample_range_boundaries(df: DataFrame, key: Column, num_ranges: int) -> Column:
    """Return a literal array of fewer than `num_ranges` keys, evenly spaced in a bounded sample."""
    sample_size = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).select(
        key.alias("key")
    )

    def get_range_id(index: Column) -> Column:
        return F.floor(index.cast("long") * num_ranges / F.size("keys"))

    def is_boundary(_: Column, index: Column) -> Column:
        return (index + 1 < F.size("keys")) & (
            get_range_id(index) < get_range_id(index + 1)
        )

    sorted_keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    (boundaries_json,) = sorted_keys.select(
        F.to_json(F.filter("keys", is_boundary))
    ).first()
    return F.from_json(F.lit(boundaries_json), ArrayType(sample.schema["key"].dataType))


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
