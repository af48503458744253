"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.frequent import HotKeys
from orderlake.sources.scratch import create_control_df, materialize


def add_running_totals(
    rows: DataFrame, order: Sequence[str | Column], **values: Column
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add an inclusive running total per entry in `values`, and also return the grand totals.

    The rows are range-partitioned into roughly equal sizes. Each partition is summed independently
    and then offset by the total of the preceding partitions, using one control row per partition.
    `order` must have no ties, and the values must be non-null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_sums_df = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(f"_before_{name}") for name, value in values.items())
    )
    partition_sums = sorted(partition_sums_df.collect())
    prefix_sums = {
        name: list(
            accumulate((row[f"_before_{name}"] for row in partition_sums), initial=0)
        )
        for name in values
    }
    offsets = create_control_df(
        rows.sparkSession,
        zip((row["_range"] for row in partition_sums), *prefix_sums.values()),
        partition_sums_df.schema.toDDL(),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = partitioned.join(F.broadcast(offsets), "_range").withColumns(
        {
            name: F.col(f"_before_{name}") + F.sum(value).over(running_window)
            for name, value in values.items()
        }
    )
    return with_totals.drop(*offsets.columns), {
        name: prefix_sums[name][-1] for name in values
    }


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order` must have no ties."""
    numbered, _ = add_running_totals(rows, order, **{output_col: F.lit(1)})
    return numbered


def add_previous_row(
    rows: DataFrame, key_cols: list[str], order: list[str]
) -> DataFrame:
    """Add a `previous` struct holding the `order` columns of the preceding row with the same key.

    Regular keys use a lag window. That would skew partitions for hot keys, so their rows are
    numbered globally and self-joined on the previous row number. `order` must have no ties.
    """
    is_hot = HotKeys(rows, key_cols).test(key_cols)
    previous = F.lag(F.struct(*order)).over(
        Window.partitionBy(*key_cols).orderBy(*order)
    )
    if is_hot is None:
        return rows.withColumn("previous", previous)
    numbered = add_row_numbers(rows.filter(is_hot), [*key_cols, *order], "_position")
    shifted = numbered.select(
        *key_cols,
        (F.col("_position") + 1).alias("_position"),
        F.struct(*order).alias("previous"),
    )
    hot_with_previous = numbered.join(shifted, [*key_cols, "_position"], "left").drop(
        "_position"
    )
    return (
        rows.filter(~is_hot)
        .withColumn("previous", previous)
        .unionByName(hot_with_previous)
    )
