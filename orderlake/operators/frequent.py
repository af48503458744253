"""Find frequent values in one pass with a mergeable sketch, without shuffling the input rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.operators.sizes import shuffle_partitions

# Number of tasks that merge the per-partition sketches before the final single-task merge.
MERGE_TASKS = 256
# A key is hot if it alone would fill this many shuffle partitions. The resulting share of rows is
# clamped to the bounds below.
HOT_PARTITIONS = 4
MIN_HOT_SHARE = 0.0001
MAX_HOT_SHARE = 0.005

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def find_frequent_values(
    rows: DataFrame, columns: Mapping[str, Column], min_share: float, max_error: float
) -> DataFrame:
    """For each `name` in `columns`, find each `item` making up at least `min_share` of `all_rows`.

    The estimated `count` is accurate to within `max_error` times the row count, and there are no
    false negatives. All columns must have the same type.
    """
    k = F.lit(math.ceil(1 / (min_share - 2 * max_error)) + 1)
    # A sketch that tracks n items has a count error below 3.5 / n of the row count.
    max_items_tracked = F.lit(math.ceil(3.5 / max_error))
    sketches = (
        F.call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
            name
        )
        for name, column in columns.items()
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged, k)
    return (
        rows.groupBy(F.spark_partition_id() % MERGE_TASKS)
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "name", "sketch")
        # Without a grouping column, Spark 4.1 fails to combine sketches on an empty partition.
        .groupBy("name")
        .agg(top_k.alias("top"), F.sum("rows").alias("all_rows"))
        .select("name", F.inline("top"), "all_rows")
        .filter(F.col("count") >= F.col("all_rows") * (min_share - max_error))
    )


class HotKeys:
    """Detects values of the given keys that have too many rows for a single task.

    The input is scanned lazily, once for all keys. Only a few values can be that frequent, so they
    are inlined as a literal list. They affect the query plan but never its result.
    """

    def __init__(self, rows: DataFrame, *keys: Key):
        self._rows = rows
        self._keys = [key_columns(key) for key in keys]

    def test(self, key: Key) -> Column | None:
        """Return a predicate matching rows with a hot key, or None if there are no hot keys."""
        hot_hashes = list(self.shares(key))
        return F.xxhash64(*key_columns(key)).isin(hot_hashes) if hot_hashes else None

    def shares(self, key: Key) -> dict[int, float]:
        """Map each hot key's `xxhash64` to its share of the rows, most frequent first."""
        name = f"key_{self._keys.index(key_columns(key))}"
        return {
            row.item: row["count"] / row.all_rows
            for row in self._found
            if row.name == name
        }

    @cached_property
    def _found(self) -> list[Row]:
        min_share = HOT_PARTITIONS / shuffle_partitions(self._rows)
        min_share = min(max(min_share, MIN_HOT_SHARE), MAX_HOT_SHARE)
        key_hashes = {
            f"key_{index}": F.xxhash64(*key) for index, key in enumerate(self._keys)
        }
        return find_frequent_values(
            self._rows, key_hashes, min_share, min_share / 5
        ).collect()
