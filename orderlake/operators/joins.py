"""Skew-aware joins for tables dominated by a hot key, such as the guest account."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.frequent import HotKeys, Key, key_columns
from orderlake.operators.sizes import (
    fits_broadcast,
    repartition_by_size,
    shuffle_partitions,
    task_count,
)
from orderlake.sources.scratch import materialize

# Give a hot key several salts for each task it would fill, since hashing distributes them unevenly.
SALTS_PER_TASK = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    *,
    spread: str,
    how: str = "left",
    hot: HotKeys | None = None,
    sized_like: DataFrame | None = None,
    keep_salt: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join a large `df` to a `lookup_df` with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted by hashing the `spread` column,
    which should be nearly unique. Only the lookup rows for hot keys are replicated, in proportion
    to each key's frequency. The join keys must have the same types on both sides.

    Share one `hot` across chained or iterative joins so that hot key detection never executes an
    earlier join. If `lookup_df` is not materialized, pass a materialized DataFrame at least as
    large as `sized_like` for size estimation.

    `keep_salt` adds a `salt` column, which is 0 for unsalted keys. Grouping by the join key and the
    salt then reuses the join's shuffle. `tasks` forces a shuffle into that many partitions even if
    the lookup table is small, which bounds the per-task size of such an aggregation.
    """

    def maybe_repartition(input_df: DataFrame, *columns: str) -> DataFrame:
        return input_df.repartition(tasks, *columns) if tasks else input_df

    join_keys, hot_key_shares = key_columns(on), {}
    if can_broadcast := fits_broadcast(sized_like or lookup_df):
        lookup_df = F.broadcast(lookup_df)
    if tasks or not can_broadcast:
        hot_key_shares = (hot or HotKeys(df, join_keys)).shares(join_keys)
    if not hot_key_shares:
        # A lookup table grouped by the join key would otherwise impose its own partition count.
        joined = maybe_repartition(df, *join_keys).join(
            lookup_df if can_broadcast else maybe_repartition(lookup_df, *join_keys),
            join_keys,
            how,
        )
        return joined.withColumn("salt", F.lit(0)) if keep_salt else joined
    total_salts = SALTS_PER_TASK * shuffle_partitions(df)
    key_hash = F.xxhash64(*join_keys)
    salt_counts_json = json.dumps(
        {
            hot_hash: math.ceil(share * total_salts)
            for hot_hash, share in hot_key_shares.items()
        }
    )
    num_salts = F.from_json(F.lit(salt_counts_json), "map<string, int>")[
        key_hash.cast("string")
    ]
    is_hot = key_hash.isin(list(hot_key_shares))
    row_salt = F.when(is_hot, 1 + F.pmod(F.hash(spread), num_salts)).otherwise(0)
    all_salts = F.when(is_hot, F.sequence(F.lit(1), num_salts)).otherwise(F.lit([0]))
    replicated = lookup_df.withColumn("salt", F.explode(all_salts))
    salted = maybe_repartition(df.withColumn("salt", row_salt), *join_keys, "salt")
    joined = salted.join(
        (
            replicated
            if can_broadcast
            else maybe_repartition(replicated, *join_keys, "salt")
        ),
        [*join_keys, "salt"],
        how,
    )
    return joined if keep_salt else joined.drop("salt")


def repeat_per_match(
    df: DataFrame, keys_df: DataFrame, *, spread: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left join `df` to `keys_df`, which contains only the join key columns.

    Only duplicate keys affect the result of such a join. There are usually few or none, so
    counting them avoids the shuffle of `df` that joining the whole table would require.
    """
    if fits_broadcast(keys_df):
        return lookup_join(df, keys_df, keys_df.columns, spread=spread)
    key_counts = (
        keys_df.dropna().groupBy(*keys_df.columns).agg(F.count("*").alias("_matches"))
    )
    duplicate_keys = materialize(key_counts.filter("_matches > 1"))
    if duplicate_keys.isEmpty():
        return df
    with_counts = lookup_join(
        df, duplicate_keys, keys_df.columns, spread=spread, hot=hot
    )
    match_index = F.expr("explode(sequence(1, coalesce(_matches, 1)))")
    return with_counts.withColumn("_matches", match_index).drop("_matches")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join to `keys_df`, scaling the partition count with `df` to bound task size.

    Only `keys_df` is explicitly repartitioned. Spark shuffles `df` to match unless it is bucketed.
    """
    if not fits_broadcast(keys_df):
        keys_df = repartition_by_size(keys_df, *keys_df.columns, sized_like=df)
    return df.join(keys_df, keys_df.columns, how)


def filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the min/max range of `column` in `reference_df`.

    Nulls are kept if `reference_df` has any. Applied before a join to a small batch, this filter
    is pushed down to the file scan and skips most of the table.
    """
    bound_exprs = (
        f"string(min({column}))",
        f"string(max({column}))",
        f"bool_or({column} IS NULL)",
    )
    min_value, max_value, has_null = reference_df.selectExpr(*bound_exprs).first()
    value = F.col(column)
    data_type = df.schema[column].dataType
    in_range = value.between(
        F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)
    )
    return df.filter(in_range | value.isNull() if has_null else in_range)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the given columns, treating null keys as equal, as `groupBy` does."""

    def pack_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.struct(*on)).drop(*on)

    return (
        pack_join_key(left)
        .join(pack_join_key(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key. Partial aggregation shuffles only one row per key and task."""
    value_cols = [name for name in df.columns if name not in key_cols]
    last_rows = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    )
    return last_rows.select(*key_cols, "_last.*").select(*df.columns)


def get_last_per_key_skew_aware(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Apply `get_last_per_key` to a materialized DataFrame, with bounded task sizes.

    Rows are sorted in size-based partitions instead of per input split. Each hot key is first
    reduced to its last row so that it does not skew a partition.
    """
    is_hot = HotKeys(df, key_cols).test(key_cols) if task_count(df) else None
    candidates = df
    if is_hot is not None:
        candidates = df.filter(~is_hot).unionByName(
            get_last_per_key(df.filter(is_hot), key_cols, order_by)
        )
    return get_last_per_key(
        repartition_by_size(candidates, *key_cols, sized_like=df), key_cols, order_by
    )


def upserted(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target` with `changes` upserted: matching keys are replaced, new keys inserted."""
    return filter_by_keys(target, changes.select(*key_cols), "anti").unionByName(
        changes
    )
