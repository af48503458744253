"""Validity periods and as-of lookups for daily snapshot tables.

A key has at most one row per day, so its history is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import create_control_df


def build_validity_periods(
    snapshots: DataFrame,
    key_col: str,
    date_col: str,
    snapshot_dates: Iterable[date],
    attributes: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive unchanged snapshots into SCD Type 2 validity periods.

    Only `snapshot_dates` are considered, and attribute comparison is null-safe. `valid_from` is a
    period's first date. `valid_to` is the first snapshot date on which the key has changed or is
    absent, or null if the period is still open.
    """
    sorted_dates = sorted(snapshot_dates)
    calendar = create_control_df(
        snapshots.sparkSession,
        zip_longest(sorted_dates, sorted_dates[1:]),
        f"{date_col} date, next_day date",
    )
    key_window = Window.partitionBy(key_col).orderBy(date_col)
    expected = F.lag(F.struct(F.col("next_day").alias(date_col), *attributes)).over(
        key_window
    )
    return (
        snapshots.join(F.broadcast(calendar), date_col)
        .withColumn("starts", ~expected.eqNullSafe(F.struct(date_col, *attributes)))
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("starts"), F.col(date_col))).over(key_window),
        )
        .groupBy(key_col, "valid_from", *attributes)
        .agg(F.max_by("next_day", date_col).alias("valid_to"))
        .select(key_col, "valid_from", "valid_to", *attributes)
    )


def as_of_lookup(
    df: DataFrame,
    timeline: DataFrame,
    key_col: str,
    date_col: str,
    as_of: Column,
    *,
    spread: str,
) -> DataFrame:
    """Join each row to the latest `timeline` row for its key with `date_col` on or before `as_of`.

    Uses an equi-join to one array per key, so the rows of `df` are neither sorted nor fanned out.
    """
    entry = F.struct(date_col, *timeline.drop(key_col, date_col).columns)
    entries_by_key = timeline.groupBy(key_col).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    eligible_entries = F.filter(
        "_entries", lambda candidate: candidate[date_col] <= as_of
    )
    return (
        lookup_join(df, entries_by_key, key_col, spread=spread)
        .withColumn("_last", F.try_element_at(eligible_entries, F.lit(-1)))
        .select(*df.columns, "_last.*")
    )
