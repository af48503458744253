"""Helpers for idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.joins import filter_to_range
from orderlake.sources.tables import KeyedTable, Table


def start_materialized_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each prepared batch and its ID, which stays the same on replay.

    The batch is materialized first, because handlers read it several times and need a known size
    to choose a join strategy.
    """
    staging_table = Table(stream.sparkSession, f"{folder}/inbox")

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.replace(prepare(batch_df))
        process_batch(staging_table.read(), batch_id)

    return start_stream(stream, folder, materialize_and_process, every=every)


def start_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query checkpointed under `folder`, next to its output tables."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def merge_into_state(
    state: KeyedTable,
    batch_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
    select_affected: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge a batch into the stored state exactly once and return the new state of its keys.

    `batch_df` must already be aggregated by `combine`. The new state is stored under `batch_id`,
    so a replay reads it back instead of double-counting. If a batch also changes other keys,
    `select_affected` selects all the state rows that it is combined with and replaces.
    """
    stored_batches = state.batches()
    if not stored_batches:
        state.replace(batch_df)
    elif batch_id not in stored_batches:
        state.compact_if_due()
        if select_affected:
            affected_df = select_affected(state.read())
        else:
            candidates = filter_to_range(state.read(), batch_df, state.key[0])
            affected_df = candidates.join(
                batch_df.select(*state.key).distinct(), state.key, "left_semi"
            )
        combined_df = combine(affected_df.unionByName(batch_df))
        state.upsert(
            combined_df,
            replacing=affected_df if select_affected else None,
            number=batch_id,
        )
    return state.read_batch(batch_id)
