"""Build training batches from length buckets that minimise padding.

Documents longer than `max_length` tokens are split into sequences; nothing is truncated. Each
sequence is padded to its bucket's upper bound. The bounds are computed by dynamic programming over
the length histogram, which has at most `max_length` rows regardless of corpus size. Within each
bucket, consecutive sequences are packed into batches of up to `batch_tokens` padded tokens.

Rows are not deduplicated, since a data mix repeats documents on purpose. A null or empty text
still gets an EOS token, so it becomes a one-token sequence.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import id_order, text_or_empty
from orderlake.llm.ranges import with_offset
from orderlake.llm.tokens import with_tokens
from orderlake.llm.words import lengths_to_offsets
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536


def plan_batches(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    order: Column | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Return one row per sequence with its source location and batch assignment.

    A sequence is the `n_tokens` token ids starting at `token_start` in the text identified by
    `doc_id` and `text_hash`. It is assigned to row `slot` of batch `batch_id` and padded to
    `padded_length`, the upper bound of its `bucket`. Batches are numbered bucket by bucket. Within
    a bucket they follow `order` (document id by default), and only the last may be partial.
    """
    if not (buckets >= 1 and 1 <= max_length <= batch_tokens):
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    texts = docs.select(
        *_document_columns(), (id_order() if order is None else order).alias("turn")
    )
    sequences = materialize(
        with_tokens(texts, tokenizer_path, ids=False)
        .withColumn(
            "token_start", F.expr(f"explode(sequence(0L, n_tokens, {max_length}))")
        )
        .withColumn(
            "n_tokens", F.expr(f"least(n_tokens + 1 - token_start, {max_length})")
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = find_optimal_bounds(histogram, buckets) or [max_length]

    counts = np.zeros(len(bounds), np.int64)
    np.add.at(
        counts, np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    rows_per_batch = batch_tokens // np.array(bounds)
    bucket = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens")))

    def bucket_value(values: np.ndarray | list[int]) -> Column:
        return F.lit([int(value) for value in values])[F.col("bucket")].cast("long")

    # A global row number across all buckets lets a bucket of any size span multiple tasks.
    sort_cols = ["bucket", "turn", "doc_id", "text_hash", "token_start"]
    numbered = with_offset(
        sequences.withColumn("bucket", bucket), sort_cols, F.lit(1), "number"
    )
    rank = F.col("number") - bucket_value(lengths_to_offsets(counts))
    batch_size = bucket_value(rows_per_batch)
    first_batch_id = bucket_value(lengths_to_offsets(-(-counts // rows_per_batch)))
    return numbered.withColumns(
        {
            "padded_length": bucket_value(bounds),
            "batch_id": first_batch_id + F.call_function("div", rank, batch_size),
            "slot": rank % batch_size,
        }
    ).drop("turn", "number")


def fill_batches(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Build the padded `token_ids` matrix and unpadded row `lengths` for each `batch_id` in a plan."""
    plan = materialize(plan)
    (max_length,) = plan.agg(F.coalesce(F.max("padded_length"), F.lit(1))).first()
    join_key = F.struct("doc_id", "text_hash", "token_start").alias("origin")
    slice_expr = f"slice(token_ids, int(token_start) + 1, {max_length})"
    sequences = (
        with_tokens(
            docs.select(*_document_columns()).distinct(), tokenizer_path, ids=True
        )
        .withColumn("token_ids", F.array_append("token_ids", end_id))
        .withColumn(
            "token_start", F.expr(f"explode(sequence(0L, n_tokens, {max_length}))")
        )
        .select(join_key, F.expr(slice_expr).alias("ids"))
    )
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    padded_row = F.struct("slot", "n_tokens", F.concat("ids", padding).alias("ids"))
    return (
        lookup_join(
            plan.select("*", join_key),
            materialize(sequences),
            "origin",
            spread="batch_id",
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(padded_row)).alias("rows"))
        .selectExpr("batch_id", "rows.n_tokens AS lengths", "rows.ids AS token_ids")
    )


def find_optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` ascending upper bounds that minimise padding for a length histogram.

    After k passes, `costs[j]` is the minimum padded token count for the j shortest lengths in k
    buckets. The last bucket's optimal start is non-decreasing in j, so each pass uses divide and
    conquer: it solves the middle j first, then searches only the remaining starts on either side.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    costs = cum_counts * np.array([0, *lengths])
    starts_by_pass = [np.zeros_like(costs)]
    for _ in range(min(buckets, len(lengths)) - 1):
        next_costs = np.zeros_like(costs)
        starts = np.zeros_like(costs)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = np.arange(min_start, min(max_start, end - 1) + 1)
                totals = (
                    costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                next_costs[end], starts[end] = totals.min(), candidates[totals.argmin()]
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        costs = next_costs
        starts_by_pass.append(starts)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = starts_by_pass.pop()[end]
    return bounds[::-1]


def storage_order(docs: DataFrame) -> Column:
    """Return a sort key for source file order, or for current row order if there is no file metadata."""
    row_id = F.monotonically_increasing_id()
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return row_id
    return F.struct(metadata["file_name"], metadata["file_block_start"], row_id)


def _document_columns() -> list[Column]:
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return [F.col("doc_id").cast("long").alias("doc_id"), text_hash, text_or_empty()]
