"""Tests for length bucketing and token-budget batching."""

from bisect import bisect_left
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.packing import (
    fill_batches,
    find_optimal_bounds,
    plan_batches,
    storage_order,
)
from orderlake.llm.tokens import read_tokenizer
from orderlake.sources.scratch import materialize
from tests.llm.corpus import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)

LIMITS = {"max_length": 256, "buckets": 4, "batch_tokens": 1000}


def count_padded_tokens(histogram, bounds):
    return sum(
        count * bounds[bisect_left(bounds, length)]
        for length, count in histogram.items()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=10
    ),
    st.integers(1, 5),
)
def test_optimal_bounds_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )
    bounds = find_optimal_bounds(histogram, num_buckets)
    assert (
        len(bounds) <= num_buckets
        and count_padded_tokens(histogram, bounds) == min_padded_tokens
    )


def test_batches_are_filled_within_budget_and_preserve_all_tokens(spark, no_broadcast):
    rows = list(
        enumerate(edge_case_texts() + [generate_text(n, n % 30) for n in range(200)])
    )
    rows += [(900, "a hot bucket")] * 400 + [(900, "same id"), (None, "no id")]
    docs_df = with_clashing_columns(create_docs_df(spark, rows))
    plan_df = plan_batches(docs_df, **LIMITS)
    batches = {
        row.batch_id: row for row in fill_batches(plan_df, docs_df, pad_id=-1).collect()
    }
    assert sorted(batches) == list(range(len(batches)))

    tokens_by_doc = defaultdict(list)
    partial_batches = defaultdict(set)
    for row in plan_df.orderBy("token_start").collect():
        batch = batches[row.batch_id]
        ids = batch.token_ids[row.slot]
        assert len(ids) == row.padded_length and batch.lengths[row.slot] == row.n_tokens
        assert (
            set(ids[row.n_tokens :]) <= {-1} and len(batch.token_ids) * len(ids) <= 1000
        )
        if (len(batch.token_ids) + 1) * len(ids) <= 1000:
            partial_batches[row.bucket].add(row.batch_id)
        tokens_by_doc[row.doc_id, row.text_hash] += ids[: row.n_tokens]
    assert all(len(batch_ids) == 1 for batch_ids in partial_batches.values())

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id, text] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert sorted(tokens_by_doc.values()) == sorted(expected.values())


@pytest.mark.parametrize("is_stored", [True, False])
def test_packing_preserves_input_sort_order(spark, is_stored):
    docs_df = create_docs_df(spark, [(n, "equal length") for n in range(300)])
    docs_df = docs_df.repartitionByRange(5, F.desc("doc_id")).sortWithinPartitions(
        F.desc("doc_id")
    )
    docs_df = materialize(docs_df) if is_stored else docs_df
    plan_df = plan_batches(
        docs_df, order=storage_order(docs_df), max_length=8, batch_tokens=64
    )
    packed_doc_ids = [
        row.doc_id for row in plan_df.orderBy("batch_id", "slot").collect()
    ]
    assert packed_doc_ids == list(range(299, -1, -1))


def test_rejects_batch_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        plan_batches(create_docs_df(spark, []), max_length=100, batch_tokens=99)


def test_empty_input_returns_no_batches(spark):
    docs_df = create_docs_df(spark, [])
    assert fill_batches(plan_batches(docs_df), docs_df).isEmpty()
