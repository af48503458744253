"""Tests for passage deduplication against a brute-force index of all passages."""

import random
from collections import defaultdict
from math import inf

import pyarrow.parquet as pq
import pytest

from orderlake.llm.queries import deduplicated_passages
from orderlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir


def brute_force(rows, length):
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    doc_ids_by_passage = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - length + 1):
            doc_ids_by_passage[words[start : start + length]].add(
                inf if doc_id is None else doc_id
            )
    for doc_id, words in tokenized_docs:
        repeated_positions, removed_positions = set(), set()
        for start in range(len(words) - length + 1):
            doc_ids = doc_ids_by_passage[words[start : start + length]]
            if len(doc_ids) > 1:
                repeated_positions.update(range(start, start + length))
                if min(doc_ids) != doc_id:
                    removed_positions.update(range(start, start + length))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(repeated_positions), sorted(
            removed_positions
        ), remaining_words


def assert_matches_brute_force(result_df, rows, length):
    actual = []
    for row in result_df.collect():
        removed_positions = [
            position for span in row.removed for position in range(span.start, span.end)
        ]
        assert row.n_removed_words == len(removed_positions)
        remaining_words = row.text.encode().split()
        actual.append(
            (
                row.doc_id,
                row.n_words,
                row.n_repeated_words,
                removed_positions,
                remaining_words,
            )
        )
    assert sorted(actual, key=repr) == sorted(brute_force(rows, length), key=repr)


def test_sample_corpus_matches_brute_force(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert_matches_brute_force(
        deduplicated_passages(spark, data_dir("sf0.01")), rows, 50
    )


def test_removes_only_duplicate_passages_of_at_least_50_words(spark):
    passage = generate_text(0, 50)
    partial_match = f"start {passage.rpartition(' ')[0]} end"
    rows = [
        (1, passage),
        (2, "Größe\n" + passage.replace(" ", " \t") + "  end"),
        (3, partial_match),
    ]
    assert_same_rows(
        remove_repeated_passages(create_docs_df(spark, rows)).select(
            "doc_id", "removed", "text"
        ),
        [(1, [], passage), (2, [(1, 51)], "Größe\n  end"), (3, [], partial_match)],
    )


@pytest.mark.parametrize(
    ("length", "seed_words", "batch"), [(9, 3, 7), (12, 1, 500), (6, 5, 40)]
)
def test_handles_seeds_spanning_range_partitions_and_batches(
    spark, no_broadcast, length, seed_words, batch
):
    rng = random.Random(length)
    shared_passage = generate_text(1, 15)
    texts = [
        generate_text(n, rng.randrange(70), vocabulary=2 + n % 2) for n in range(120)
    ]
    rows = [
        (-n, f"{text} {shared_passage} {n % 4}" if n % 3 else text)
        for n, text in enumerate(texts)
    ]
    result_df = remove_repeated_passages(
        create_docs_df(spark, rows), length, seed_words, batch
    )
    assert_matches_brute_force(result_df, rows, length)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *enumerate(edge_case_texts()),
        (20, "la " * 70),
        (None, generate_text(1, 80)),
        (None, generate_text(9, 60)),
    ]
    rows += [
        (30, f"a {generate_text(8, 55)}"),
        (30, f"b {generate_text(8, 55)}"),
        (31, "only here " * 200),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, [*rows, rows[-1]]))
    assert_matches_brute_force(remove_repeated_passages(docs_df), rows, 50)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 60)), (2, generate_text(2, 60))]]
)
def test_handles_corpus_without_repeated_passages(spark, rows):
    assert_matches_brute_force(
        remove_repeated_passages(create_docs_df(spark, rows)), rows, 50
    )


def test_all_occurrences_in_first_document_count_as_repeated(spark):
    passages = [f"a{n} b{n} c{n}" for n in range(8)]
    first_text = " ".join(f"{passage} x{n}" for passage in passages for n in range(9))
    rows = list(enumerate([first_text, *passages]))
    assert_matches_brute_force(
        remove_repeated_passages(create_docs_df(spark, rows), 3, 2, 4), rows, 3
    )
