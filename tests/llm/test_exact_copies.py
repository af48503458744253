"""Tests for sort-based exact deduplication."""

from collections import Counter

from orderlake.llm.exact_copies import find_duplicate_groups, drop_exact_duplicates
from orderlake.llm.queries import exact_copy_groups
from tests.llm.corpus import (
    assert_built_in_only,
    write_corpus,
    create_docs_df,
    edge_case_texts,
    generate_text,
    run_duckdb_statement,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir


def make_skewed_rows():
    """Build two groups spanning range partitions, shared-prefix texts and null or duplicate IDs."""
    rows = list(enumerate(edge_case_texts(), 1000))
    rows += [
        (n, "the\tsame  text" if n % 2 else "the same\r\ntext")
        for n in range(300, 0, -1)
    ]
    rows += [(400 + n, f"{generate_text(3, 40)} {n % 50}") for n in range(100)]
    rows += [(600 + n, None) for n in range(150)]
    rows += [
        (1, "the same text"),
        (None, "the same text"),
        (None, "no id"),
        (None, "no id"),
    ]
    return [*rows, (7, "another text"), (8, " another text"), (9, "Another text")]


def test_sample_corpus_matches_duckdb(spark):
    corpus_dir = data_dir("sf0.01")
    expected = run_duckdb_statement("exact_copy_groups", corpus_dir)
    assert_same_rows(exact_copy_groups(spark, corpus_dir), expected)


def test_skewed_groups_and_edge_case_rows_match_duckdb(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, make_skewed_rows())
    expected = run_duckdb_statement("exact_copy_groups", corpus_dir)
    assert_same_rows(exact_copy_groups(spark, corpus_dir), expected)


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark):
    docs_df = with_clashing_columns(create_docs_df(spark, make_skewed_rows()))
    deduped_df = drop_exact_duplicates(docs_df)
    assert_built_in_only(deduped_df)
    actual = deduped_df.collect()
    input_rows = docs_df.collect()
    assert deduped_df.dtypes == docs_df.dtypes and all(
        row in input_rows for row in actual
    )
    expected = find_duplicate_groups(docs_df).filter("kept").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc_id for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(create_docs_df(spark, [])).isEmpty()
        and drop_exact_duplicates(create_docs_df(spark, [])).isEmpty()
    )
