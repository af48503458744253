"""Tests for line deduplication using sorted hashes and keep bitmaps."""

import random

from orderlake.llm.queries import deduplicated_lines
from orderlake.llm.repeated_lines import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    assert_built_in_only,
    write_corpus,
    create_docs_df,
    edge_case_texts,
    run_duckdb_statement,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir

FOOTER = "all rights reserved"


def clean_docs(docs_df):
    return apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).select("doc_id", "text")


def test_sample_corpus_matches_duckdb(spark):
    corpus_dir = data_dir("sf0.01")
    result_df = deduplicated_lines(spark, corpus_dir)
    assert_built_in_only(result_df)
    assert_same_rows(result_df, run_duckdb_statement("deduplicated_lines", corpus_dir))


def test_high_frequency_line_and_edge_case_texts_match_duckdb(spark, tmp_path):
    lines = [FOOTER] * 8 + [
        " ALL Rights reserved\r",
        "123456789",
        "1234567890",
        "",
        "ÄÄÄÄÄÄÄÄÄÄ",
    ]
    lines += [
        "ääääääääää",
        "😀" * 9,
        "\x0b1234567890\x0c",
        "\u00a01234567890",
        "É is not A or a",
    ]
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(lines, k=rng.choice([1, 3, 200]))) for _ in range(60)
    ]
    corpus_dir = write_corpus(tmp_path, enumerate(texts + edge_case_texts(), -20))
    expected = run_duckdb_statement("deduplicated_lines", corpus_dir)
    assert_same_rows(deduplicated_lines(spark, corpus_dir), expected)


def test_bitmaps_omit_words_with_all_bits_set(spark):
    lines = [f"own line number {n}" for n in range(1000)]
    lines[63] = lines[700] = FOOTER
    bitmaps_df = build_keep_bitmaps(
        create_docs_df(spark, [(1, FOOTER), (2, "\n".join(lines))])
    )
    assert "text" not in bitmaps_df.columns
    assert_same_rows(
        bitmaps_df.select("doc_id", "n_lines", "n_dropped", "keep"),
        [(1, 1, 0, []), (2, 1000, 2, [(0, 2**63 - 1), (9, ~(1 << 60))])],
    )


def test_handles_duplicate_ids_null_ids_and_clashing_columns(spark):
    rows = [
        (5, f"{FOOTER}\n{FOOTER}"),
        (5, FOOTER),
        (5, FOOTER),
        (6, f"a\n{FOOTER}\nb"),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, [*rows, (None, FOOTER), (7, None)])
    )
    assert_same_rows(
        clean_docs(docs_df), [rows[0], rows[1], (6, "a\nb"), (None, ""), (7, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_docs(create_docs_df(spark, [])).isEmpty()
