"""Tests for document keys, range partitioning, word hashing and the tokenizer."""

import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import tokens
from orderlake.llm.documents import distinct_documents
from orderlake.llm.ranges import with_offset, with_range_id
from orderlake.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    split_ranges_by_size,
    build_translation_table,
)
from tests.llm.corpus import create_docs_df, edge_case_texts
from tests.support import get_query_plan

TEXT_FRAGMENTS = [" ", " ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c"]
TEXT_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "7",
    ".",
    "é",
    "漢",
    "😀",
    "\0",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)


def test_distinct_documents_deduplicates_by_id_and_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, "a"),
        (None, None),
        (None, ""),
    ]
    actual = distinct_documents(create_docs_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "")]
    )
    assert len({row.doc_key for row in actual}) == 5


def test_distinct_documents_avoids_shuffle_when_ids_are_unique(spark):
    assert "Exchange" not in get_query_plan(
        distinct_documents(create_docs_df(spark, [(1, "a"), (2, "a")]))
    )


def test_skewed_key_is_split_across_ranges_and_flagged_as_boundary(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    df = session.range(6000).selectExpr("if(id % 3 = 0, 3000, id) AS value", "id")
    actual = sorted(map(tuple, with_range_id(df, "value", "id").collect()))
    assert all(previous[2] <= current[2] for previous, current in pairwise(actual))
    assert max(Counter(row[2] for row in actual).values()) < 1.5 * 6000 / 12
    assert all(on_boundary for value, _, _, on_boundary in actual if value == 3000)


def test_offsets_accumulate_across_ranges_with_one_shuffle(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS size")
    offsets_df = with_offset(df, [-F.col("id")], F.col("size"), "start")
    assert get_query_plan(offsets_df, "simple").count("Exchange") == 1
    expected = list(accumulate((n % 7 for n in range(499, 0, -1)), initial=0))
    assert [row.start for row in offsets_df.orderBy(F.desc("id")).collect()] == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words_per_text = [text.encode().lower().split() for text in texts]
    tokenized = TokenizedTexts(pa.array(texts), build_translation_table(fold_case=True))
    assert tokenized.counts.tolist() == list(map(len, words_per_text))
    all_words = sum(words_per_text, [])
    ngrams = [
        tuple(all_words[start : start + width])
        for start in range(len(all_words) - width + 1)
    ]
    hashes = hash_ngrams(tokenized.hashes(), width).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_oversized_item_gets_its_own_range():
    assert list(split_ranges_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(tokens.read_tokenizer(path))
    reference_tokenizer = Tokenizer.from_file(path)

    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_same_token_ids([text or "" for text in edge_case_texts()])
    settings(deadline=None, max_examples=400)(
        given(TEXTS_STRATEGY)(assert_same_token_ids)
    )()
