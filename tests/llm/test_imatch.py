"""Tests for I-Match fingerprints."""

import math
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from orderlake.llm.imatch import (
    NUM_SUBSETS,
    build_lexicon,
    fingerprint_documents,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    assert_built_in_only,
    replace_random_words,
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

TEXTS = [
    f"The {generate_text(n, 1 + n % 6, vocabulary=30)}, rare{n}!" for n in range(200)
]
IDF_RANGE = (math.log(2), math.log(100))


def test_signatures_are_equal_iff_subset_terms_are_equal(spark):
    docs_df = create_docs_df(spark, enumerate(TEXTS))
    lexicon_df = build_lexicon(docs_df, IDF_RANGE)
    words_df = (
        spark.range(30)
        .selectExpr("'w' || id AS word")
        .withColumn("term", F.xxhash64("word"))
    )
    codes = {row.word: row.code for row in words_df.join(lexicon_df, "term").collect()}
    assert len(codes) == lexicon_df.count() == 30

    fingerprints_df = fingerprint_documents(docs_df, lexicon_df)
    assert_built_in_only(fingerprints_df)
    fingerprints = dict(fingerprints_df.collect())
    for subset in range(NUM_SUBSETS):
        subset_words = {word for word, code in codes.items() if code >> subset & 1}
        term_sets = [
            frozenset(subset_words.intersection(text.replace(",", "").split()))
            for text in TEXTS
        ]
        signatures = [fingerprints[n][subset] for n in range(len(TEXTS))]
        assert (
            len(set(zip(term_sets, signatures)))
            == len(set(term_sets))
            == len(set(signatures))
        )
        assert [signature is None for signature in signatures] == [
            not terms for terms in term_sets
        ]


def test_similarity_decreases_as_more_words_change(spark):
    texts = [generate_text(n, 300, vocabulary=5000) for n in range(60)]
    docs_df = create_docs_df(spark, enumerate(texts))
    lexicon_df = build_lexicon(docs_df)
    baseline_df = fingerprint_documents(docs_df, lexicon_df).withColumnRenamed(
        "fingerprint", "own"
    )

    def compute_mean_similarity(other_texts):
        joined_df = fingerprint_documents(
            create_docs_df(spark, enumerate(other_texts)), lexicon_df
        ).join(baseline_df, "doc_id")
        return mean(
            row[0]
            for row in joined_df.select(
                fingerprint_similarity(joined_df.own, joined_df.fingerprint)
            ).collect()
        )

    identical_score, near_score, far_score = (
        compute_mean_similarity([replace_random_words(text, 1, n) for text in texts])
        for n in (0, 3, 100)
    )
    assert (
        identical_score
        == 1
        > near_score
        > 0.5
        > far_score
        > 5 * compute_mean_similarity(texts[::-1])
    )


def test_shuffle_and_broadcast_joins_produce_same_fingerprints(spark, no_broadcast):
    docs_df = create_docs_df(spark, enumerate(TEXTS))
    lexicon_df = build_lexicon(docs_df, IDF_RANGE)
    shuffle_join_df = fingerprint_texts(
        docs_df, lexicon_df, ["doc_id"], max_broadcast_terms=0
    )
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        fingerprint_texts(docs_df, lexicon_df, ["doc_id"])
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    rows = [*enumerate(edge_case_texts()), (4, "one"), (None, "one")]
    docs_df = with_clashing_columns(create_docs_df(spark, rows))
    assert (
        fingerprint_documents(docs_df, build_lexicon(docs_df)).count() == len(rows) - 1
    )
    fingerprints = dict(
        fingerprint_documents(
            docs_df, build_lexicon(create_docs_df(spark, []))
        ).collect()
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[4] == fingerprints[None] != fingerprints[5]
    )
    assert len(Counter(map(tuple, fingerprints.values()))) == len(
        {text or "" for _, text in rows}
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(
        create_docs_df(spark, []), build_lexicon(create_docs_df(spark, []))
    ).isEmpty()
