"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import regions, voronoi
from orderlake.llm.first_pivots import profile_documents
from orderlake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from orderlake.llm.queries import near_copy_groups
from orderlake.llm.regions import MEMBER_LOAD, RegionJoin
from orderlake.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    replace_random_words,
    create_docs_df,
    edge_case_texts,
    generate_text,
    run_duckdb_statement,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force(rows, width=5, percent=80):
    words_per_doc = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in words_per_doc
    ]
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts.update([i, j])
            if j not in components[i]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    for n, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in components[n] if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[n]), min(member_ids, default=None), link_counts[
            n
        ]


def make_overlapping_texts(num_texts, num_words, step):
    """Generate sliding-window texts that each overlap the next, so their links form a chain."""
    words = generate_text(num_texts, num_texts * step + num_words).split()
    return [" ".join(words[n * step : n * step + num_words]) for n in range(num_texts)]


def create_single_region_df(spark, rows):
    constant_exprs = (
        "0L AS region",
        "1L AS copies",
        "1L AS load",
        "array_repeat(0L, 0) AS marks",
    )
    return create_docs_df(spark, rows).selectExpr(
        "doc_id AS node", "text", *constant_exprs
    )


@pytest.fixture
def task_frames(monkeypatch):
    """Capture the member DataFrames a join assigns to tasks: two per split level, plus a final one."""
    captured_dfs = []
    original_union_all = regions.union_all

    def union_all_spy(dfs):
        captured_dfs.extend(df for df in dfs if "tile" in df.columns)
        return original_union_all(dfs)

    monkeypatch.setattr(regions, "union_all", union_all_spy)
    return captured_dfs


def test_sample_corpus_matches_duckdb(spark):
    corpus_dir = data_dir("sf0.01")
    assert_same_rows(
        near_copy_groups(spark, corpus_dir),
        run_duckdb_statement("near_copy_groups", corpus_dir),
    )


def test_threshold_is_inclusive_and_chained_links_form_one_component(spark):
    words = generate_text(0, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        *make_overlapping_texts(40, 60, 5),
    ]
    rows = list(enumerate(texts))
    expected = list(brute_force(rows))
    assert [row[2] for row in expected] == [0, 0, 2] + [3] * 40
    assert_same_rows(
        find_near_duplicate_groups(create_docs_df(spark, rows)).select(RESULT_COLUMNS),
        expected,
    )


def test_concatenated_document_is_not_assigned_to_regions_of_its_parts(spark):
    texts = [generate_text(n, 40) for n in range(50)]
    rows = enumerate([*texts, " ".join(texts), " ".join(texts[1:])])
    keyed_df = create_docs_df(spark, rows).selectExpr(
        "doc_id AS doc_key", "doc_id", "text"
    )
    with_pivots_df = profile_documents(keyed_df, 5, 80).filter("size(pivots) > 0")
    assert_same_rows(
        with_pivots_df.select("doc_id", "pivots"), [(50, [51]), (51, [51])]
    )


def test_large_cluster_split_into_core_and_tiles_matches_brute_force(
    spark, no_broadcast
):
    original = generate_text(0, 130)
    texts = [
        replace_random_words(original, n, [1, 1, 1, 2, 3][n % 5]) for n in range(150)
    ]
    texts += (
        [original] * 100 + texts[:20] + [generate_text(n, 50) for n in range(1, 40)]
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = list(brute_force(rows))
    result_df = find_near_duplicate_groups(
        create_docs_df(spark, rows), task_load=30 * MEMBER_LOAD
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)
    result_df = find_near_duplicate_groups(
        create_docs_df(spark, rows), count_links=False, task_load=30 * MEMBER_LOAD
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS[:3]), [row[:3] for row in expected]
    )


@pytest.mark.parametrize(("changes", "count_links"), [(1, True), (4, False)])
def test_near_duplicates_of_one_document_skip_pairwise_comparison(
    spark, task_frames, changes, count_links
):
    original = generate_text(0, 200)
    rows = [
        (0, original),
        *((n, replace_random_words(original, n, changes)) for n in range(1, 150)),
    ]
    links_df = RegionJoin(5, 80, 30, count_links).links(
        create_single_region_df(spark, rows)
    )
    assert all(task_df.isEmpty() for task_df in task_frames)
    assert_same_rows(links_df.select("node", "partner"), [(n, 0) for n in range(150)])


@pytest.mark.parametrize("percent", [70, 90])
def test_custom_shingle_width_and_threshold_on_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    base_docs = [rng.sample(range(60), 24) for _ in range(25)]
    texts = [
        " ".join(map(str, rng.sample(base_doc, 23))) for base_doc in base_docs * 12
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicate_groups(
        create_docs_df(spark, rows), 1, percent, task_load=25 * MEMBER_LOAD
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), brute_force(rows, 1, percent))


def test_oversized_region_is_split_recursively(spark, task_frames):
    rows = list(enumerate(make_overlapping_texts(200, 50, 1)))
    links_df = RegionJoin(5, 90, task_load=25).links(
        create_single_region_df(spark, rows)
    )
    assert len(task_frames) > 3
    expected = [(row[0], row[3]) for row in brute_force(rows, 5, 90)]
    assert_same_rows(links_df.groupBy("node").sum("links"), expected)


def test_windowing_reduces_comparisons_and_counts_each_link_once(monkeypatch):
    texts = make_overlapping_texts(150, 50, 1)
    comparison_counts = []
    original_overlaps = voronoi.overlaps

    def overlaps_spy(sets):
        comparison_counts.append(len(sets) ** 2 * (sets[0].dtype == np.uint64))
        return original_overlaps(sets)

    monkeypatch.setattr(voronoi, "overlaps", overlaps_spy)
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    members = [
        voronoi.RegionMember(node, 1, [], shingles)
        for node, shingles in enumerate(shingle_sets)
    ]
    link_counts = Counter()
    for node, _, count in voronoi.join_region(0, members, 90):
        link_counts[node] += count
    assert link_counts == {
        row[0]: row[3] for row in brute_force(list(enumerate(texts)), 5, 90)
    }
    assert sum(comparison_counts) < 150**2 / 3


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *enumerate(edge_case_texts()),
        (20, replace_random_words(generate_text(2, 60_000), 0, 500)),
        (21, "la " * 9),
    ]
    rows += [
        (None, "one"),
        (None, "no id"),
        (None, "NO ID"),
        (30, "a b"),
        (30, "c"),
        (31, "C"),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, [*rows, rows[-1]]))
    assert_same_rows(
        find_near_duplicate_groups(docs_df).select(RESULT_COLUMNS), brute_force(rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 14, None, 30, 30]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b c"), (2, "d")]])
def test_handles_corpus_without_near_duplicates(spark, rows):
    assert_same_rows(
        find_near_duplicate_groups(create_docs_df(spark, rows)).select(RESULT_COLUMNS),
        brute_force(rows),
    )
