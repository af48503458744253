"""Tests for the five pipeline stages, end to end and individually on edge-case input."""

from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.documents import read_table
from orderlake.llm.exact_copies import find_duplicate_groups
from orderlake.llm.jaccard_join import find_near_duplicate_groups
from orderlake.sources.scratch import materialize
from tests.llm.corpus import create_docs_df, edge_case_texts, with_clashing_columns
from tests.support import data_dir, collect_sorted_rows


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark):
    corpus_dir = data_dir("sf0.01")
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    docs_df, non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        stage_dfs
    )
    assert all(
        df.dtypes == docs_df.dtypes and df.subtract(docs_df).isEmpty()
        for df in stage_dfs[:-1]
    )

    labels_df = read_table(spark, corpus_dir, "labels")
    toxic_ids, clean_ids = (
        ids(labels_df.filter(f"toxic = {value}")) for value in (1, 0)
    )
    assert (toxic_ids & ids(non_toxic_df)).total() < 0.2 * toxic_ids.total()
    assert (clean_ids & ids(non_toxic_df)).total() > 0.97 * clean_ids.total()
    assert (
        ids(exact_deduped_df)
        == ids(find_duplicate_groups(non_toxic_df).filter("kept"))
        != ids(non_toxic_df)
    )
    representatives_df = find_near_duplicate_groups(exact_deduped_df).filter(
        "doc_id = component_id"
    )
    assert ids(near_deduped_df) == ids(representatives_df) != ids(exact_deduped_df)
    assert ids(mixed_df).keys() < ids(near_deduped_df).keys() and max(
        ids(mixed_df).values()
    ) in (2, 3)
    assert ids(packed_df.filter("token_start = 0")) == ids(mixed_df)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        *enumerate(edge_case_texts()),
        (4, "one"),
        (4, "two", "en", "a"),
        (None, None),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, rows))
    result_df = stage(spark, materialize(docs_df), data_dir("sf0.001"))
    assert result_df.count() > 0 and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
    assert stage(spark, materialize(docs_df.limit(0)), data_dir("sf0.001")).isEmpty()


def test_cli_writes_batches_with_all_planned_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([data_dir("sf0.001"), str(tmp_path)])
    plan_df, batches_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("plan", "batches")
    )
    planned_tokens = sum(row.n_tokens for row in plan_df.collect())
    assert sum(sum(row.lengths) for row in batches_df.collect()) == planned_tokens > 0
