"""Tests for curriculum mixing with time-varying source weights."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from orderlake.llm.curriculum import plan_mix, build_ramp_schedules
from orderlake.llm.queries import curriculum_mix
from tests.llm.corpus import (
    assert_built_in_only,
    write_corpus,
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import build_arrow_table, collect_sorted_rows


def make_docs_by_source(doc_counts):
    """Generate the given number of documents per source, each with 1 to 20 words."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (n, generate_text(n, 1 + n % 20), None, source)
        for n, source in enumerate(sources)
    ]


def create_schedules_df(spark, **weights):
    rows = [{"source": source, "weights": values} for source, values in weights.items()]
    return spark.createDataFrame(
        build_arrow_table(rows, "source string, weights array<double>")
    )


def expected_capped_targets(sizes):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_mix_meets_capped_and_redistributed_targets(spark, tmp_path, no_broadcast):
    rows = make_docs_by_source(
        {"big": 400, "B": 60, "é": 3, "a": 45, None: 20, "\uffff": 80, "😀": 90}
    )
    rows += [(-1, None, None, "blank"), (-2, " \n", None, "big")]
    result_df = curriculum_mix(spark, write_corpus(tmp_path, rows))
    actual = {row.doc_id: row for row in result_df.collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, _, source in rows:
        assert actual[doc_id].size == len((text or "").split())
        assert actual[doc_id].taken in [
            actual[doc_id].size * epochs for epochs in range(4)
        ]
        sizes[source] += actual[doc_id].size
        sampled_sizes[source] += actual[doc_id].taken
    targets = expected_capped_targets(sizes)
    assert len(actual) == len(rows) and targets["é"] == 3 * sizes["é"]
    for doc_id, _, _, source in rows:
        assert actual[doc_id].source_size == sizes[source]
        assert actual[doc_id].target == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= 10


def test_cumulative_size_per_source_matches_schedule_integral(spark):
    weights = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 2.0],
        "steady": [1.0, 1.0, 1.0, 1.0],
    }
    docs_df = create_docs_df(spark, make_docs_by_source(dict.fromkeys(weights, 300)))
    mix = plan_mix(docs_df, create_schedules_df(spark, **weights))
    assert_built_in_only(mix.draws)
    draws = mix.draws.orderBy("position").collect()
    assert [row.position for row in draws] == [
        0,
        *accumulate(row.size for row in draws[:-1]),
    ]
    assert [row.time for row in draws] == sorted(row.time for row in draws)
    for time in (0.1, 0.3, 0.5, 0.8, 1.0):
        cumulative_sizes = Counter()
        for row in draws:
            cumulative_sizes[row.source] += row.size * (row.time <= time)
        for source, values in weights.items():
            time_grid = np.linspace(0, time, 2001)
            integral = np.trapezoid(
                np.interp(time_grid, np.linspace(0, 1, len(values)), values), time_grid
            )
            assert cumulative_sizes[source] == pytest.approx(3150 * integral, abs=11)


def test_training_order_preserves_rows_and_is_independent_of_partitioning(spark):
    docs_df = with_clashing_columns(
        create_docs_df(spark, make_docs_by_source({"a": 100, "b": 10, None: 30}))
    )
    mix = plan_mix(docs_df, build_ramp_schedules(docs_df))
    ordered_rows = mix.in_training_order().collect()
    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert ordered_rows == [
        docs_by_id[row.doc_id] for row in mix.draws.orderBy("position").collect()
    ]
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(7), build_ramp_schedules(docs_df)).draws
    ) == collect_sorted_rows(mix.draws)


def test_handles_edge_case_rows_and_source_without_schedule(spark):
    rows = [(n, text, None, "a") for n, text in enumerate(edge_case_texts())]
    rows += [
        rows[4],
        (4, "same id", None, "a"),
        (None, "no id", None, "a"),
        (99, "x", None, "b"),
    ]
    mix = plan_mix(
        create_docs_df(spark, rows),
        create_schedules_df(spark, a=[1.0, 1.0]),
        budget_share=5,
        max_epochs=2,
    )
    assert mix.sizes.count() == len(rows) - 1
    draw_counts = Counter(row.doc_id for row in mix.draws.collect())
    assert draw_counts == {
        **dict.fromkeys(range(5, len(edge_case_texts())), 2),
        4: 4,
        None: 2,
    }


@pytest.mark.parametrize("weights", [[1.0], [1.0, -1.0], [1.0, None], None])
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(Exception, match="needs one schedule"):
        plan_mix(
            create_docs_df(spark, make_docs_by_source({"a": 2})),
            create_schedules_df(spark, a=weights),
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = create_docs_df(spark, rows)
    mix = plan_mix(docs_df, build_ramp_schedules(docs_df))
    assert mix.in_training_order().isEmpty()
    assert [row.target for row in mix.sizes.collect()] == [0.0] * len(rows)
