"""Test that label propagation avoids reshuffling edges and is unaffected by block partitioning."""

from collections import Counter, defaultdict
from math import sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlake.operators import graphs
from orderlake.sources.buckets import BucketSpec
from orderlake.sources.scratch import create_control_df, materialize
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def links(spark):
    rng = Random(1)
    edges = {
        (n, n % 7 * 9 + item - 5)
        for n in range(200)
        for item in rng.sample(range(12), 3)
    }
    edges |= {(-1, item) for item in range(90)} | {
        (owner, 500) for owner in range(100, 220)
    }
    return materialize(create_control_df(spark, sorted(edges), "owner long, item long"))


def propagate_labels(edges, hashes, iterations):
    item_degrees = Counter(item for _, item in edges)
    baskets = defaultdict(list)
    for owner, item in edges:
        baskets[owner].append(item)
    labels = {item: item for item in item_degrees}

    def select_best_label(label_votes):
        return max(
            label_votes,
            key=lambda label: (label_votes[label] / sqrt(volumes[label]), -label),
        )

    for iteration in range(iterations):
        volumes = Counter(labels[item] for _, item in edges)
        votes, voter_counts = defaultdict(Counter), Counter()
        for basket in baskets.values():
            label_counts = Counter(labels[item] for item in basket)
            basket_label = (
                select_best_label(label_counts)
                if iteration
                else min(basket, key=hashes.get)
            )
            for item in basket:
                neighbor_count = label_counts[basket_label] - (
                    labels[item] == basket_label
                )
                vote = (
                    min(neighbor_count, 3) ** 3 if iteration else int(len(basket) > 1)
                )
                votes[item][basket_label] += vote
                voter_counts[item, basket_label] += vote > 0
        previous_labels, labels = labels, {
            item: select_best_label(votes[item]) for item in item_degrees
        }
    for item, label in labels.items():
        yield item, item_degrees[item], (
            min(label, previous_labels[item]) if voter_counts[item, label] > 1 else None
        )


def test_block_voting_matches_reference_with_skewed_owner_and_item(links):
    hashes = dict(links.select("item", F.xxhash64("item")).collect())
    communities_df = graphs.detect_item_communities(
        links, max_iterations=3, block_links=300
    )
    assert_same_rows(communities_df, propagate_labels(links.collect(), hashes, 3))


def test_iteration_does_not_shuffle_by_owner(links, monkeypatch):
    plans = []
    original_overwrite = BucketSpec.overwrite

    def spy_materialize(df):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df)

    def spy_overwrite(bucket_spec, folder, df, partition):
        plans.append(get_query_plan(df, "simple"))
        original_overwrite(bucket_spec, folder, df, partition)

    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    monkeypatch.setattr(BucketSpec, "overwrite", spy_overwrite)
    graphs.detect_item_communities(links, max_iterations=2)
    assert "hashpartitioning(owner" not in "".join(plans)
    assert plans[-1].count("Exchange hashpartitioning(block") == 1
