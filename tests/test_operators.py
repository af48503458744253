"""Test the DataFrame operators against brute-force implementations on skewed inputs."""

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlake.operators import graphs, joins, ordering, pairs, timelines
from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.frequent import HotKeys, find_frequent_values
from orderlake.sources.scratch import create_control_df, materialize
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of keys are 0, up to a tenth are null and the rest are rare."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id DIV 2 END AS key"
    return materialize(spark.range(0, 6000, 1, 4).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(0, "a"), (0, "b"), (None, "c"), *((key, "d") for key in range(1, 3000, 2))]
    return materialize(create_control_df(spark, rows, "key bigint, label string"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, no_broadcast, how):
    joined_df = joins.lookup_join(skewed, labels, "key", spread="id", how=how)
    assert "salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, collect_sorted_rows(skewed.join(labels, "key", how)))


def test_salted_lookup_distributes_hot_key_across_partitions(
    skewed, labels, no_broadcast
):
    joined_df = joins.lookup_join(skewed, labels, "key", spread="id").filter("key = 0")
    partition_sizes = Counter(
        partition for (partition,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) > 2
    assert max(partition_sizes.values()) < 0.6 * sum(partition_sizes.values())


def test_salt_count_is_proportional_to_hot_key_frequency(skewed, labels, no_broadcast):
    joined_df = joins.lookup_join(skewed, labels, "key", spread="id", keep_salt=True)
    salt_counts = dict(
        joined_df.filter("salt > 0")
        .groupBy("key")
        .agg(F.count_distinct("salt"))
        .collect()
    )
    assert salt_counts == {0: 22, None: 5}


def test_lookup_join_respects_broadcast_threshold(skewed, labels, request):
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup_join(skewed, labels, "key", spread="id")
    )
    request.getfixturevalue("no_broadcast")
    assert "Broadcast" not in get_query_plan(
        joins.lookup_join(skewed, labels, "key", spread="id")
    )


def test_repeat_per_match_equals_left_join_and_skips_join_for_unique_keys(
    skewed, labels, no_broadcast
):
    keys_df = labels.select("key")
    repeated_df = joins.repeat_per_match(skewed, keys_df, spread="id")
    assert_same_rows(
        repeated_df, collect_sorted_rows(skewed.join(keys_df, "key", "left"))
    )
    assert "Join" not in get_query_plan(
        joins.repeat_per_match(skewed, keys_df.distinct(), spread="id")
    )


def test_hot_keys(skewed):
    hot_keys = HotKeys(skewed, "key", "id")
    assert collect_sorted_rows(
        skewed.filter(hot_keys.test("key")).select("key").distinct()
    ) == [(None,), (0,)]
    assert hot_keys.test("id") is None
    assert HotKeys(skewed.filter("false"), "key").test("key") is None


def test_frequent_values_stay_within_error_bound_on_sketch_overflow(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 125 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(0, 200_000, 1, 6).selectExpr(value_expr)
    (result,) = find_frequent_values(
        df, {"value": F.col("value")}, 0.01, 0.0005
    ).collect()
    assert (result.item, result.all_rows) == (-1, 200_000)
    assert abs(result["count"] - 2000) <= 100


def test_null_safe_join_matches_nulls(spark):
    left_df = create_control_df(
        spark, [(None, 1, "l"), (1, None, "m")], "a int, b int, left string"
    )
    right_df = create_control_df(
        spark, [(None, 1, "r"), (1, 1, "s")], "a int, b int, right string"
    )
    joined_df = joins.null_safe_join(left_df, right_df, ["a", "b"], "full")
    assert_same_rows(
        joined_df, [(None, 1, "l", "r"), (1, None, "m", None), (1, 1, None, "s")]
    )


def test_running_totals_span_range_partitions(skewed, no_broadcast):
    sorted_rows = sorted(
        collect_sorted_rows(skewed),
        key=lambda row: (row[1] is not None, row[1], -row[0]),
    )
    running_sums = list(accumulate(row[0] for row in sorted_rows))
    result_df, totals = ordering.add_running_totals(
        skewed, ["key", F.desc("id")], place=F.lit(1), through=F.col("id")
    )
    assert totals == {"place": 6000, "through": running_sums[-1]}
    assert_same_rows(
        result_df, [(*row, n + 1, running_sums[n]) for n, row in enumerate(sorted_rows)]
    )


def test_add_previous_row_handles_hot_and_regular_keys(skewed, no_broadcast):
    df = skewed.dropna()
    ids_by_key = defaultdict(list)
    for row_id, key in collect_sorted_rows(df):
        ids_by_key[key].append(row_id)
    expected = [
        pair for group in ids_by_key.values() for pair in pairwise([None, *group])
    ]
    lagged_df = ordering.add_previous_row(df, ["key"], ["id"])
    assert_same_rows(lagged_df.select("previous.id", "id"), expected)


@pytest.mark.parametrize("tile_items", [3, 128])
def test_cooccurrence_counts_are_exact_with_and_without_oversized_groups(
    spark, tile_items
):
    rng = Random(3)
    sizes = [40, 25, 25, 9, 4, *(rng.randint(1, 3) for _ in range(80))]
    groups = [sorted(rng.sample(range(45), size)) for size in sizes]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    members_df = materialize(create_control_df(spark, rows, "group int, item bigint"))
    expected = [(*pair, count) for pair, count in pair_counts.items() if count > 1]
    assert_same_rows(pairs.find_cooccurring_pairs(members_df, tile_items), expected)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    ids = Random(5).sample(range(10_000), 500)
    chain = ids[:200]
    star = ids[200:490]
    ring = ids[490:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring * 2),
    ]
    components = defaultdict(set)
    components_df = graphs.connected_components(
        create_control_df(spark, edges, "a bigint, b bigint")
    )
    for node, component in components_df.collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(ring), set(chain), set(star)]


def test_page_rank_matches_reference_implementation(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 4, 5), (8, 9, 1)]
    directed_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    weights = Counter()
    for node, _, weight in directed_edges:
        weights[node] += weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contributions = Counter()
        for node, neighbor, weight in directed_edges:
            contributions[node] += scores[neighbor] * weight / weights[neighbor]
        scores = {
            node: 0.15 / len(weights) + 0.85 * contributions[node] for node in weights
        }
    ranked_df = graphs.page_rank(
        create_control_df(spark, edges, "a int, b int, weight int"), iterations=7
    )
    assert_same_rows(ranked_df.select("node", "score"), scores.items())


def test_item_communities_separate_two_clusters_joined_by_one_edge(spark):
    cluster_edges = [
        (owner, item)
        for owner in range(12)
        for item in range(10)
        if owner % 2 == item // 5
    ]
    edges_df = materialize(
        create_control_df(
            spark, [*cluster_edges, (0, 5), (99, 99)], "owner int, item int"
        )
    )
    labels = dict(
        graphs.detect_item_communities(edges_df).select("item", "label").collect()
    )
    assert len({labels[item] for item in range(5)}) == 1
    assert len({labels[item] for item in range(5, 10)}) == 1
    assert len({labels[0], labels[9], None}) == 3
    assert labels[99] is None


def test_fill_missing_days_covers_full_date_range_for_every_series(spark):
    first, second, third = (date(2026, 3, day) for day in (7, 8, 9))
    daily_df = create_control_df(
        spark, [("a", first, 1), (None, third, 2)], "name string, day date, n int"
    )
    expected = [("a", first, 1), ("a", second, None), ("a", third, None)]
    expected += [(None, first, None), (None, second, None), (None, third, 2)]
    assert_same_rows(fill_missing_days(daily_df, "day", ["name"]), expected)


def test_validity_periods_close_on_change_or_missing_key_and_support_as_of_lookup(
    spark,
):
    days = [date(2026, 8, day) for day in (1, 3, 5, 7, 9)]
    prices = [(1, days[0], 5), (1, days[1], 5), (1, days[3], 5), (1, days[4], None)]
    snapshots_df = create_control_df(spark, prices, "key int, day date, price int")
    periods_df = timelines.build_validity_periods(
        snapshots_df, "key", "day", days, ["price"]
    )
    expected = [
        (1, days[0], days[2], 5),
        (1, days[3], days[4], 5),
        (1, days[4], None, None),
    ]
    assert_same_rows(periods_df, expected)

    lookups = [
        (1, date(2026, 7, 31)),
        (1, days[2]),
        (1, days[3]),
        (1, None),
        (2, days[4]),
    ]
    lookups_df = create_control_df(spark, lookups, "key int, asked date")
    result_df = timelines.as_of_lookup(
        lookups_df, periods_df, "key", "valid_from", lookups_df.asked, spread="asked"
    )
    start_dates = [None, days[0], days[3], None, None]
    expected = [(*row, start) for row, start in zip(lookups, start_dates, strict=True)]
    assert_same_rows(result_df.select("key", "asked", "valid_from"), expected)
