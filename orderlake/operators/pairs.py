"""Exact item co-occurrence counts without exploding very large groups into all their pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.frequent import HotKeys
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# Approximate cap on items per row, so a row explodes into at most about its square in pairs.
TILE_ITEMS = 128


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a short array into one row per pair, with the earlier element in `first_col`."""
    exploded = df.select("*", F.posexplode(array_col).alias("_index", first_col))
    later_elements = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return exploded.withColumn(second_col, F.explode(later_elements)).drop(
        "_index", array_col
    )


def join_pair_values(
    pairs: DataFrame, item_values: DataFrame, prefix: str
) -> DataFrame:
    """Add `<prefix>_a` and `<prefix>_b` to materialized `pairs` from an (item, value) table."""
    hot_keys = HotKeys(pairs, "a", "b")
    pairs = lookup_join(
        pairs, item_values.toDF("a", f"{prefix}_a"), "a", spread="b", hot=hot_keys
    )
    return lookup_join(
        pairs, item_values.toDF("b", f"{prefix}_b"), "b", spread="a", hot=hot_keys
    )


def find_cooccurring_pairs(
    members: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return item pairs `a` < `b` that share at least two groups, with their `shared` group count.

    `members` must be materialized, with distinct (`group`, `item`) rows. Groups of up to
    `tile_size` items are exploded directly. For larger ones, see
    `_count_pairs_with_oversized_groups`.
    """
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    oversized_groups = materialize(group_sizes.filter(F.col("size") > tile_size))
    if oversized_groups.isEmpty():
        pair_counts = (
            _pairs_in_groups(members)
            .groupBy("a", "b")
            .agg(F.count("*").alias("shared"))
        )
    else:
        with_sizes = lookup_join(members, oversized_groups, "group", spread="item")
        pairs = _pairs_in_groups(with_sizes.filter("size IS NULL"))
        pair_counts = _count_pairs_with_oversized_groups(
            pairs, materialize(with_sizes.dropna(subset="size")), tile_size
        )
    return pair_counts.filter("shared >= 2")


def _pairs_in_groups(members: DataFrame) -> DataFrame:
    groups = (
        members.groupBy("group").agg(_collect_sorted_items()).filter("size(items) > 1")
    )
    return explode_pairs(groups, "items", "a", "b").select("a", "b")


def _count_pairs_with_oversized_groups(
    pairs: DataFrame, members: DataFrame, tile_size: int
) -> DataFrame:
    """Count `pairs` together with the pairs among the `members` of oversized groups.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two items that share two groups
    must share one that is not the largest group of either. Each item's largest group is therefore
    excluded from candidate generation and checked afterwards for the pairs found elsewhere. The
    largest group overall is never exploded, and the others only for items also in a larger group.
    """
    group_rank = F.struct("size", "group")
    largest_groups = materialize(
        members.groupBy("item").agg(F.max(group_rank).alias("largest"))
    )
    prefix_members = lookup_join(
        members, largest_groups, "item", spread="group"
    ).filter(group_rank != F.col("largest"))
    pair_counts = materialize(
        pairs.unionByName(_tiled_pairs(prefix_members, tile_size))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    pair_counts = join_pair_values(pair_counts, largest_groups, "largest")
    # Of the two excluded groups, only the smaller can contain both items.
    pair_counts = pair_counts.selectExpr(
        "a",
        "b",
        "shared",
        """CASE WHEN largest_a <= largest_b THEN struct(largest_a.group AS group, b AS item)
                WHEN largest_a > largest_b THEN struct(largest_b.group AS group, a AS item)
           END AS membership""",
        "xxhash64(a, b) AS pair",
    )
    memberships = members.selectExpr(
        "struct(group, item) AS membership", "1 AS sat_out"
    )
    return lookup_join(
        pair_counts, memberships, "membership", spread="pair"
    ).selectExpr("a", "b", "shared + coalesce(sat_out, 0) AS shared")


def _tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs by tiling each group, with one row per tile pair to distribute work."""
    tiles = materialize(
        members.withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy("group", "tiles", F.pmod(F.xxhash64("item"), "tiles").alias("tile"))
        .agg(_collect_sorted_items())
    )
    within_tile_pairs = explode_pairs(tiles, "items", "a", "b").select("a", "b")
    replicated_tiles = tiles.filter("tile < tiles - 1").selectExpr(
        "group", "explode(sequence(tile + 1, tiles - 1)) AS tile", "items AS visitors"
    )
    cross_tile_pairs = (
        replicated_tiles.hint("rebalance")
        .join(tiles, ["group", "tile"])
        .select("items", F.explode("visitors").alias("visitor"))
        .select("visitor", F.explode("items").alias("host"))
        .selectExpr("least(visitor, host) AS a", "greatest(visitor, host) AS b")
    )
    return within_tile_pairs.unionByName(cross_tile_pairs)


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")
