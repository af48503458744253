"""Graph algorithms built from joins and aggregations, checkpointed to shared storage."""

from __future__ import annotations

import itertools
import logging
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.operators import ballots
from orderlake.operators.frequent import HotKeys
from orderlake.operators.joins import lookup_join
from orderlake.operators.pairs import join_pair_values
from orderlake.sources.buckets import BucketSpec
from orderlake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Iterations in the same query plan reuse a single shuffle of the edges.
ITERATIONS_PER_PLAN = 5
# Target number of edges per label propagation task, and the minimum that justifies a task.
BLOCK_LINKS = 2_000_000
MIN_BLOCK_LINKS = 100_000


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (`a`, `b`) into two directed edges (`node`, `neighbour`)."""
    directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    return edges.select(F.inline(directions), "*").drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` that appears as `a` or `b` in `edges`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into its
    first neighbour in a random ordering, which shrinks the graph by a constant factor regardless
    of topology, so even a long chain takes a logarithmic number of steps. The label is the id of
    one of the component's nodes.
    """
    remaining_edges = materialize(edges.select("a", "b"))
    mappings = []
    for step in itertools.count():
        neighbour_rank = _node_priority("neighbour", step)
        node_rank = _node_priority("node", step)
        target = F.when(
            F.min(neighbour_rank) < node_rank, F.min_by("neighbour", neighbour_rank)
        )
        mapping = (
            to_directed_edges(remaining_edges)
            .groupBy("node")
            .agg(F.coalesce(target, "node").alias("into"))
        )
        mappings.append(materialize(mapping))
        remaining_edges = materialize(
            join_pair_values(remaining_edges, mappings[-1], "into")
            .filter("into_a != into_b")
            .selectExpr("least(into_a, into_b) AS a", "greatest(into_a, into_b) AS b")
            .distinct()
        )
        if remaining_edges.isEmpty():
            break
    # Resolve labels in reverse so the large mappings from early steps are joined only once each.
    labels = mappings[-1].toDF("node", "component")
    for mapping, next_mapping in reversed(list(itertools.pairwise(mappings))):
        target_labels = labels.toDF("into", "component")
        labels = lookup_join(
            mapping, target_labels, "into", spread="node", sized_like=next_mapping
        )
        labels = labels.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank over undirected edges with columns `a`, `b` and `weight`.

    Returns each `node` with its `degree`, total edge `weight` and `score`.
    """
    directed_edges = materialize(to_directed_edges(edges))
    hot_keys = HotKeys(directed_edges, "neighbour")
    node_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("weight")]
    nodes = materialize(directed_edges.groupBy("node").agg(*node_aggs))
    num_nodes = max(nodes.count(), 1)
    score = (1 - damping) / num_nodes + damping * F.sum(
        F.col("share") * F.col("weight")
    )
    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    for iteration in range(1, iterations + 1):
        shares = scores.selectExpr("node AS neighbour", "score / weight AS share")
        contributions = lookup_join(
            directed_edges,
            shares,
            "neighbour",
            spread="node",
            hot=hot_keys,
            sized_like=nodes,
        )
        scores = contributions.groupBy("node").agg(*node_aggs, score.alias("score"))
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores


def detect_item_communities(
    edges: DataFrame, max_iterations: int = 50, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """Return each item's number of `owners` and a community `label` based on shared owners.

    `edges` must be materialized, with distinct (`owner`, `item`) rows. Label propagation (Raghavan,
    Albert and Kumara, 2007) alternates between the two sides of the bipartite graph, so every edge
    votes and no item pairs are generated. The label is null unless at least two of the item's
    owners vote for it.

    Each owner is initialised with the label of an arbitrary one of its items. After that, an
    owner's vote for an item counts only its other items with that label, which prevents an item
    from reinforcing its own label.

    The algorithm converges when every label equals its value two iterations earlier. The few items
    still oscillating between two labels take the lower one. A warning is logged if
    `max_iterations` is reached first.

    Edges are partitioned by owner into blocks of about `block_links` rows, written once and never
    reshuffled. Each iteration sends item labels to the blocks and aggregates the vote tallies they
    return. Block size affects performance but not the result. Edges with a null endpoint are
    ignored.
    """
    edges = edges.select("owner", "item").dropna()
    if not (num_edges := edges.count()):
        return edges.selectExpr("item", "0L AS owners", "item AS label")
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_edges / block_links), min(num_cores, num_edges // MIN_BLOCK_LINKS)
    )
    item_buckets = BucketSpec(["item"], "item", num_blocks)
    # Use extra buckets so that few blocks hash to the same task.
    block_buckets = BucketSpec(["block"], "item", 3 * num_blocks - 2)

    hot_owners, hot_items = (
        _find_supernodes(edges, end, block_links // 4) for end in ("owner", "item")
    )
    is_hot_owner = F.col("owner").isin(hot_owners)
    block_id = F.pmod(F.hash("owner", F.when(is_hot_owner, F.col("item"))), num_blocks)
    bucketed_edges = _materialize_bucketed(
        edges.withColumn("block", block_id), block_buckets
    )
    hot_owner_edges = (
        _materialize_bucketed(edges.filter(is_hot_owner), item_buckets)
        if hot_owners
        else None
    )
    items = bucketed_edges.groupBy("item").agg(
        F.count("*").alias("owners"),
        F.sort_array(F.collect_set("block")).alias("blocks"),
    )
    items = _materialize_bucketed(items, item_buckets).selectExpr(
        "*", "item AS label", "item AS before"
    )
    for iteration in range(max_iterations):
        label_volumes = materialize(
            items.groupBy("label").agg(F.sum("owners").alias("volume"))
        )
        items_with_volume = lookup_join(items, label_volumes, "label", spread="item")
        hot_owner_labels = (
            _choose_owner_labels(
                hot_owner_edges.join(items_with_volume, "item"), iteration
            )
            if hot_owners
            else None
        )
        voting_edges = (
            bucketed_edges
            if iteration
            else bucketed_edges.withColumn("draw", _random_priority())
        )
        top_tallies = _top_label_tallies(
            voting_edges, items_with_volume, num_blocks, hot_owner_labels, hot_items
        )
        best_label = F.max_by(F.struct("label", "voters"), _label_score("votes")).alias(
            "choice"
        )
        new_labels = item_buckets.deal(top_tallies).groupBy("item").agg(best_label)
        observation = Observation()
        relabelled = (
            items.join(new_labels.hint("merge"), "item")
            .observe(observation, F.expr("count_if(choice.label != before) AS moving"))
            .selectExpr("item", "owners", "blocks", "label AS before", "choice.*")
        )
        items = _materialize_bucketed(relabelled, item_buckets)
        if not (num_unconverged := observation.get["moving"]):
            break
    else:
        log.warning(
            "%d labels had not settled after %d iterations",
            num_unconverged,
            max_iterations,
        )
    return items.selectExpr(
        "item", "owners", "if(voters > 1, least(label, before), NULL) AS label"
    )


def _find_supernodes(edges: DataFrame, end: str, max_degree: int) -> list:
    """Collect the nodes in column `end` with degree above `max_degree`; at most a few per block."""
    return [
        node
        for node, _ in edges.groupBy(end)
        .count()
        .filter(F.col("count") > max_degree)
        .collect()
    ]


def _materialize_bucketed(rows: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Materialize non-empty `rows` in buckets so later joins and aggregations avoid a shuffle."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    buckets.overwrite(folder, buckets.deal(rows).withColumn("batch", F.lit(0)), "batch")
    return buckets.read(f"{folder}/batch=0", rows)


def _top_label_tallies(
    edges: DataFrame,
    items: DataFrame,
    num_blocks: int,
    hot_owner_labels: pa.Table | None,
    hot_items: list[int],
) -> DataFrame:
    """Return each item's top-scoring label, or the top label per block for `hot_items`."""

    def compute_votes(block_edges: pa.Table, packets: pa.Table) -> pa.Table:
        return ballots.compute_block_votes(
            block_edges, packets, num_blocks, hot_owner_labels, hot_items
        )

    labels = items.select(*ballots.LABEL_COLUMNS, "blocks")
    item_type = edges.schema["item"].dataType
    return (
        edges.groupBy("block")
        .cogroup(
            labels.mapInArrow(ballots.announce, ballots.PACKET_SCHEMA).groupBy("block")
        )
        .applyInArrow(compute_votes, ballots.PACKET_SCHEMA)
        .repartitionById(num_blocks, "block")
        .mapInArrow(ballots.count, ballots.TALLY_SCHEMA)
        .withColumns({name: F.col(name).cast(item_type) for name in ("item", "label")})
    )


def _choose_owner_labels(candidates: DataFrame, iteration: int) -> pa.Table:
    """Collect the chosen label, with its `volume` and `voters`, for a small set of owners."""
    if iteration == 0:
        choice = F.max_by(F.struct("label", "volume"), _random_priority()).withField(
            "voters", F.count("*")
        )
    else:
        candidates = candidates.groupBy("owner", "label", "volume").agg(
            F.count("*").alias("voters")
        )
        choice = F.max_by(F.struct("label", "volume", "voters"), _label_score("voters"))
    owner_labels = candidates.groupBy("owner").agg(choice.alias("choice"))
    return owner_labels.select("owner", "choice.*").toArrow()


def _random_priority() -> Column:
    return F.bitwise_not(F.xxhash64("item"))


def _label_score(votes: str) -> Column:
    """Score a label as its votes divided by the square root of its `volume` (total edge count).

    This cosine-style normalisation stops the label of the most popular items from dominating.
    """
    return F.struct(F.col(votes) / F.sqrt("volume"), F.bitwise_not("label"))


def _node_priority(node_col: str, step: int) -> Column:
    """Return the node sort key for a contraction step.

    Each ordering is used for two steps, which is enough to contract any star graph. The first
    ordering is by id, so a star centred on its lowest id contracts in a single step.
    """
    return F.col(node_col) if step < 2 else F.xxhash64(node_col, F.lit(step // 2))
