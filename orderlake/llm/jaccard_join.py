"""Exact Jaccard similarity self-join on word shingles, using a recursive metric-space join.

Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds
its distinct n-grams of `width` words, or a single shingle of all its words if it has fewer. Two
documents are linked if their Jaccard similarity is at least `min_percent` percent. Shingles are
compared by 64-bit hash, and documents with identical sets are collapsed into one node for the join.

`first_pivots` builds the initial regions, `regions` runs the distributed join, and `voronoi`
implements the partitioning by pivots and windows used at every subsequent level.

Null or blank text has an empty set and no links. Rows with the same id and text count as one
document. A component's id is null only if all its documents have null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import distinct_documents, id_order
from orderlake.llm.first_pivots import profile_documents
from orderlake.llm.regions import MEMBER_LOAD, TASK_LOAD, RegionJoin
from orderlake.operators.graphs import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 80


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    *,
    count_links: bool = True,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `n_shingles`, `component_id`, `n_links` and `kept` per document.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    `n_links` counts directly linked documents, including exact duplicates. If `count_links` is
    false, the column is omitted and pairwise comparisons are skipped within large groups of near
    duplicates of the same original.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    profiles = profile_documents(
        distinct_documents(docs).drop("row"), width, min_percent
    )
    doc_sort_key = F.struct(id_order().alias("turn"), "doc_key", "doc_id")
    nodes = materialize(
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "n_shingles", "pivots")
        .agg(
            F.min(doc_sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("text").alias("text"),
        )
        .withColumn("node", F.col("first.doc_key"))
    )
    region_join = RegionJoin(width, min_percent, task_load, count_links)
    links = materialize(region_join.links(_assign_initial_regions(nodes)))

    edges = (
        links.filter("node != partner")
        .selectExpr("node AS a", "partner AS b")
        .distinct()
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_groups = lookup_join(
        labeled_nodes,
        representatives,
        "component",
        spread="digest",
        sized_like=labeled_nodes,
    )
    candidate_docs = profiles.filter("digest IS NOT NULL")
    groups = (
        lookup_join(
            candidate_docs,
            node_groups,
            "digest",
            spread="doc_key",
            sized_like=labeled_nodes,
        )
        .unionByName(profiles.filter("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_key",
            "doc_id",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader.doc_key, doc_key) = doc_key AS kept",
        )
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the original row with the smallest id from each near-duplicate group."""
    groups = find_near_duplicate_groups(docs, width, min_percent, count_links=False)
    duplicate_keys = materialize(groups.filter("NOT kept").select("doc_key"))
    return (
        distinct_documents(docs)
        .join(duplicate_keys, "doc_key", "left_anti")
        .select("row.*")
    )


def _assign_initial_regions(nodes: DataFrame) -> DataFrame:
    """Assign each node to its pivots' regions. Pairs are compared under their first shared pivot."""
    return nodes.select("*", F.posexplode("pivots").alias("earlier", "region")).select(
        "region",
        "node",
        "copies",
        (F.col("n_shingles") + MEMBER_LOAD).alias("load"),
        F.slice("pivots", 1, F.col("earlier")).alias("marks"),
        "text",
    )
