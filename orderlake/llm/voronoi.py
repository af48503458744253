"""Voronoi partitioning for the Jaccard join, and the local join of a region that fits in one task.

Jaccard distance is a metric. Each set is assigned to its nearest pivot. If a set is within the join
radius of a set assigned to another pivot, the triangle inequality puts it at most two radii further
from that pivot than from its own (Jacox and Samet, 2008). It is replicated to all lower-indexed
regions within that window, so every close pair is compared in the lower of its two regions.

Each member carries exclusion tags (`marks`), and pairs that share a tag are skipped because they
are joined elsewhere. For example, all sets replicated into a region share a tag. This ensures that
each edge is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from orderlake.llm.shingles import jaccard_distances, overlaps
from orderlake.llm.words import mix64

NUM_PIVOTS = 8
LEAF_SIZE = 16
# Split a region only if at most this fraction of its pairwise comparisons would remain.
MAX_SPLIT_COST_RATIO = 0.9
# Floating-point tolerance for distance bounds. Edges are decided with exact integer arithmetic.
_EPSILON = 1e-9


class RegionMember(NamedTuple):
    """A distinct shingle set in a region, with the number of documents that share it."""

    node: int
    copies: int
    marks: list[int]
    shingles: np.ndarray


def assign(distances: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and region membership mask, given its pivot distances."""
    nearest_pivots = distances.argmin(axis=1)
    in_window = (
        distances - distances.min(axis=1)[:, None]
        <= 2 * _max_distance(min_percent) + _EPSILON
    )
    return nearest_pivots, in_window & (
        np.arange(distances.shape[1]) <= nearest_pivots[:, None]
    )


def compute_centroid(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles present in more than half of the sets.

    For near-duplicates, this approximates the original document.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def core_radius(min_percent: int) -> float:
    """Return the radius around a centroid within which all sets match each other.

    This follows from the triangle inequality.
    """
    return _max_distance(min_percent) / 2 - _EPSILON


def join_region(
    region_id: int, members: list[RegionMember], min_percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, component root, matching document count) for each leaf's matched members."""
    for leaf in _split_into_leaves(region_id, members, min_percent):
        sizes = np.array([len(member.shingles) for member in leaf])
        intersection = overlaps([member.shingles for member in leaf])
        adjacency = (100 + min_percent) * intersection >= min_percent * np.add.outer(
            sizes, sizes
        )
        np.fill_diagonal(adjacency, False)
        if adjacency.any() and any(member.marks for member in leaf):
            adjacency &= (
                overlaps([np.array(member.marks, np.int64) for member in leaf]) == 0
            )
        match_counts = adjacency @ np.array([member.copies for member in leaf])
        for index, root in _find_component_roots(adjacency).items():
            yield leaf[index].node, leaf[root].node, int(match_counts[index])


def _split_into_leaves(
    region_id: int, members: list[RegionMember], min_percent: int
) -> Iterator[list[RegionMember]]:
    """Recursively partition the region while doing so reduces pairwise comparisons."""
    if len(members) < 2 or set(members[0].marks).intersection(
        *(other.marks for other in members)
    ):
        return
    if len(members) <= LEAF_SIZE:
        yield members
        return
    hashes = mix64(
        (np.array([member.node for member in members]) ^ region_id).view(np.uint64)
    )
    pivot_indices = np.argsort(hashes)[:NUM_PIVOTS]
    sets = [member.shingles for member in members]
    nearest_pivots, membership = assign(
        jaccard_distances(sets, [sets[index] for index in pivot_indices]), min_percent
    )
    if (membership.sum(axis=0) ** 2).sum() > MAX_SPLIT_COST_RATIO * len(members) ** 2:
        yield members
        return
    for pivot, subregion_id in enumerate(
        mix64(hashes[pivot_indices]).view(np.int64).tolist()
    ):
        subregion_members = [
            (
                member
                if nearest == pivot
                else member._replace(marks=[*member.marks, subregion_id])
            )
            for member, nearest, in_region in zip(
                members, nearest_pivots, membership[:, pivot], strict=True
            )
            if in_region
        ]
        yield from _split_into_leaves(subregion_id, subregion_members, min_percent)


def _find_component_roots(adjacency: np.ndarray) -> dict[int, int]:
    """Map each non-isolated member to the lowest index in its connected component, using BFS."""
    roots, unvisited = {}, adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        if unvisited[root]:
            unvisited[root], queue = False, [root]
            for index in queue:
                roots[index] = root
                neighbors = np.flatnonzero(adjacency[index] & unvisited)
                unvisited[neighbors] = False
                queue.extend(neighbors)
    return roots


def _max_distance(min_percent: int) -> float:
    return 1 - min_percent / 100
