"""Shingle sets and the Jaccard distances between them, for use inside tasks.

A set is a sorted array of the 64-bit hashes of a text's distinct shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderlake.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    is_group_start,
    lengths_to_offsets,
    build_translation_table,
)

# Maximum number of cells in each block of the set-by-value incidence matrix.
_TABLE_CELLS = 1 << 22
_NORMALIZATION = build_translation_table(fold_case=True)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's set of hashed word n-grams, after ASCII lowercasing.

    A text with fewer than `shingle_size` words is treated as a single shingle.
    """
    words = TokenizedTexts(texts, _NORMALIZATION)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(sorted_shingles[is_group_start(sorted_shingles)])
        else:
            sets.append(hash_ngrams(hashes[start:end], end - start))
    return sets


def jaccard_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard distance from each set to each pivot. Sets must be non-empty."""
    sizes = (_intersection_and_union_sizes(sets, pivot) for pivot in pivots)
    return np.column_stack([1 - intersection / union for intersection, union in sizes])


def meets_similarity_threshold(
    sets: Sequence[np.ndarray], other: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return whether each set's Jaccard similarity to `other` is at least `min_percent`."""
    intersection, union = _intersection_and_union_sizes(sets, other)
    return 100 * intersection >= min_percent * union


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_first = is_group_start(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    block_starts = np.flatnonzero(
        is_group_start(columns // max(_TABLE_CELLS // len(sets), 1))
    )
    for start, end in pairwise([*block_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _intersection_and_union_sizes(
    sets: Sequence[np.ndarray], other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(list(map(len, sets)))
    values = np.concatenate([other[:0], *sets])
    is_shared = np.zeros(len(values), bool)
    if len(other):
        is_shared = other.take(np.searchsorted(other, values), mode="clip") == values
    intersection = np.diff(lengths_to_offsets(is_shared)[offsets])
    return intersection, np.diff(offsets) + len(other) - intersection
