"""Initial pivot selection for the Jaccard join, using prefix filtering on the rarest shingles.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus
prune nothing: every document falls into every window. Instead, each shared shingle uses one of the
documents containing it as its pivot, and a document is assigned to the pivot regions of its rarest
shingles.

This produces no false negatives. Order all shingles by rarity, then by pivot. Two sets with
similarity at least t share a shingle in their prefixes, before the last fraction t of each set
(Bayardo, Ma and Srikant, 2007), so they share that shingle's pivot. Most documents have only unique
shingles in their prefix and are assigned to no region. This holds for any order that is consistent
across documents, so rarity may be approximate and hashes may collide. The order only has to be
consistent between documents that could match, so documents that share a shingle but differ greatly
in size get separate pivots.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shingles import build_shingle_sets
from orderlake.llm.words import is_group_start, lengths_to_offsets, split_text_batches
from orderlake.sources.scratch import materialize

# Approximate text size per bucket. One task counts its shingles; a later one holds it in memory.
BUCKET_BYTES = 16 << 20
POSTINGS_BATCH_BYTES = 2 << 20

# Shingles frequent enough to skew a bucket are detected by sampling and excluded from the shuffle.
SAMPLES_PER_BUCKET = 16
MAX_SAMPLE_SIZE = 100_000
COMMON_SHINGLE_MIN_COUNT = 8
MAX_COMMON_SHINGLES = 1_000_000

# A shingle's rarity is the bit length of its document frequency. Common shingles sort last.
_COMMON_RARITY = 64
# Documents are bucketed by a multiplicative hash that gives the same result in Spark and NumPy.
_PRIME, _MULTIPLIER = 2_147_483_647, 1_103_515_245

_POSTINGS_SCHEMA = "bucket int, holders array<long>, sizes array<int>, counts array<int>, shingles array<int>"
_RESULT_SCHEMA = "bucket int, holders array<long>, rarities array<int>, pivots array<long>, votes array<int>"
_PROFILE_SCHEMA = "doc_key long, doc_id long, n_shingles long, pivots array<long>, digest binary, text string"


def profile_documents(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Materialize `doc_key`, `doc_id`, `n_shingles` and the sorted `pivots` for each document.

    Documents with pivots also include their shingle set's `digest` and their `text`, which takes
    half the space of the set.
    """
    num_docs, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 64)
    ).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil((total_bytes or 0) / BUCKET_BYTES), parallelism)
    sample_fraction = min(
        SAMPLES_PER_BUCKET * num_buckets, MAX_SAMPLE_SIZE, num_docs
    ) / max(num_docs, 1)
    common_shingles = _find_common_shingles(
        texts.sample(sample_fraction, seed=0), width
    )
    selector = _PivotSelector(width, min_percent, num_buckets, common_shingles)
    postings = texts.mapInArrow(selector.post, _POSTINGS_SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    pivot_votes = postings.mapInArrow(selector.count, _RESULT_SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    doc_bucket = F.pmod("doc_key", F.lit(_PRIME)) * _MULTIPLIER % _PRIME % num_buckets
    return materialize(
        texts.withColumn("bucket", doc_bucket.cast("int"))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .cogroup(pivot_votes.groupBy("bucket"))
        .applyInArrow(
            lambda docs, packed_votes: selector.profile(docs, packed_votes),
            _PROFILE_SCHEMA,
        )
    )


def _find_common_shingles(sample: DataFrame, width: int) -> pd.DataFrame:
    """Return the `rarity` and `pivot` of the sample's frequent shingles, indexed by hash."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            doc_keys, shingles = _flatten_shingles(
                batch, build_shingle_sets(batch["text"], width)
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "holder": doc_keys}
            )

    rarity = _COMMON_RARITY + F.floor(F.log2(F.count("*")))
    common_shingles = (
        sample.mapInArrow(explode_shingles, "shingle long, holder long")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            rarity.alias("rarity"),
            F.min("holder").alias("pivot"),
        )
        .where(F.col("holders") >= COMMON_SHINGLE_MIN_COUNT)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .to_pandas()
    )
    return common_shingles[["rarity", "pivot"]].set_index(
        common_shingles["shingle"].to_numpy().view(np.uint64)
    )


@dataclass(frozen=True)
class _PivotSelector:
    """Executor-side pivot selection steps. Shuffled batches are packed into one row per bucket."""

    width: int
    min_percent: int
    buckets: int
    common: pd.DataFrame

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit postings with the low 32 bits of each shingle hash, bucketed by the high 32 bits."""
        for batch in split_text_batches(batches, POSTINGS_BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], self.width)
            doc_keys = batch["doc_key"].to_numpy()
            sizes = np.array(list(map(len, shingle_sets)), np.int32)
            doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            shingles = np.concatenate(shingle_sets)
            is_rare = self.common.index.get_indexer(shingles) < 0
            doc_indices = doc_indices[is_rare]
            shingles = shingles[is_rare]
            buckets, order = _sort_buckets((shingles >> 32) * self.buckets >> 32)
            group_starts = np.flatnonzero(is_group_start(buckets, doc_indices[order]))
            group_docs = doc_indices[order[group_starts]]
            counts = np.diff(group_starts, append=len(order)).astype(np.int32)
            doc_columns = {
                "holders": doc_keys[group_docs],
                "sizes": sizes[group_docs],
                "counts": counts,
            }
            low_bits = shingles.astype(np.int32)[order]
            yield pa.record_batch(
                _pack_by_bucket(buckets[group_starts], **doc_columns)
                | _pack_by_bucket(buckets, shingles=low_bits)
            )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each document's shared shingles by rarity and pivot, emitting counts as `votes`."""
        if not (input_batches := list(batches)):
            return
        postings = _unpack_buckets(pa.Table.from_batches(input_batches))
        doc_keys, sizes, ranks = _rank_docs_by_size(
            postings["holders"], postings["sizes"]
        )
        ranks = np.repeat(ranks, postings["counts"])
        sorted_postings = np.sort(postings["shingles"].astype(np.int64) << 32 | ranks)
        ranks = sorted_postings.astype(np.uint32)
        is_first = is_group_start(sorted_postings >> 32)
        is_first[1:] |= (100 * sizes)[ranks[:-1]] < (self.min_percent * sizes)[
            ranks[1:]
        ]
        is_shared = ~(is_first & np.roll(is_first, -1))
        member_keys = doc_keys[ranks[is_shared]]
        group_starts = np.flatnonzero(is_first[is_shared])
        group_sizes = np.diff(group_starts, append=len(member_keys))
        pivot_votes = _aggregate_votes(
            holders=member_keys,
            rarities=np.repeat(np.frexp(group_sizes)[1], group_sizes),
            pivots=np.repeat(member_keys[group_starts], group_sizes),
            votes=np.ones(len(member_keys), np.int32),
        )
        doc_buckets = (
            pivot_votes["holders"] % _PRIME * _MULTIPLIER % _PRIME % self.buckets
        )
        buckets, order = _sort_buckets(doc_buckets)
        yield pa.record_batch(
            _pack_by_bucket(
                buckets, **{name: pivot_votes[name][order] for name in pivot_votes}
            )
        )

    def profile(self, docs: pa.Table, packed_votes: pa.Table) -> pa.Table:
        """Assign each document in a bucket the pivots of its rarest shingles."""
        docs = docs.sort_by("doc_key")
        vote_batches = [_unpack_buckets(packed_votes)]
        sizes = []
        digests = []
        for batch in split_text_batches(docs.to_batches(), POSTINGS_BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], self.width)
            sizes += map(len, shingle_sets)
            digests += (
                hashlib.sha256(shingle_set).digest() for shingle_set in shingle_sets
            )
            vote_batches.append(
                self._common_ballots(*_flatten_shingles(batch, shingle_sets))
            )
        pivot_votes = _aggregate_votes(
            **{
                name: np.hstack([b[name] for b in vote_batches])
                for name in vote_batches[0]
            }
        )

        doc_indices = np.searchsorted(
            docs["doc_key"].to_numpy(), pivot_votes["holders"]
        )
        offsets = lengths_to_offsets(pivot_votes["votes"])
        suffix_sizes = (
            offsets[np.searchsorted(doc_indices, doc_indices, "right")] - offsets[:-1]
        )
        in_prefix = (
            100 * suffix_sizes >= self.min_percent * np.array(sizes)[doc_indices]
        )
        doc_indices, pivots = np.unique(
            [doc_indices[in_prefix], pivot_votes["pivots"][in_prefix]], axis=1
        )
        pivot_counts = np.bincount(doc_indices, minlength=len(docs))
        return pa.table(
            {
                "doc_key": docs["doc_key"],
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "pivots": pa.ListArray.from_arrays(
                    lengths_to_offsets(pivot_counts), pivots
                ),
                "digest": pa.array(digests, pa.binary(), mask=pivot_counts == 0),
                "text": pc.if_else(pivot_counts > 0, docs["text"], None),
            }
        )

    def _common_ballots(
        self, doc_keys: np.ndarray, shingles: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build the equivalent of `count`'s output for common shingles, which skip the shuffle."""
        indices = self.common.index.get_indexer(shingles)
        doc_keys = doc_keys[indices >= 0]
        matches = self.common.iloc[indices[indices >= 0]]
        return {
            "holders": doc_keys,
            "rarities": matches["rarity"].to_numpy(),
            "pivots": matches["pivot"].to_numpy(),
            "votes": np.ones_like(doc_keys),
        }


def _flatten_shingles(
    docs: pa.RecordBatch, shingle_sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten shingle sets into parallel arrays of document keys and shingle hashes."""
    return np.repeat(
        docs["doc_key"].to_numpy(), list(map(len, shingle_sets))
    ), np.concatenate(shingle_sets)


def _rank_docs_by_size(
    doc_keys: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys by ascending size, their sizes, and the rank of each input key."""
    unique_keys, first_indices, inverse = np.unique(
        doc_keys, return_index=True, return_inverse=True
    )
    order = np.argsort(sizes[first_indices], kind="stable")
    return (
        unique_keys[order],
        sizes[first_indices[order]].astype(np.int64),
        np.argsort(order)[inverse],
    )


def _aggregate_votes(
    votes: np.ndarray, **key_columns: np.ndarray
) -> dict[str, np.ndarray]:
    """Group by the key columns and sum `votes`, returning the groups sorted by key."""
    order = np.lexsort(list(key_columns.values())[::-1])
    group_starts = np.flatnonzero(
        is_group_start(*(column[order] for column in key_columns.values()))
    )
    totals = np.add.reduceat(votes[order], group_starts, dtype=votes.dtype)
    return {
        name: column[order[group_starts]] for name, column in key_columns.items()
    } | {"votes": totals}


def _sort_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted bucket ids and their stable sort indices. Downcasting speeds up the sort."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    return buckets[order], order


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack rows into one row of list columns per bucket. The input must be sorted by bucket."""
    group_starts = np.flatnonzero(is_group_start(buckets))
    offsets = np.append(group_starts, len(buckets))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in columns.items()
    }
    return {"bucket": buckets[group_starts].astype(np.int32), **list_columns}


def _unpack_buckets(packed: pa.Table) -> dict[str, np.ndarray]:
    list_columns = packed.drop_columns("bucket")
    return {
        name: pc.list_flatten(list_columns[name]).to_numpy()
        for name in list_columns.column_names
    }
