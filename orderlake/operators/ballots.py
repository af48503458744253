"""Executor-side steps of label propagation, each processing one block of edges or votes.

Blocks exchange compressed columnar packets, which cuts a vote's shuffle size from over twenty
bytes as a row to about four. This matters because every edge casts a vote in every iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An owner's vote weight is the cube of its supporting item count, with the count capped here.
CONVINCING_ITEMS = 3

PACKET_SCHEMA = "block int, rows long, packet binary"
LABEL_COLUMNS = ("label", "volume", "item")
TALLY_COLUMNS = (*LABEL_COLUMNS, "votes", "voters")
TALLY_SCHEMA = ", ".join(f"{name} long" for name in TALLY_COLUMNS)
_ITEMS_PER_BATCH = 100_000


def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield packets that send each item's label and label volume to the `blocks` linked to it."""
    for first_batch in batches:
        buffered = [first_batch]
        while sum(map(len, buffered)) < _ITEMS_PER_BATCH and (
            batch := next(batches, None)
        ):
            buffered.append(batch)
        items = pa.Table.from_batches(buffered)
        blocks = items["blocks"].combine_chunks()
        exploded = items.select(LABEL_COLUMNS).take(pc.list_parent_indices(blocks))
        yield from _encode_packets(exploded, blocks.flatten().to_numpy()).to_batches()


def compute_block_votes(
    edges: pa.Table,
    packets: pa.Table,
    num_blocks: int,
    precomputed: pa.Table | None,
    hot_items: list[int],
) -> pa.Table:
    """Partially aggregate one block's votes into packets for the blocks that compute the totals.

    In the first iteration, each owner takes the label of its edge with the highest `draw`. Owners
    whose edges span multiple blocks get their labels from `precomputed`. Tallies for `hot_items`
    are salted by label to spread them across blocks.
    """
    item_labels = _lookup_rows(
        edges["item"], _decode_packets(packets, LABEL_COLUMNS), "item"
    )
    labeled_edges = item_labels.append_column("owner", edges["owner"])
    if is_first_iteration := "draw" in edges.column_names:
        counts = _count_voters(edges, ["owner"])
        owner_labels = _select_top_labels(
            labeled_edges, "owner", edges["draw"].to_numpy()
        )
        voters = _lookup_rows(owner_labels["owner"], counts, "owner")["voters"]
        owner_labels = owner_labels.append_column("voters", voters)
    else:
        counts = _count_voters(labeled_edges, ["owner", "label", "volume"])
        owner_labels = _select_top_labels(
            counts, "owner", _label_scores(counts, "voters")
        )
    if precomputed is not None:
        owner_labels = owner_labels.select(precomputed.column_names)
        owner_labels = pa.concat_tables(
            [precomputed.cast(owner_labels.schema), owner_labels]
        )

    edge_owners = _lookup_rows(edges["owner"], owner_labels, "owner")
    label = edge_owners["label"].to_numpy()
    voters = edge_owners["voters"].to_numpy()
    other_items = voters - (label == item_labels["label"].to_numpy())
    votes = (
        np.sign(voters - 1)
        if is_first_iteration
        else np.minimum(other_items, CONVINCING_ITEMS) ** 3
    )
    edge_votes = pa.table(
        [label, edge_owners["volume"], item_labels["item"], votes, votes > 0],
        TALLY_COLUMNS,
    )
    groups = edge_votes.group_by(list(LABEL_COLUMNS), use_threads=False)
    tallies = groups.aggregate([("votes", "sum"), ("voters", "sum")])
    item = tallies["item"].to_numpy()
    label = tallies["label"].to_numpy()
    target_blocks = (
        _hash_values(item) + _hash_values(label) * np.isin(item, hot_items)
    ) % num_blocks
    return _encode_packets(
        tallies.select([*LABEL_COLUMNS, "votes_sum", "voters_sum"]), target_blocks
    )


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the votes received by one block and yield the highest-scoring tally for each item."""
    if received := list(batches):
        tallies = _decode_packets(pa.Table.from_batches(received), TALLY_COLUMNS)
        totals = (
            tallies.group_by(list(LABEL_COLUMNS), use_threads=False)
            .aggregate([("votes", "sum"), ("voters", "sum")])
            .select([*LABEL_COLUMNS, "votes_sum", "voters_sum"])
            .rename_columns(list(TALLY_COLUMNS))
        )
        yield from _select_top_labels(
            totals, "item", _label_scores(totals, "votes")
        ).to_batches()


def _count_voters(table: pa.Table, group_cols: list[str]) -> pa.Table:
    counts = table.group_by(group_cols, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.select([*group_cols, "count_all"]).rename_columns(
        [*group_cols, "voters"]
    )


def _lookup_rows(keys: pa.ChunkedArray, table: pa.Table, key_col: str) -> pa.Table:
    """Return the first matching row of `table` for each of the `keys`."""
    return table.take(
        pc.index_in(keys.cast(table[key_col].type), table[key_col].combine_chunks())
    )


def _label_scores(tallies: pa.Table, votes_col: str) -> np.ndarray:
    return tallies[votes_col].to_numpy() / np.sqrt(tallies["volume"].to_numpy())


def _select_top_labels(
    tallies: pa.Table, node_col: str, scores: np.ndarray
) -> pa.Table:
    """Return the highest-scoring row for each node, breaking ties by lowest label."""
    nodes = tallies[node_col].combine_chunks().dictionary_encode()
    node_indices = nodes.indices.to_numpy()
    candidates = np.arange(len(tallies))
    for values in scores, ~tallies["label"].to_numpy():
        node_max = np.full(len(nodes.dictionary), values.min())
        np.maximum.at(node_max, node_indices[candidates], values[candidates])
        candidates = candidates[
            values[candidates] == node_max[node_indices[candidates]]
        ]
    return tallies.take(candidates)


def _hash_values(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32


def _encode_packets(table: pa.Table, target_blocks: np.ndarray) -> pa.Table:
    """Encode rows into one compressed packet per target block. All columns must be integers."""
    order = np.lexsort(
        (table["item"].to_numpy(), table["label"].to_numpy(), target_blocks)
    )
    matrix = np.stack(
        [column.to_numpy()[order].astype("<i8") for column in table.columns]
    )
    blocks, starts, sizes = np.unique(
        target_blocks[order], return_index=True, return_counts=True
    )
    packets = []
    for start, size in zip(starts, sizes, strict=True):
        columns = matrix[:, start : start + size].copy()
        # To improve compression, XOR repeated labels and volumes to zero, then byte-shuffle.
        columns[:2, 1:] = columns[:2, 1:] ^ columns[:2, :-1]
        byte_planes = columns.view(np.uint8).reshape(-1, size, 8).swapaxes(1, 2)
        packets.append(pa.compress(byte_planes.tobytes(), "zstd", asbytes=True))
    return pa.table(
        {
            "block": blocks.astype(np.int32),
            "rows": sizes,
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _decode_packets(packets: pa.Table, column_names: Sequence[str]) -> pa.Table:
    parts = []
    for size, packet in zip(
        packets["rows"].to_pylist(), packets["packet"], strict=True
    ):
        byte_planes = pa.decompress(
            packet.as_buffer(), 8 * size * len(column_names), "zstd"
        )
        values = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(-1, 8, size)
            .swapaxes(1, 2)
            .copy()
        )
        columns = values.view("<i8").reshape(-1, size)
        columns[:2] = np.bitwise_xor.accumulate(columns[:2], axis=1)
        parts.append(columns)
    return pa.table(dict(zip(column_names, np.hstack(parts), strict=True)))
