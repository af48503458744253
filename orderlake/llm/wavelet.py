"""The file format of a token shard: a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Bit plane 0 holds the most significant bit of every token. Each subsequent plane holds the next
bit, after stably partitioning the tokens by their bit in the previous plane, zeros first. Rank and
select map positions between planes, so accessing, counting or locating tokens takes one step per
bit.

A file contains `MAGIC`, then the token, document and plane counts and the length of each frame,
all as little-endian 64-bit integers, then the checksummed Zstandard frames. The first frame holds
each document's ID, ID validity flag and length. Each remaining frame is one plane: a rank index
with the number of set bits before each 512-bit block, followed by the packed bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from orderlake.llm.words import lengths_to_offsets

MAGIC = b"WAVELET1"
SUFFIX = ".wavelet"

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Partition tokens in chunks small enough for their indices to stay in the CPU cache.
_SPLIT_TOKENS = 1 << 15
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def encode_shard(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """Serialize a shard from document IDs, their `lengths` and their concatenated `tokens`."""
    doc_table = [doc_ids.fill_null(0), doc_ids.is_valid(), lengths]
    buffers = [np.array([np.asarray(column) for column in doc_table], "<i8").tobytes()]
    max_token = int(tokens.max(initial=1))
    tokens = tokens.astype(np.min_scalar_type(max_token))
    for shift in reversed(range(max_token.bit_length())):
        bits = (tokens & (1 << shift)) != 0
        buffers.append(_encode_plane(bits))
        partitioned = np.empty_like(tokens)
        for chunk, indices, destination in _iter_stable_partition(bits):
            partitioned[destination] = tokens[chunk].take(indices)
        tokens = partitioned
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames = [compressor.compress(buffer) for buffer in buffers]
    header = [len(tokens), len(lengths), len(frames) - 1, *map(len, frames)]
    return b"".join([MAGIC, np.array(header, "<i8").tobytes(), *frames])


class Shard:
    """Token shard reader. Only `tokens` decodes the sequence; other methods query the planes."""

    def __init__(self, content: bytes):
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        self.size, num_docs, num_planes = np.frombuffer(
            content, "<i8", 3, len(MAGIC)
        ).tolist()
        frame_sizes = np.frombuffer(content, "<i8", num_planes + 1, len(MAGIC) + 24)
        offsets = len(MAGIC) + 24 + frame_sizes.nbytes + lengths_to_offsets(frame_sizes)
        frames = (content[start:end] for start, end in pairwise(offsets))
        doc_table, *buffers = map(zstandard.decompress, frames)
        ids, has_id, self.lengths = np.frombuffer(doc_table, "<i8").reshape(3, num_docs)
        self.doc_ids = pa.array(ids, mask=has_id == 0)
        self._planes = [_BitPlane(buffer, self.size) for buffer in buffers]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits_at(positions)
            tokens = 2 * tokens + bits
            positions = plane.down(positions, bits)
        return tokens

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the token's occurrences in the range [start, end)."""
        low, high = self._stretch(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return the token's positions in ascending order."""
        positions = np.arange(*self._stretch(token, 0, self.size))
        for shift, plane in enumerate(reversed(self._planes)):
            positions = plane.up(positions, token >> shift & 1)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, last plane first."""
        tokens = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            restored = np.empty_like(tokens)
            for chunk, indices, destination in _iter_stable_partition(bits):
                restored[chunk][indices] = tokens[destination]
            tokens = restored | (bits.astype(tokens.dtype) << shift)
        return tokens

    def _stretch(self, token: int, start: int, end: int) -> list[int]:
        """Map occurrences in [start, end) to their contiguous range after the final partition."""
        if not 0 <= token < 1 << len(self._planes):
            return [0, 0]
        bounds = np.array([start, end])
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            bounds = plane.down(bounds, token >> shift & 1)
        return bounds.tolist()


class _BitPlane:
    def __init__(self, content: bytes, size: int):
        num_blocks = size // _BLOCK_BITS + 1
        self._ones_before = np.frombuffer(content, "<u4", num_blocks + 1).astype(
            np.int64
        )
        self._blocks = np.frombuffer(content[4 * (num_blocks + 1) :], "<u8").reshape(
            -1, _BLOCK_WORDS
        )
        self._size, self._zeros = size, size - self._ones_before[-1]

    def bits(self) -> np.ndarray:
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._size, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.view(np.uint8).ravel()[positions // 8] >> (positions % 8) & 1
        )

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane using a rank query."""
        block, offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64)
        ]
        ones_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block] + ones_in_block
        return np.where(bits, self._zeros + ones, positions - ones)

    def up(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Invert `down` using a select query: find the block, then the byte, then the bit."""
        zeros_before = (
            _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_ranks = self._ones_before if bit else zeros_before
        ranks = positions - self._zeros * bit
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        packed = (self._blocks[block] if bit else ~self._blocks[block]).view(np.uint8)
        byte_index, ranks = _locate_ranks(
            np.bitwise_count(packed), ranks - block_ranks[block]
        )
        selected_bytes = np.take_along_axis(packed, byte_index[:, None], axis=1)
        bit_index, _ = _locate_ranks(
            np.unpackbits(selected_bytes, axis=1, bitorder="little"), ranks
        )
        return block * _BLOCK_BITS + byte_index * 8 + bit_index


def _encode_plane(bits: np.ndarray) -> bytes:
    """Serialize a bit plane as its rank index followed by the packed bits.

    Padding ensures that position `len(bits)`, used as an exclusive range end, always has a block.
    """
    packed = np.packbits(bits, bitorder="little").tobytes()
    packed = packed.ljust((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
    popcounts = (
        np.bitwise_count(np.frombuffer(packed, "<u8"))
        .reshape(-1, _BLOCK_WORDS)
        .sum(axis=1)
    )
    return lengths_to_offsets(popcounts).astype("<u4").tobytes() + packed


def _iter_stable_partition(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, indices in chunk, destination slice) for a stable partition by bit."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _SPLIT_TOKENS):
        chunk = slice(start, start + _SPLIT_TOKENS)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the column containing the rank and the rank within it."""
    is_before = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
