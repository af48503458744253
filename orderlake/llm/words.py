"""Splitting and hashing the words of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.documents import WHITESPACE

# Arrays made from this much text stay in the processor's cache.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(*, fold_case: bool, separators: str = WHITESPACE) -> bytes:
    """A rule for `Words`: which ASCII characters separate words, and whether A-Z are lowered."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if fold_case else table


class TokenizedTexts:
    """The words of several texts in one sequence; those of text i begin at `bounds[i]`."""

    def __init__(self, texts: pa.Array, rule: bytes):
        self._texts = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets eight bytes be loaded at any word.
        self._data = b" ".join([b"", *self._texts, b" " * 8]).translate(rule)
        inside = np.frombuffer(self._data, np.uint8) != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]
        self._text_starts = 1 + lengths_to_offsets(
            [len(text) + 1 for text in self._texts]
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `max_bytes`."""
        lengths = (
            self._lengths if max_bytes is None else np.minimum(self._lengths, max_bytes)
        )
        hashes = (
            mix64(self._load(self._starts, lengths))
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long = np.flatnonzero(lengths > 8)
        loads = (lengths[long] - 1) // 8
        word = np.repeat(long, loads)
        skipped = 8 * runs(np.ones_like(loads), loads)
        rest = mix64(self._load(self._starts[word] + skipped, lengths[word] - skipped))
        np.add.at(hashes, word, mix64(rest + skipped.astype(np.uint64)))
        return hashes

    def without(self, text: int, spans: list[tuple[int, int]]) -> str:
        """A text less the words from each start up to each end. The spans are sorted and apart."""
        content = self._texts[text]
        origin = self._text_starts[text]
        kept = []
        position = 0
        for start, end in spans:
            first = self.bounds[text] + start
            last = self.bounds[text] + end - 1
            kept.append(content[position : self._starts[first] - origin])
            position = self._starts[last] + self._lengths[last] - origin
        return b"".join([*kept, content[position:]]).decode(errors="replace")

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at_any_byte = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return at_any_byte[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, made by joining ever longer runs."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        covered += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive parts of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its length, in one array."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs in any column from the row before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `max_bytes` of `text`, or with a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into stretches whose sizes add up to at most `limit`, or that are one item."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield start, end
        start = end
