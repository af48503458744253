"""Tokenization inside Spark tasks, using a Hugging Face `tokenizers` file.

Texts are encoded in full, matching `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orderlake.llm.words import lengths_to_offsets, split_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches deduplicate more repeated words but use more memory.
ENCODE_BYTES = 3 << 20
REMEMBERED_BYTES = 48 << 20
PIECES_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from the TOKENIZER_DIR directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """A tokenizer wrapper that caches the token ids of each distinct piece of text.

    Byte-level BPE never merges a visible character with the whitespace after it. Texts are split
    at those boundaries and only cache misses are tokenized, which is several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known = self._known_ids = pa.chunked_array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = _to_binary_array(data, splits).dictionary_encode()
        ids, piece_offsets = _get_bytes_and_offsets(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            midpoint = self._known.num_chunks // 2
            self._known = pa.chunked_array(
                self._known.chunks[:midpoint], pa.large_binary()
            )
            self._known_ids = pa.chunked_array(
                self._known_ids.chunks[:midpoint], pa.large_binary()
            )
        matches = pc.index_in(self._known, pieces)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_ids = self._encode_pieces(pieces.take(misses))
        ids = pa.concat_arrays(
            [*self._known_ids.filter(matches.is_valid()).chunks, new_ids]
        )
        self._known = pa.chunked_array([*self._known.chunks, pieces.take(misses)])
        self._known_ids = pa.chunked_array([*self._known_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode runs of concatenated pieces, then split the ids per piece by byte offset."""
        data, offsets = _get_bytes_and_offsets(pieces)
        is_boundary = ~_find_safe_split_points(data)[offsets]
        is_boundary[::PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            _to_binary_array(data, offsets[is_boundary]).cast(pa.large_string())
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(ids, 4 * id_offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


class SharedEncoder:
    """One `Encoder` per Python worker, reused across tasks.

    The tokenizer definition is broadcast, so executors do not need a copy of the file.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None):
        self._shared = spark.sparkContext.broadcast(
            {"definition": read_tokenizer(tokenizer_path)}
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch], max_bytes: int = ENCODE_BYTES
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Split batches by text size and yield each with its token ids and per-text offsets."""
        # Workers keep broadcast values between tasks, which also preserves the encoder's cache.
        worker_state = self._shared.value
        for batch in split_text_batches(batches, max_bytes):
            if "encoder" not in worker_state:
                worker_state["encoder"] = Encoder(worker_state["definition"])
            yield batch, *worker_state["encoder"].encode(batch["text"])
        # Arrow would otherwise retain its peak memory allocation for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def with_tokens(
    texts: DataFrame, tokenizer_path: str | None = None, *, ids: bool
) -> DataFrame:
    """Replace `text`, which must be non-null, with `n_tokens` and, if `ids` is set, `token_ids`."""
    encoder = SharedEncoder(texts.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, offsets in encoder.encode(batches):
            batch = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            if ids:
                token_ids = pa.ListArray.from_arrays(offsets, tokens.view(np.int32))
                batch = batch.append_column("token_ids", token_ids)
            yield batch

    token_schema = "n_tokens long, token_ids array<int>" if ids else "n_tokens long"
    return texts.mapInArrow(
        encode_partition, f"{texts.drop('text').schema.toDDL()}, {token_schema}"
    )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts cannot be split safely."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a visible character.

    The mask has an extra entry for the end offset. In UTF-8, all non-ASCII whitespace has lead
    byte C2 or E1 to E3.
    """
    ends_visible = (data > 0x20) & (data != 0x7F)
    ends_visible[1:] &= data[:-1] != 0xC2
    ends_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_split


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
