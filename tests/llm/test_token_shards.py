"""Tests for wavelet matrices and the token shards built on them."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from orderlake.llm.queries import stored_token_ids
from orderlake.llm.token_shards import TokenShards, write_token_shards
from orderlake.llm.tokens import read_tokenizer
from orderlake.llm.wavelet import Shard, encode_shard
from tests.llm.corpus import create_docs_df, edge_case_texts, with_clashing_columns
from tests.support import assert_same_rows, data_dir

ROWS = [
    *enumerate(edge_case_texts(), -3),
    (20, "twice"),
    (20, "twice"),
    (None, "no id!"),
]


def expected_encodings(rows):
    """Yield the document ID, global token offset and token IDs for each row."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, ids
        start += len(ids)


def make_shard(tokens):
    return encode_shard(pa.array([1]), np.array([len(tokens)]), tokens)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token shards")
    docs_df = with_clashing_columns(create_docs_df(spark, reversed(ROWS)))
    write_token_shards(docs_df, f"file:{path}", shard_text_bytes=600)
    return path


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("highest", [0, 1, 255, 50_256, 200_000])
def test_access_count_and_occurrences_match_linear_scan(size, highest):
    rng = np.random.default_rng(size)
    tokens = rng.choice([0, highest, *rng.integers(0, highest + 1, 6)], size)
    shard = Shard(make_shard(tokens))
    assert (
        shard.tokens().tolist()
        == shard.access(np.arange(size)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens.tolist(), 3, -1, 2 * highest + 2}:
        assert (
            shard.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert shard.count(token) == (tokens == token).sum()
        start, end = size // 3, size // 2
        assert shard.count(token, start, end) == (tokens[start:end] == token).sum()


def test_shard_compresses_tokens_and_detects_corruption():
    tokens = np.random.default_rng(0).zipf(1.3, 100_000) % 50_000
    shard_bytes = bytearray(make_shard(tokens))
    assert len(shard_bytes) < 1.4 * len(tokens)
    shard_bytes[len(shard_bytes) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard(bytes(shard_bytes))


def test_sample_corpus_round_trip_matches_tokenizer(spark):
    table = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").sort_by("doc_id")
    encodings = expected_encodings(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in encodings
    ]
    assert_same_rows(stored_token_ids(spark, data_dir("sf0.001")), expected)


def test_edge_case_rows_round_trip_and_orphan_files_are_ignored(spark, folder):
    shutil.copy(next(folder.glob("*.wavelet")), folder / "left-by-a-lost-task.wavelet")
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for doc_id, start, ids in expected_encodings(ROWS)
    ]
    assert_same_rows(TokenShards(spark, str(folder)).documents(), expected)


def test_shards_support_count_search_and_random_access(spark, folder):
    shards = TokenShards(spark, str(folder))
    encodings = list(expected_encodings(ROWS))
    all_tokens = np.concatenate([ids for _, _, ids in encodings])
    query_tokens = [0, int(np.bincount(all_tokens).argmax()), 50_000]
    assert_same_rows(
        shards.count(query_tokens),
        [(token, (all_tokens == token).sum()) for token in query_tokens],
    )
    eos_occurrences = [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in encodings
        for offset in np.flatnonzero(ids == 0)
    ]
    assert_same_rows(shards.occurrences(0), eos_occurrences)
    positions_df = spark.range(-97, len(all_tokens) + 200, 97).toDF("position")
    expected = [
        (position, all_tokens[position]) for position in range(0, len(all_tokens), 97)
    ]
    assert_same_rows(shards.tokens_at(positions_df.union(positions_df)), expected)


def test_rejects_overwriting_completed_output(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_shards(create_docs_df(spark, ROWS), str(folder))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(create_docs_df(spark, []), str(tmp_path))
        .documents()
        .isEmpty()
    )
