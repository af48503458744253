"""Compressed token shards that support random access, counting and search without decompression.

Every row is stored in ascending `doc_id` order, as the token ids of its full text followed by an
end-of-document id. A null or empty text produces only the end id. Ties on `doc_id` are broken by
text hash, and null ids sort last. Documents are never split across shards, so a very long one may
get its own shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import to_document_rows, id_order
from orderlake.llm.ranges import (
    repartition_by_range_id,
    with_offset_from_ranges,
    with_range_id,
)
from orderlake.llm.task_files import (
    open_file,
    resolve_output_folder,
    read_manifest,
    repartition_files,
    write_file,
    write_manifest,
)
from orderlake.llm.tokens import SharedEncoder
from orderlake.llm.wavelet import SUFFIX, Shard, encode_shard
from orderlake.llm.words import lengths_to_offsets
from orderlake.sources.scratch import materialize

SHARD_TEXT_BYTES = 8 << 20

# Bin size, in tokens, for the range join between positions and shards.
_CHUNK_SIZE = 1 << 20
_MANIFEST_SCHEMA = (
    "name string, range long, part long, n_documents long, n_tokens long, n_bytes long"
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenShards:
    """Tokenize `docs` and write wavelet matrix shards of up to `shard_text_bytes` of text each."""
    folder = resolve_output_folder(docs.sparkSession, folder)
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (batch, tokens, offsets) in enumerate(
            encoder.encode(batches, shard_text_bytes)
        ):
            tokens = np.insert(tokens, offsets[1:], end_id)
            content = encode_shard(batch["doc_id"], np.diff(offsets) + 1, tokens)
            manifest_entry = {
                "name": write_file(folder, SUFFIX, content),
                "range": batch["range"][0].as_py(),
                "part": part,
                "n_documents": len(batch),
                "n_tokens": len(tokens),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    ranged_df = with_range_id(
        to_document_rows(docs).drop("row"), id_order(), F.xxhash64("text")
    )
    shards_df = materialize(
        repartition_by_range_id(ranged_df.drop("on_edge"))
        .sortWithinPartitions(id_order(), F.xxhash64("text"))
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    shards_df = shards_df.withColumn("range", F.col("range").cast("int"))
    manifest_df = with_offset_from_ranges(
        shards_df, ["part"], F.col("n_tokens"), "start"
    )
    write_manifest(manifest_df.drop("range", "part"), folder)
    return TokenShards(docs.sparkSession, folder)


class TokenShards:
    """Reader for a folder of shards. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = read_manifest(spark, folder)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids` (packed little-endian uint32)."""

        def decode_documents(shard: Shard, start: int) -> dict:
            offsets = lengths_to_offsets(shard.lengths)
            doc_tokens = np.split(shard.tokens().astype("<u4"), offsets[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": shard.lengths,
                "token_ids": [tokens.tobytes() for tokens in doc_tokens],
            }

        return self._ask_each(
            decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested `token` with its `count` in the corpus."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> dict:
            counts = [shard.count(token) for token in distinct_tokens]
            return {
                "token": np.array(distinct_tokens, np.int64),
                "count": np.array(counts, np.int64),
            }

        shard_counts_df = self._ask_each(count_tokens, "token long, count long")
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of the token, with the `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.occurrences(token)
            offsets = lengths_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

        return self._ask_each(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the `token` at each distinct `position`, dropping out-of-range positions."""

        def lookup_tokens(group: pa.Table) -> pa.Table:
            positions = group["position"].to_numpy()
            shard = _open(group["path"][0].as_py())
            tokens = shard.access(positions - group["start"][0].as_py())
            return pa.table({"position": positions, "token": tokens})

        bins_sql = f"sequence(start DIV {_CHUNK_SIZE}, (start + n_tokens - 1) DIV {_CHUNK_SIZE})"
        return (
            positions_df.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("stretch", F.expr(f"position DIV {_CHUNK_SIZE}"))
            .join(
                self.manifest.withColumn("stretch", F.explode(F.expr(bins_sql))),
                "stretch",
            )
            .filter("position >= start AND position < start + n_tokens")
            .select("path", "stretch", "start", "position")
            .groupBy("path", "stretch")
            .applyInArrow(lookup_tokens, "position long, token long")
        )

    def _ask_each(
        self, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        query_fn(_open(entry["path"]), entry["start"])
                    )

        shards_df = repartition_files(self.manifest.select("path", "start"))
        return shards_df.mapInArrow(query_partition, schema)


def _open(path: str) -> Shard:
    with open_file(path) as stream:
        return Shard(stream.read())
