"""Cross-document passage deduplication using a sparse suffix array.

A passage is `min_words` consecutive words, compared exactly except for the whitespace between
them. A passage that occurs in several documents is kept only in the one with the smallest id.

Only about one suffix in sixteen is indexed: those at minimisers (Roberts et al., 2004), the
positions of each passage's lowest-hash seed, an n-gram of `seed_words` words. Identical passages
select the same position, so no match is missed. Suffixes are range-partitioned and sorted by seed,
and the surrounding words are fetched for those that match a neighbour. After a second sort by that
context, matches between neighbours are extended right and left. Extending to the passage length is
sufficient, since a longer match is the union of its passages. Words are compared by hash, and
documents are never compared pairwise.

A seed shared by many documents is split across ranges and batches. Matches left undecided for a
batch's first and last seeds are resolved by one additional, much smaller shuffle.

Texts shorter than a passage, including nulls, are left unchanged. Rows with the same id and text
count as one document. Documents that share an id are not deduplicated against each other, and null
ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import distinct_documents, id_order
from orderlake.llm.ranges import repartition_by_range_id, with_range_id
from orderlake.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    is_group_start,
    runs,
    mix64,
    build_translation_table,
    split_text_batches,
)
from orderlake.sources.scratch import materialize

MIN_WORDS = 50
SEED_WORDS = 20
SUFFIXES_PER_BATCH = 1 << 16

_NORMALIZATION = build_translation_table(fold_case=False)
_SUFFIX_SCHEMA = (
    "range int, seed long, right binary, left binary, "
    "doc_key long, holder long, position long, min_left long, max_left long"
)
_SPAN_SCHEMA = (
    "doc_key long, holder long, passage long, verdict long, start long, end long"
)
_RESULT_SCHEMA = (
    "doc_key long, doc_id long, n_words long, n_repeated_words long, n_removed_words long, "
    "removed array<struct<start: long, end: long>>, text string"
)
_UNDECIDED, _FIRST, _LATER = range(3)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    suffixes_per_batch: int = SUFFIXES_PER_BATCH,
) -> DataFrame:
    """Remove passages from each document's `text` that also occur in a document with a smaller id.

    `removed` lists them as zero-based word spans `[start, end)`. Of a document's `n_words`,
    `n_repeated_words` are in passages shared with any other document, and `n_removed_words` are in
    removed passages. `seed_words` and `suffixes_per_batch` affect performance but not the result.
    """
    if not 1 <= seed_words < min_words:
        raise ValueError("a seed must have at least one word, and fewer than a passage")
    matcher = _PassageMatcher(min_words, seed_words, suffixes_per_batch)
    # Use the same projection in both joins so that Spark reuses one shuffle of the texts.
    texts = distinct_documents(docs).select("doc_key", "doc_id", "text")

    seeds = materialize(
        texts.mapInArrow(matcher.seeds, "seed long, doc_key long, number long")
    )
    window = Window.partitionBy("range").orderBy("seed")
    neighbours = F.lag("seed").over(window), F.lead("seed").over(window)
    matched_seeds = (
        repartition_by_range_id(with_range_id(seeds, "seed", "doc_key", "number"))
        .withColumn("is_matched", F.col("on_edge") | F.col("seed").isin(*neighbours))
        .filter("is_matched")
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("number", "range")).alias("matched"))
    )
    candidate_docs = texts.join(matched_seeds, "doc_key").withColumn(
        "holder", id_order()
    )
    spans = (
        repartition_by_range_id(
            candidate_docs.mapInArrow(matcher.suffixes, _SUFFIX_SCHEMA)
        )
        .sortWithinPartitions("seed", "right", "left", "holder", "doc_key", "position")
        .mapInArrow(matcher.compare, _SPAN_SCHEMA)
    )
    shared_spans = (
        _resolve_spans(spans)
        .groupBy("doc_key")
        .agg(F.collect_list("span").alias("spans"))
    )
    return texts.join(shared_spans, "doc_key", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Passage matching steps that run on executors via `mapInArrow`."""

    min_words: int
    seed_words: int
    suffixes_per_batch: int

    @property
    def reach(self) -> int:
        """Number of words in a passage outside its seed."""
        return self.min_words - self.seed_words

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each minimiser's seed hash and its index within the document."""
        for batch in split_text_batches(batches):
            words = TokenizedTexts(batch["text"], _NORMALIZATION)
            anchors = self._minimisers(words, words.hashes())
            seed_idx = np.arange(len(anchors["text"])) - np.searchsorted(
                anchors["text"], anchors["text"]
            )
            doc_key = batch["doc_key"].take(anchors["text"])
            yield pa.record_batch(
                {"seed": anchors["seed"], "doc_key": doc_key, "number": seed_idx}
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matched suffixes with the seed's left and right context, nearest word first."""
        steps = np.arange(self.reach)
        for batch in split_text_batches(batches):
            words = TokenizedTexts(batch["text"], _NORMALIZATION)
            hashes = words.hashes()
            anchors = self._minimisers(words, hashes)
            text_idx = np.repeat(
                np.arange(len(batch)), batch["matched"].value_lengths()
            )
            seed_idx, range_ids = batch["matched"].flatten().flatten()
            matched_idx = (
                np.searchsorted(anchors["text"], text_idx) + seed_idx.to_numpy()
            )
            offsets = anchors["place"][matched_idx]
            min_left = anchors["min_left"][matched_idx]
            max_left = anchors["max_left"][matched_idx]
            hashes32 = hashes.astype(np.uint32)
            # Zero out words outside all of the suffix's passages so that they compress away.
            left = hashes32.take(offsets[:, None] - 1 - steps, mode="clip")
            left[steps >= max_left[:, None]] = 0
            right = hashes32.take(
                offsets[:, None] + self.seed_words + steps, mode="clip"
            )
            right[steps >= self.reach - min_left[:, None]] = 0
            yield pa.record_batch(
                {
                    "range": range_ids,
                    "seed": anchors["seed"][matched_idx],
                    "right": _to_binary_array(right),
                    "left": _to_binary_array(left),
                    "doc_key": batch["doc_key"].take(text_idx),
                    "holder": batch["holder"].take(text_idx),
                    "position": offsets - words.bounds[text_idx],
                    "min_left": min_left,
                    "max_left": max_left,
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare sorted suffixes and yield the spans of shared passages."""
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), self.suffixes_per_batch):
                buffer.append(batch.slice(start, self.suffixes_per_batch))
                if sum(map(len, buffer)) >= self.suffixes_per_batch:
                    yield self._spans(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield self._spans(pa.concat_batches(buffer))

    def _minimisers(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Find the minimisers. Each anchors the passages starting `min_left` to `max_left` words earlier."""
        seeds = hash_ngrams(hashes, self.seed_words)
        # Pack the offset into the low bits so that the sliding-window minimum also gives the argmin.
        minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        passage_starts = runs(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        argmins = minima[passage_starts].astype(np.uint32)
        group_starts = np.flatnonzero(is_group_start(argmins))
        offsets = argmins[group_starts].astype(np.int64)
        max_left = offsets - passage_starts[group_starts]
        return {
            "place": offsets,
            "text": np.searchsorted(words.bounds, offsets, "right") - 1,
            "seed": seeds[offsets].view(np.int64),
            "max_left": max_left,
            "min_left": max_left
            + 1
            - np.diff(group_starts, append=len(passage_starts)),
        }

    def _spans(self, suffixes: pa.RecordBatch) -> pa.RecordBatch:
        seed, doc_order, position, min_left, max_left = (
            suffixes[name].to_numpy()
            for name in ("seed", "holder", "position", "min_left", "max_left")
        )
        left = _to_matrix(suffixes["left"])
        right = _to_matrix(suffixes["right"])
        left_order = np.lexsort((left.view(f"S{4 * self.reach}").ravel(), seed))
        right_lcp = _match_extension_lengths(seed, right)
        left_lcp = _match_extension_lengths(seed[left_order], left[left_order])
        is_boundary_seed = (seed == seed[0]) | (seed == seed[-1])
        matches = []
        for n_left in range(self.reach + 1):
            # Passages are equal if no too-short common prefix (LCP) separates them in either sort order.
            group_ids = np.cumsum(right_lcp < self.reach - n_left) << 32
            group_ids[left_order] += np.cumsum(left_lcp < n_left)
            rows = np.flatnonzero((min_left <= n_left) & (n_left <= max_left))
            first_doc, last_doc = _min_max_by_group(doc_order[rows], group_ids[rows])
            is_first = doc_order[rows] == first_doc
            # Emit the last document too: it proves the passage is shared if another batch has only the first.
            undecided = rows[
                (is_first | (doc_order[rows] == last_doc)) & is_boundary_seed[rows]
            ]
            context = np.hstack(
                [left[undecided, :n_left], right[undecided, : self.reach - n_left]]
            )
            for status, selected_rows, passage_hash in (
                (_LATER, rows[~is_first], 0),
                (_FIRST, rows[is_first & (first_doc < last_doc)], 0),
                (
                    _UNDECIDED,
                    undecided,
                    _hash_passages(seed[undecided] + n_left, context),
                ),
            ):
                start = position[selected_rows] - n_left
                matches.append(
                    np.broadcast_arrays(selected_rows, passage_hash, status, start)
                )
        rows, passage_hash, status, start = np.concatenate(matches, axis=1)

        doc_key = suffixes["doc_key"].to_numpy()[rows]
        order = np.lexsort((start, status, passage_hash, doc_key))
        is_span_start = is_group_start(
            doc_key[order], passage_hash[order], status[order]
        )
        is_span_start[1:] |= np.diff(start[order]) > self.min_words
        first_idx = order[is_span_start]
        last_idx = order[np.roll(is_span_start, -1)]
        return pa.record_batch(
            {
                "doc_key": doc_key[first_idx],
                "holder": doc_order[rows[first_idx]],
                "passage": passage_hash[first_idx],
                "verdict": status[first_idx],
                "start": start[first_idx],
                "end": start[last_idx] + self.min_words,
            }
        )


def _match_extension_lengths(seed: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Return each context's common prefix length with the previous row's, or -1 if the seeds differ."""
    lengths = np.zeros(len(seed), np.int64)
    lengths[1:] = np.logical_and.accumulate(context[1:] == context[:-1], axis=1).sum(
        axis=1
    )
    return np.where(is_group_start(seed), -1, lengths)


def _min_max_by_group(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each value's group."""
    _, first_idx, labels = np.unique(group_ids, return_index=True, return_inverse=True)
    group_min = values[first_idx]
    group_max = values[first_idx]
    np.minimum.at(group_min, labels, values)
    np.maximum.at(group_max, labels, values)
    return group_min[labels], group_max[labels]


def _hash_passages(seed: np.ndarray, context: np.ndarray) -> np.ndarray:
    position_bits = np.arange(context.shape[1], dtype=np.uint64) << 32
    return seed + mix64(context + position_bits).sum(axis=1).view(np.int64)


def _resolve_spans(spans: DataFrame) -> DataFrame:
    """Resolve undecided spans across batches and return each shared `span` with `is_removed`.

    A batch leaves only the first and last `holder` of a passage undecided.
    """
    resolved_doc_key = F.when(F.col("verdict") != _UNDECIDED, F.col("doc_key"))
    window = Window.partitionBy("passage", resolved_doc_key)
    first_doc = F.min("holder").over(window)
    last_doc = F.max("holder").over(window)
    status = F.when(F.col("holder") > first_doc, _LATER).when(
        first_doc < last_doc, _FIRST
    )
    span = F.struct("start", "end", (F.col("verdict") == _LATER).alias("is_removed"))
    return (
        spans.withColumn("verdict", status.otherwise(F.col("verdict")))
        .filter(F.col("verdict") != _UNDECIDED)
        .select("doc_key", span.alias("span"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"], _NORMALIZATION)
        spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
        removed = [
            _merge_spans([span for span in doc_spans if span["is_removed"]])
            for doc_spans in spans
        ]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_repeated_words": [
                    _total_span_length(_merge_spans(doc_spans)) for doc_spans in spans
                ],
                "n_removed_words": [
                    _total_span_length(doc_spans) for doc_spans in removed
                ],
                "removed": pa.array(removed, span_list_type),
                "text": [
                    words.without(text_idx, doc_spans)
                    for text_idx, doc_spans in enumerate(removed)
                ],
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _to_matrix(binary_array: pa.Array) -> np.ndarray:
    buffer = b"".join(binary_array.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint32).reshape(len(binary_array), -1)
