"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The model is trained on a bounded sample of labelled documents, with text as its only feature.
Every document is then scored in full on the executors. Thresholds are calibrated on all labelled
documents held out from training.

Null text is scored as an empty string, and every row is scored, including duplicates. Labels with
a null id or value are ignored, and conflicting labels resolve to toxic. Without toxic examples,
nothing is rejected. A null language is its own group; a language without labels defaults to a
threshold of 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import to_document_rows
from orderlake.llm.text_cnn import TextCnn
from orderlake.llm.words import split_text_batches
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 << 20
MAX_EXAMPLE_BYTES = 256 << 10
# One in N labelled documents is always held out from training for calibration.
CALIBRATION_SPLIT_MODULUS = 8
THRESHOLD_STEPS = 100
# Penalty, in misclassified rows, for moving a threshold from 0.5 all the way to 0 or 1.
THRESHOLD_REGULARIZATION = 4


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model with its training example count, corpus scores and language thresholds."""

    model: TextCnn
    examples: int
    corpus_scores: DataFrame
    thresholds: DataFrame

    def verdicts(self, docs: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `lang`, `score`, `threshold` and `rejected` for each row.

        If `docs` is omitted, use the corpus that the classifier was calibrated on.
        """
        if docs is None:
            classified_df = self._judged(self.corpus_scores, F.col("score"))
        else:
            classified_df = self._judged(_with_language(docs), _score(self.model))
        return classified_df.select(
            "doc_id", "language.lang", "score", "threshold", "rejected"
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the non-rejected rows unchanged. Rows are scored in their existing partitions."""
        classified_df = self._judged(_with_language(docs), _score(self.model))
        return classified_df.filter("NOT rejected").select("row.*")

    def _judged(self, df: DataFrame, score: Column) -> DataFrame:
        # Add the score after the join, or Spark would evaluate it a second time for a null check.
        return (
            lookup_join(df, self.thresholds, "language", spread="doc_id")
            .fillna({"threshold": 0.5})
            .withColumn("score", score)
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityClassifier:
    """Train on a sample of `labels` (`doc_id`, `toxic`) and calibrate thresholds on the rest.

    The sample has at most `max_rows` untruncated texts, of up to `max_example_bytes` each and
    `max_bytes` in total. Sampling uses a hash of the id, so it is independent of row order.
    """
    deduped_labels_df = materialize(
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn(
            "draw",
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / (1 << 52),
        )
    )
    fraction = min(
        1 - 1 / CALIBRATION_SPLIT_MODULUS, max_rows / max(deduped_labels_df.count(), 1)
    )
    sampled_labels_df = (
        deduped_labels_df.filter(F.col("draw") < fraction)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    texts_df = to_document_rows(docs).select(
        "doc_id", "text", F.octet_length("text").alias("bytes")
    )
    texts_df = texts_df.filter(F.col("bytes") <= max_example_bytes)
    sample_df = materialize(texts_df.join(F.broadcast(sampled_labels_df), "doc_id"))
    # The unpartitioned window has at most `max_rows` ids. Each row adds a byte for its newline.
    cumulative_bytes = F.sum(F.sum(F.col("bytes") + 1)).over(
        Window.orderBy("draw", "doc_id")
    )
    train_ids_df = (
        sample_df.groupBy("draw", "doc_id")
        .agg(cumulative_bytes.alias("bytes_so_far"))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .select("doc_id")
    )
    # Deduplicate texts, or their rarest words would leak the label into the leave-one-out counts.
    grouped_by_text = sample_df.join(F.broadcast(train_ids_df), "doc_id").groupBy(
        "text"
    )
    model, num_examples = _train(
        grouped_by_text.agg(F.max("label").alias("label")), seed
    )

    # Score before joining to the labels so that the text is not shuffled.
    scores_df = materialize(
        _with_language(docs).select("doc_id", "language", _score(model))
    )
    holdout_df = deduped_labels_df.join(
        F.broadcast(train_ids_df), "doc_id", "left_anti"
    )
    thresholds_df = materialize(
        calibrate_thresholds(scores_df.join(holdout_df, "doc_id"))
    )
    return ToxicityClassifier(model, num_examples, scores_df, thresholds_df)


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the `threshold` on `score` that minimizes regularized `label` error per `language`.

    Only a histogram is shuffled. Raising the threshold past a bin turns its toxic rows into false
    negatives and removes its non-toxic rows from the false positives.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    histogram_df = scored_df.groupBy("language", score_bin).agg(
        F.sum(2 * F.col("label") - 1).alias("added")
    )
    candidate_bins = F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS - 2))).alias(
        "step"
    )
    threshold = (F.col("step") + 1) / THRESHOLD_STEPS
    error_delta = F.coalesce(F.try_element_at("histogram", F.col("step")), F.lit(0))
    net_errors = F.sum(error_delta).over(Window.partitionBy("language").orderBy("step"))
    cost = net_errors + 2 * THRESHOLD_REGULARIZATION * F.abs(threshold - 0.5)
    return (
        histogram_df.groupBy("language")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "added"))).alias(
                "histogram"
            )
        )
        .select("*", candidate_bins)
        .select(
            "language", F.struct(cost, threshold.alias("threshold")).alias("choice")
        )
        .groupBy("language")
        .agg(F.min("choice")["threshold"].alias("threshold"))
    )


def _train(sample_df: DataFrame, seed: int) -> tuple[TextCnn, int]:
    """Train on the bounded sample and return the model and the number of examples.

    Training runs in a single task, so the sample is never collected to the driver.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            examples = pa.Table.from_batches(all_batches)
            weights = TextCnn(seed).fit(examples, seed).to_bytes()
            yield pa.record_batch({"weights": [weights], "examples": [len(examples)]})

    result = (
        sample_df.repartition(1)
        .mapInArrow(train_partition, "weights binary, examples long")
        .first()
    )
    if result is None:
        return TextCnn(seed), 0
    return TextCnn.from_bytes(result.weights), result.examples


def _with_language(docs: DataFrame) -> DataFrame:
    """Apply `to_document_rows` and add `language` as a null-safe join key."""
    language = F.struct(F.col("row.lang").cast("string").alias("lang"))
    return to_document_rows(docs).withColumn("language", language)


def _score(model: TextCnn) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return score("text").alias("score")
