"""A convolutional text classifier in numpy (Kim, 2014), with hashed word embeddings.

Each embedding has fixed and learned channels. The fixed channels hold the log odds ratios of the
word and its prefixes in positive versus negative texts (Wang and Manning, 2012). They let max
pooling find the few discriminative words in a long text from the first training step. Training
uses leave-one-out counts, so the filters learn from values like those of unseen texts.
"""

from __future__ import annotations

import io
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.documents import WHITESPACE
from orderlake.llm.words import (
    TokenizedTexts,
    is_group_start,
    lengths_to_offsets,
    build_translation_table,
    split_text_batches,
)

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
# Prefix lengths to hash, in bytes; None is the whole word. Prefixes match across inflected forms.
LOOKUPS = (None, 8, 6)
LEARNED_CHANNELS = 5
COUNT_HASH_SLOTS = 1 << 22
EMBEDDING_HASH_SLOTS = 1 << 17

BATCH_SIZE = 32
TRAINING_STEPS = 400
FILTER_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02
# Pseudocount, in texts, that smooths each word's positive rate toward the overall positive rate.
SMOOTHING = 10

_NUM_CHANNELS = len(LOOKUPS) + LEARNED_CHANNELS
_NUM_FILTERS = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Limits the convolution windows held in memory during scoring, regardless of text length.
_WINDOWS_PER_CHUNK = 1 << 15
_NORMALIZATION = build_translation_table(
    fold_case=True, separators=WHITESPACE + punctuation
)


def hash_words_to_slots(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hash slots for each text, with a row per lookup and a column per word.

    Slot 0 is reserved for padding. Texts are left-padded so that no window covers words from two
    different texts.
    """
    words = TokenizedTexts(texts, _NORMALIZATION)
    hashes = [
        words.hashes(limit).astype(np.uint32) + salt
        for salt, limit in enumerate(LOOKUPS)
    ]
    slots = np.maximum(np.stack(hashes) & (COUNT_HASH_SLOTS - 1), 1)
    padded = np.insert(
        slots, np.repeat(words.bounds[:-1], _MAX_KERNEL_WIDTH - 1), 0, axis=1
    )
    return np.split(
        padded, lengths_to_offsets(words.counts + _MAX_KERNEL_WIDTH - 1)[1:-1], axis=1
    )


class TextCnn:
    """A binary text classifier with a fixed size of about 11 MB. Untrained scores are near 0."""

    def __init__(self, seed: int = 0):
        self.evidence = np.zeros(COUNT_HASH_SLOTS, np.float16)
        self.embeddings = np.zeros((LEARNED_CHANNELS, EMBEDDING_HASH_SLOTS), np.float32)
        # Filters are zero-padded to the maximum kernel width.
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
        self.in_use = (
            np.arange(_MAX_KERNEL_WIDTH * _NUM_CHANNELS) < widths * _NUM_CHANNELS
        )
        is_fixed = np.tile(np.arange(_NUM_CHANNELS) < len(LOOKUPS), _MAX_KERNEL_WIDTH)
        noise = np.random.default_rng(seed).normal(0, 0.1, self.in_use.shape)
        self.filters = ((0.3 * is_fixed + noise) / widths * self.in_use).astype(
            np.float32
        )
        self.filter_bias = np.zeros(_NUM_FILTERS, np.float32)
        self.output = np.full(_NUM_FILTERS, 0.2, np.float32)
        self.output_bias = np.full(1, -4, np.float32)

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive."""
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> TextCnn:
        model = cls()
        vars(model).update(np.load(io.BytesIO(content)))
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's positive-class probability, assuming balanced classes."""
        slots, starts = _concatenate_texts(hash_words_to_slots(texts))
        maxima = np.full((_NUM_FILTERS, len(starts)), -np.inf)
        for start in range(0, slots.shape[1], _WINDOWS_PER_CHUNK):
            chunk = slots[:, start : start + _WINDOWS_PER_CHUNK + _MAX_KERNEL_WIDTH - 1]
            responses = self._convolve(self.evidence.take(chunk), chunk)[1][
                :, :_WINDOWS_PER_CHUNK
            ]
            first, end = np.searchsorted(
                starts, [start + 1, start + _WINDOWS_PER_CHUNK]
            ) - [1, 0]
            chunk_maxima = np.maximum.reduceat(
                responses, (starts[first:end] - start).clip(0), axis=1
            )
            maxima[:, first:end] = np.maximum(maxima[:, first:end], chunk_maxima)
        return self._decide(maxima)[1]

    def fit(self, examples: pa.Table, seed: int = 0) -> TextCnn:
        """Train on `text` and a 0/1 `label`, using Adam with class-balanced mini-batches."""
        labels = examples["label"].to_numpy()
        # Sort by text so that batch sampling is independent of input row order.
        order = pc.sort_indices(examples["text"]).to_numpy()
        rows_by_class = [order[labels[order] == label] for label in np.unique(labels)]
        if len(rows_by_class) < 2:
            self.output_bias[:] = 4 if labels.any() else -4
            return self
        counts = np.zeros((2, COUNT_HASH_SLOTS), np.float32)
        for batch in split_text_batches(examples.to_batches()):
            for slots, label in zip(
                hash_words_to_slots(batch["text"]), batch["label"], strict=True
            ):
                counts[label.as_py(), slots] += 1
        positive_rate = float(labels.mean())
        self.evidence[1:] = _log_odds_ratio(*counts[:, 1:], positive_rate)

        rng = np.random.default_rng(seed)
        optimizer = _Adam(
            [self.filters, self.filter_bias, self.output, self.output_bias]
        )
        for lr_scale in np.linspace(1, 0, TRAINING_STEPS, endpoint=False):
            batch_rows = np.concatenate(
                [rng.choice(rows, BATCH_SIZE // 2) for rows in rows_by_class]
            )
            slots, starts = _concatenate_texts(
                hash_words_to_slots(
                    pa.array([examples["text"][row] for row in batch_rows])
                )
            )
            is_positive = np.repeat(
                labels[batch_rows] == 1, np.diff(starts, append=slots.shape[1])
            )
            log_odds = _log_odds_ratio(
                counts[0].take(slots) - ~is_positive,
                counts[1].take(slots) - is_positive,
                positive_rate,
            )
            dense_grads, embedding_slots, embedding_grads = self.gradients(
                log_odds * (slots > 0), slots, starts, labels[batch_rows]
            )
            optimizer.step(dense_grads, lr_scale * FILTER_LEARNING_RATE)
            np.subtract.at(
                self.embeddings.T,
                embedding_slots,
                lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads,
            )
            self.embeddings[:, 0] = 0
        return self

    def gradients(
        self,
        log_odds: np.ndarray,
        slots: np.ndarray,
        starts: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return (dense gradients, embedding slots, embedding gradients) for the mean log loss.

        Gradients flow only through the windows selected by max pooling.
        """
        windows, responses = self._convolve(log_odds, slots)
        maxima = np.maximum.reduceat(responses, starts, axis=1)
        text_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=slots.shape[1])
        )
        filter_indices, positions = np.nonzero(responses == maxima[:, text_indices])
        argmax = positions[
            is_group_start(filter_indices, text_indices[positions])
        ].reshape(maxima.shape)
        pooled, scores = self._decide(maxima)
        logit_grads = (scores - labels) / len(labels)
        maxima_grads = np.outer(self.output, logit_grads) * (pooled > 0)
        filter_grads = (
            np.einsum("ft,wft->fw", maxima_grads, windows[:, argmax]) * self.in_use
        )
        input_grads = (maxima_grads[:, :, None] * self.filters[:, None, :]).reshape(
            -1, _NUM_CHANNELS
        )
        window_slots = slots[0].take(
            argmax[:, :, None] + np.arange(_MAX_KERNEL_WIDTH), mode="clip"
        )
        dense_grads = [
            filter_grads,
            maxima_grads.sum(axis=1),
            pooled @ logit_grads,
            logit_grads.sum(),
        ]
        return (
            dense_grads,
            window_slots.ravel() & (EMBEDDING_HASH_SLOTS - 1),
            input_grads[:, len(LOOKUPS) :],
        )

    def _convolve(
        self, log_odds: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding window starting at each word and each filter's response to it."""
        windows = np.zeros(
            (_MAX_KERNEL_WIDTH, _NUM_CHANNELS, slots.shape[1]), np.float32
        )
        windows[0, : len(LOOKUPS)] = log_odds
        windows[0, len(LOOKUPS) :] = self.embeddings.take(
            slots[0] & (EMBEDDING_HASH_SLOTS - 1), axis=1
        )
        for shift in range(1, _MAX_KERNEL_WIDTH):
            windows[shift, :, :-shift] = windows[0, :, shift:]
        windows = windows.reshape(_MAX_KERNEL_WIDTH * _NUM_CHANNELS, -1)
        return windows, self.filters @ windows

    def _decide(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_bias[:, None], 0).astype(np.float64)
        return pooled, np.exp(
            -np.logaddexp(0, -(self.output @ pooled + self.output_bias))
        )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given arrays in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (weights, first_moment, second_moment), grad in zip(
            self._states, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _concatenate_texts(text_slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    starts = lengths_to_offsets([slots.shape[1] for slots in text_slots])[:-1]
    return np.concatenate(text_slots, axis=1, dtype=np.intp), starts


def _log_odds_ratio(
    negatives: np.ndarray, positives: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return the smoothed log odds of the positive class given a word, minus the prior log odds."""
    prior_positives = SMOOTHING * positive_rate
    return np.log1p(positives / prior_positives) - np.log1p(
        negatives / (SMOOTHING - prior_positives)
    )
