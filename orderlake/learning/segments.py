"""Buyer segmentation with k-means on recency, frequency and monetary (RFM) features.

MLlib's k-means samples its initial centroids per partition, so its segments depend on how the
input is partitioned. This implementation initializes centroids from a feature histogram instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# Convergence threshold for the largest centroid shift, in standard deviations.
TOLERANCE = 0.005
# Number of histogram bins on each side of a feature's mean. The outermost bins are unbounded.
BINS_PER_SIDE = 20
BIN_WIDTH = 0.25
RESTARTS = 10

_SCALED_COLUMNS = tuple(f"{name}_z" for name in RFM_COLUMNS)


def segment_buyers(buyers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` column to per-buyer RFM metrics, numbered from 0 by ascending spend.

    The loop converges because each iteration reduces the sum of squared distances by at least the
    squared centroid shift.
    """
    features = _standardize_features(materialize(buyers))
    centroids = _init_centroids(features, num_segments)
    if not len(centroids):
        return buyers.withColumn("segment", F.lit(0))
    shift = TOLERANCE
    while shift >= TOLERANCE:
        new_centroids = centroids.copy()
        for segment, *mean in (
            features.groupBy(_nearest_centroid(centroids))
            .agg(*_centroid_aggregates())
            .collect()
        ):
            new_centroids[segment] = mean
        centroids, shift = new_centroids, np.abs(new_centroids - centroids).max()
    centroids_by_spend = centroids[np.lexsort(centroids.T)]
    return features.withColumn("segment", _nearest_centroid(centroids_by_spend)).drop(
        *_SCALED_COLUMNS
    )


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed RFM feature. Constant features become 0."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = [
        F.array(F.round(F.avg(x), 8), F.round(F.stddev_pop(x), 8)) for x in log_features
    ]
    scaled = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, buyers.agg(*moments).first())
    )
    return buyers.withColumns(dict(zip(_SCALED_COLUMNS, scaled)))


def _init_centroids(features: DataFrame, num_segments: int) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means runs on a bounded-size histogram."""
    max_bin = F.lit(BINS_PER_SIDE)
    bin_indices = (
        F.greatest(F.least(F.floor(F.col(name) / BIN_WIDTH), max_bin), -max_bin)
        for name in _SCALED_COLUMNS
    )
    bins = features.groupBy(*bin_indices).agg(
        F.count("*").alias("buyers"), *_centroid_aggregates()
    )
    histogram = np.array(
        sorted(bins.select("buyers", *_SCALED_COLUMNS).collect()), dtype=float
    )
    histogram = histogram.reshape(-1, 1 + len(_SCALED_COLUMNS))
    weights = histogram[:, 0]
    bin_means = histogram[:, 1:]
    if len(unique_means := np.unique(bin_means, axis=0)) <= num_segments:
        return _add_farthest_centroids(features, unique_means, num_segments)
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(bin_means, weights, num_segments, rng) for _ in range(RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _add_farthest_centroids(
    features: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Add the farthest points as centroids, up to `num_segments` or until no distinct ones remain."""
    while 0 < len(centroids) < num_segments:
        farthest = F.max(
            F.array(F.array_min(_squared_distances(centroids)), *_SCALED_COLUMNS)
        )
        distance, *point = features.agg(farthest).first()[0]
        if distance < 1e-12:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    for _ in range(num_segments):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    prev_centroids = np.inf
    while np.abs(centroids - prev_centroids).max() >= TOLERANCE:
        labels = squared_distances(centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        for segment in np.unique(labels):
            in_segment = labels == segment
            centroids[segment] = np.average(
                points[in_segment], axis=0, weights=weights[in_segment]
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _centroid_aggregates() -> list[Column]:
    return [F.round(F.avg(name), 7).alias(name) for name in _SCALED_COLUMNS]


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = (
            f"({name} - {value:.17e})"
            for name, value in zip(_SCALED_COLUMNS, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return F.array(*map(squared_distance, centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("segment")
    )
