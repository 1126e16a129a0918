"""Centroid initialization for k-means, run within one task on its portion of a sample."""

from __future__ import annotations

import numpy as np

from pixelfold.functions.distances import (
    find_nearest_centroids,
    squared_distances,
    squared_lengths,
)


def cluster_sums(vectors: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the vectors in each of ``k`` clusters."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    sums = np.zeros((k, vectors.shape[1]))
    sums[unique_labels] = np.add.reduceat(vectors[order], starts)
    return sums


def init_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``k`` initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Returns them in selection order, with the weighted sum of squared distances after each one.
    """
    num_trials = 2 + int(np.log(k))
    centred = sample - np.median(sample, axis=0)
    sq_norms = squared_lengths(centred)
    seed_indices = []
    costs = []
    min_sq_dists = np.inf
    sampling_weights = weights
    while len(seed_indices) < k and sampling_weights.sum() > 0:
        candidates = rng.choice(
            len(sample), num_trials, p=sampling_weights / sampling_weights.sum()
        )
        sq_dists = (
            sq_norms[candidates, None] + sq_norms - 2 * centred[candidates] @ centred.T
        )
        trial_sq_dists = sq_dists.clip(0.0, min_sq_dists)
        best = (trial_sq_dists @ weights).argmin()
        min_sq_dists = trial_sq_dists[best]
        sampling_weights = min_sq_dists * weights
        seed_indices.append(candidates[best])
        costs.append(sampling_weights.sum())
    return sample[seed_indices], np.array(costs)


def refine_centroids(
    sample: np.ndarray, weights: np.ndarray, centroids: np.ndarray, steps: int
) -> np.ndarray:
    """Run up to ``steps`` weighted Lloyd iterations, dropping empty clusters."""
    weighted_sample = sample * weights[:, None]
    labels = None
    for _ in range(steps):
        prev_labels = labels
        labels = find_nearest_centroids(sample, centroids)
        if np.array_equal(prev_labels, labels):
            break
        weight_sums = np.bincount(labels, weights, len(centroids))
        centroids = (
            cluster_sums(weighted_sample, labels, len(centroids))[weight_sums > 0]
            / weight_sums[weight_sums > 0, None]
        )
    return centroids


def prune_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop each centroid that is closer than ``min_distance`` to an earlier retained one."""
    keep_mask = np.ones(len(centroids), dtype=bool)
    for block, sq_dists in squared_distances(centroids, centroids):
        for i, row_sq_dists in enumerate(sq_dists, block.start):
            keep_mask[i] = not np.any(
                keep_mask[:i] & (row_sq_dists[:i] < min_distance**2)
            )
    return centroids[keep_mask]
