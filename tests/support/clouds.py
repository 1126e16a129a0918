"""Synthetic point clouds that stress nearest-neighbour search in different ways."""

import numpy as np

from pixelfold.functions.matrices import to_vectors
from pixelfold.runtime.frames import create_local_df


def blobs(rows=900, seed=0):
    """Generate overlapping clusters with a third of the rows identical and one extreme outlier."""
    centres = np.random.default_rng(0).normal(0, 4, (12, 24))
    rng = np.random.default_rng(seed + 1)
    vectors = rng.choice(centres, rows) + rng.normal(size=(rows, 24))
    vectors[::3] = vectors[0]
    vectors[1] *= 5000
    return vectors


def noise(rows=900, seed=0):
    """Generate high-dimensional Gaussian noise, for which cell-based pruning is ineffective."""
    return np.random.default_rng(seed).normal(size=(rows, 40))


def single_cluster(rows):
    """Generate one cluster with slowly decaying variance, like one large label's PCA scores."""
    return (
        np.random.default_rng(0).normal(size=(rows, 64)) * 9 / np.arange(1, 65) ** 0.7
    )


def lattice(rows=900, seed=0):
    """Generate integer grid points far from the origin, with many exact distance ties."""
    return 1e5 + np.random.default_rng(seed).integers(0, 45, (rows, 2))


def swarm(rows=900, seed=0):
    """Generate vectors with PCA-like decaying variance, a third of them near-duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(rows, 48)) * 9 / np.arange(1, 49)
    vectors[::3] = rng.normal(0, 0.01, vectors[::3].shape)
    return vectors


def tight_clusters(rows=900, seed=0):
    """Generate up to 125 tight clusters whose members give no information about other clusters."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(125, 24))
    return centres[np.arange(rows) % 125] + rng.normal(0, 0.01, (rows, 24))


def names(rows):
    """Return zero-padded paths that sort in numeric order."""
    return [f"{i:05d}" for i in range(rows)]


def make_points_df(spark, vectors, key_column="path"):
    schema = f"{key_column} string, vector array<double>"
    return create_local_df(spark, schema, names(len(vectors)), to_vectors(vectors))
