"""Euclidean distance computations between two blocks of vectors within one task.

A BLAS matrix product screens all pairs quickly. It loses precision on close pairs, so any distance
that is returned or affects the result is recomputed from the vector differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BLOCK_VALUES = 1 << 18
_MIN_BLOCK_ROWS = 128
_SAMPLE_PAIRS = 512
_BOX_ROWS = 256
_BOX_DIMENSIONS = 8

# Cost of checking one pair exactly, relative to screening it.
_EXACT_CHECK_COST = 100

# Squared norms up to this value are safe from overflow in single precision.
_MAX_SINGLE_PRECISION = 1e30


class Neighbours(NamedTuple):
    """Ranked matches as parallel arrays; ``query`` and ``row`` are indices into the two blocks."""

    query: np.ndarray
    row: np.ndarray
    rank: np.ndarray
    distance: np.ndarray


class _ApproxDistances(NamedTuple):
    """Approximate squared distances from the left block at offset ``start`` to all right rows."""

    start: int
    squares: np.ndarray
    left_lengths: np.ndarray
    dim: int

    def error(self, sq_dist: np.ndarray | float) -> np.ndarray:
        """Return a rounding error bound per left row for squared distances up to ``sq_dist``."""
        float_info = np.finfo(self.squares.dtype)
        return (
            5
            * (self.dim + 4)
            * (float_info.eps * (self.left_lengths + sq_dist) + float_info.tiny)
        )


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``left`` with their squared distances to all rows of ``right``.

    Rounding error can make the result slightly negative for very close pairs.
    """
    return _squared_distances_by_matmul(*_centred(left, right), np.float64)


def squared_distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two small blocks, clipped at zero."""
    return np.vstack(
        [sq_dists.clip(0.0) for _, sq_dists in squared_distances(left, right)]
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    blocks = squared_distances(vectors, centroids)
    return np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in blocks])


def paired_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the exact distance between each ``left[left_idx[i]]`` and ``right[right_idx[i]]``."""
    sq_dists = np.empty(len(left_idx))
    # Use blocks small enough to fit in the CPU cache.
    for block in _row_blocks(len(left_idx), 16 * left.shape[1]):
        sq_dists[block] = squared_lengths(
            left[left_idx[block]] - right[right_idx[block]]
        )
    return np.sqrt(sq_dists)


def nearest_rows(
    queries: np.ndarray, corpus: np.ndarray, k: int, decimals: int | None = None
) -> Neighbours:
    """Find each query's ``k`` nearest neighbours in ``corpus``.

    Distances are compared at ``decimals`` places if given. Ties are broken by lowest row index.
    """
    eligible_idx = _first_k_occurrences(corpus, k)
    if len(eligible_idx) < len(corpus):
        corpus = corpus[eligible_idx]
    k = min(k, len(corpus))
    tie_tolerance = 0.0 if decimals is None else 10.0**-decimals
    matches = []
    for approx in _approximate_distances(queries, corpus):
        kth_bound = _kth_smallest_bound(approx.squares, k).astype(np.float64).clip(0.0)
        sq_radius = (np.sqrt(kth_bound + approx.error(kth_bound)) + tie_tolerance) ** 2
        query_idx, row_idx = _indices_within_limits(
            approx.squares, sq_radius + approx.error(sq_radius)
        )
        query_idx += approx.start
        distances = paired_distances(queries, corpus, query_idx, row_idx)
        top_idx, ranks = top_k_per_group(query_idx, distances, row_idx, k, decimals)
        matches.append(
            (
                query_idx[top_idx],
                eligible_idx[row_idx[top_idx]],
                ranks,
                distances[top_idx],
            )
        )
    return Neighbours(*(np.concatenate(part) for part in zip(*matches)))


def top_k_per_group(
    group_ids: np.ndarray,
    distances: np.ndarray,
    tie_break: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the ``k`` nearest entries in each group."""
    sort_key = distances if decimals is None else np.rint(distances * 10.0**decimals)
    order = np.lexsort((tie_break, sort_key, group_ids))
    ranks = _ranks_within_groups(group_ids[order]) + 1
    return order[ranks <= k], ranks[ranks <= k]


def nearby_blocks(
    left: np.ndarray, right: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition ``right`` into bounding boxes on the leading dimensions.

    Yields the indices of the ``left`` rows near each box and of the ``right`` rows inside it.
    Every pair at most ``radius`` apart is in one of these blocks.
    """
    left = left[:, :_BOX_DIMENSIONS]
    right = right[:, :_BOX_DIMENSIONS]
    stack = [(np.arange(len(left)), np.arange(len(right)))]
    while stack:
        left_idx, right_idx = stack.pop()
        low = right[right_idx].min(axis=0)
        high = right[right_idx].max(axis=0)
        offsets = left[left_idx] - left[left_idx].clip(low, high)
        left_idx = left_idx[squared_lengths(offsets) <= radius**2 * (1 + 1e-9)]
        if len(left_idx) and len(right_idx) > _BOX_ROWS:
            sorted_idx = right_idx[np.argsort(right[right_idx, (high - low).argmax()])]
            stack += [(left_idx, half) for half in np.array_split(sorted_idx, 2)]
        elif len(left_idx):
            yield left_idx, right_idx


def pairs_within(
    left: np.ndarray, right: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at most ``radius`` apart, one block at a time."""
    num_dims = _choose_screening_dims(left, right, radius)
    uses_all_dims = num_dims == left.shape[1]
    for approx in _approximate_distances(left[:, :num_dims], right[:, :num_dims]):
        error_bound = approx.error(radius**2)
        left_idx, right_idx = _indices_within_limits(
            approx.squares, radius**2 + error_bound
        )
        is_close = uses_all_dims & (
            approx.squares[left_idx, right_idx] < radius**2 - error_bound[left_idx]
        )
        left_idx += approx.start
        needs_check = ~is_close
        is_close[needs_check] = (
            paired_distances(left, right, left_idx[needs_check], right_idx[needs_check])
            <= radius
        )
        yield left_idx[is_close], right_idx[is_close]


def _choose_screening_dims(left: np.ndarray, right: np.ndarray, radius: float) -> int:
    """Choose how many leading dimensions to screen on, estimating the cost from sampled pairs.

    Distance on a subset of dimensions is a lower bound on the full distance, so the choice affects
    only speed. Leading dimensions are used because scores are ordered by decreasing variance.
    """
    rng = np.random.default_rng(0)
    offsets = rng.choice(left, _SAMPLE_PAIRS) - rng.choice(right, _SAMPLE_PAIRS)
    pass_rates = np.mean(np.cumsum(offsets**2, axis=1) <= radius**2, axis=0)
    dim = left.shape[1]
    costs = np.arange(1, dim + 1) + pass_rates * _EXACT_CHECK_COST * dim
    return int(costs.argmin()) + 1 if costs.min() < dim else dim


def _approximate_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[_ApproxDistances]:
    """Yield squared distances in float32 (twice as fast), or float64 if they could overflow."""
    left, right = _centred(left, right)
    sq_norms = squared_lengths(left)
    fits_float32 = (
        max(sq_norms.max(), squared_lengths(right).max()) < _MAX_SINGLE_PRECISION
    )
    for block, sq_dists in _squared_distances_by_matmul(
        left, right, np.float32 if fits_float32 else np.float64
    ):
        yield _ApproxDistances(block.start, sq_dists, sq_norms[block], left.shape[1])


def _centred(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre both blocks on a sample median, since dot product error grows with vector norms."""
    origin = np.median(right[:: 1 + len(right) // 16], axis=0)
    return left - origin, right - origin


def _squared_distances_by_matmul(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> Iterator[tuple[slice, np.ndarray]]:
    """Compute ``|a|^2 - 2ab + |b|^2`` as a matrix product, with two extra columns for the norms."""
    ones = np.ones((len(right), 1))
    sq_norms = squared_lengths(right)[:, None]
    right = np.hstack([right, ones, sq_norms], dtype=dtype)
    for block in _row_blocks(len(left), len(right)):
        rows = left[block]
        ones = np.ones((len(rows), 1))
        sq_norms = squared_lengths(rows)[:, None]
        yield block, np.hstack([-2 * rows, sq_norms, ones], dtype=dtype) @ right.T


def _row_blocks(num_rows: int, row_length: int) -> Iterator[slice]:
    """Split ``num_rows`` into slices that keep temporary matrices small but BLAS efficient."""
    step = max(_MIN_BLOCK_ROWS, _BLOCK_VALUES // max(1, row_length))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _kth_smallest_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's ``k``-th smallest value, using column group minima."""
    group_size = max(1, values.shape[1] // (16 * k))
    num_groups = values.shape[1] // group_size
    minima = (
        values[:, : group_size * num_groups]
        .reshape(len(values), group_size, num_groups)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def _indices_within_limits(
    values: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of values at or below their row's limit."""
    mask = values <= limits.astype(values.dtype)[:, None]
    # Several times faster than np.nonzero on the matrix.
    return np.divmod(np.flatnonzero(mask), values.shape[1])


def _first_k_occurrences(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return indices of each vector's first ``k`` occurrences; later ones cannot be in a top k."""
    if np.unique_counts(squared_lengths(vectors)).counts.max() <= k:
        return np.arange(len(vectors))
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique_inverse(row_bytes).inverse_indices
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_ranks_within_groups(group_ids[order]) < k])


def _ranks_within_groups(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
