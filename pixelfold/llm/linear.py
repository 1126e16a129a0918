"""Sparse matrices and an L-BFGS optimiser for fitting a linear model on a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelfold.llm.arrays import (
    counts_to_offsets,
    list_array,
    counts_to_row_indices,
    slice_by_budget,
)

SPARSE_TYPE = "struct<columns:array<int>,values:array<float>>"

_LBFGS_HISTORY_SIZE = 12
_BLOCK_ENTRIES = 1 << 15


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``size`` rows in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from an Arrow column of ``SPARSE_TYPE``."""
        columns, values = vectors.flatten()
        rows = counts_to_row_indices(pc.list_value_length(columns).to_numpy())
        return cls(
            len(vectors),
            rows,
            *(pc.list_flatten(x).to_numpy() for x in (columns, values)),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of ``SPARSE_TYPE``."""
        offsets = np.searchsorted(self.rows, np.arange(self.size + 1))
        columns = list_array(self.columns.astype(np.int32), offsets)
        values = list_array(self.values.astype(np.float32), offsets)
        return pa.StructArray.from_arrays([columns, values], ["columns", "values"])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the weight vector."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.size)

    def gradient(self, score_gradients: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute the loss gradient with respect to the weights from per-row score gradients."""
        return np.bincount(
            self.columns, score_gradients[self.rows] * self.values, num_columns
        )


class RowBlocks:
    """A large sparse matrix with no empty rows, stored as CSR blocks that fit in a core's cache."""

    def __init__(self) -> None:
        self._size = 0
        self._blocks: list[tuple[slice, np.ndarray, np.ndarray, np.ndarray]] = []

    def extend(self, vectors: pa.ChunkedArray) -> None:
        """Append rows from an Arrow column of ``SPARSE_TYPE``."""
        fields = vectors.flatten()
        counts = pc.list_value_length(fields[0]).to_numpy()
        for block in slice_by_budget(counts, _BLOCK_ENTRIES):
            rows = slice(self._size + block.start, self._size + block.stop)
            columns, values = (
                pc.list_flatten(x[block]).to_numpy().copy() for x in fields
            )
            self._blocks.append(
                (rows, counts_to_offsets(counts[block]), columns, values)
            )
        self._size += len(counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the weight vector."""
        scores = np.empty(self._size)
        for rows, offsets, columns, values in self._blocks:
            scores[rows] = np.add.reduceat(weights.take(columns) * values, offsets[:-1])
        return scores

    def least(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank among the columns present in each row."""
        min_ranks = np.empty(self._size, ranks.dtype)
        for rows, offsets, columns, _ in self._blocks:
            min_ranks[rows] = np.minimum.reduceat(ranks.take(columns), offsets[:-1])
        return min_ranks

    def totals(
        self, row_weights: np.ndarray, num_columns: int, power: int = 0
    ) -> np.ndarray:
        """Sum ``row_weights[row] * value**power`` over the stored entries of each column."""
        totals = np.zeros(num_columns)
        for rows, offsets, columns, values in self._blocks:
            np.add.at(
                totals,
                columns,
                np.repeat(row_weights[rows], np.diff(offsets)) * values**power,
            )
        return totals


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS until a step reduces the loss by at most ``tolerance * max(loss, 1)``.

    ``objective`` must return a non-negative loss and its gradient.
    """
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = -_newton_step(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(loss, 1.0):
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
