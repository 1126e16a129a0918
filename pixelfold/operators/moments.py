"""First and second moments of vectors: sufficient statistics for scaling, PCA and correlation."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelfold.functions.matrices import SLICE_VALUES, iter_slices, to_matrix
from pixelfold.operators.scaling import Scaler
from pixelfold.runtime.partials import aggregate_batches
from pixelfold.runtime.session import limit_arrow_batch_size

# Target input size per task, raised to at least _MIN_REDUCTION times its partial aggregate's size.
TASK_BYTES = 64 << 20
_MIN_REDUCTION = 8

# Number of scatter matrix rows updated at a time during a merge.
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class Moments:
    """Count, mean, min, max and centred scatter matrix; size depends only on the vector dimension.

    Adding two instances gives the moments of their combined rows (Chan, Golub and LeVeque, 1979).
    Each is centred on its own mean, which avoids precision loss for data far from the origin.
    """

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of the rows of a matrix."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        return cls(
            len(rows), mean, rows.min(axis=0), rows.max(axis=0), centred.T @ centred
        )

    def __add__(self, other: Moments) -> Moments:
        return replace(self, scatter=self.scatter.copy()).absorb(other)

    def absorb(self, other: Moments) -> Moments:
        """Merge moments, updating ``scatter`` in place to avoid a copy. Invalidates ``self``."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = self.scatter
        weighted_delta = delta * (self.count * other.count / count)
        for start in range(0, len(delta), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            scatter[block] += np.outer(delta[block], weighted_delta)
        scatter += other.scatter
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            scatter,
        )

    def __getstate__(self) -> dict:
        """Serialize only the lower triangle of the symmetric matrix to reduce data transfer."""
        return vars(self) | {
            "scatter": self.scatter[np.tri(len(self.mean), dtype=bool)]
        }

    def __setstate__(self, state: dict) -> None:
        lower_mask = np.tri(len(state["mean"]), dtype=bool)
        scatter = np.empty(lower_mask.shape)
        scatter[lower_mask] = scatter.T[lower_mask] = state["scatter"]
        vars(self).update(state, scatter=scatter)

    def to_matrices(self) -> dict[str, np.ndarray | float]:
        """Convert the moments to named matrices for storage."""
        return dict(vars(self))

    @classmethod
    def from_matrices(cls, matrices: dict[str, np.ndarray]) -> Moments:
        """Reconstruct moments from matrices loaded from storage."""
        mean, low, high = (matrices[name][0] for name in ("mean", "low", "high"))
        return cls(int(matrices["count"].item()), mean, low, high, matrices["scatter"])

    @property
    def scaler(self) -> Scaler:
        """The scaler derived from these moments."""
        std = np.sqrt(self.scatter.diagonal() / max(1, self.count - 1))
        return Scaler(self.count, self.mean, np.where(self.low == self.high, 0.0, std))

    def scaled_covariance(self, scaler: Scaler | None = None) -> np.ndarray:
        """Return the scaled sample covariance; the default scaler gives the correlation matrix."""
        factors = (scaler or self.scaler).factors
        return self.scatter * np.outer(factors, factors / max(1, self.count - 1))


def estimate_moments_bytes(dim: int) -> int:
    """Estimate the serialized size of the moments of ``dim``-dimensional vectors."""
    return 4 * dim * (dim + 7)


def compute_moments(
    df: DataFrame, dim: int, column: str = "features"
) -> Moments | None:
    """Compute the moments of a column of valid vectors in one pass; return None for empty input."""

    def summarize_batch(batch: pa.RecordBatch) -> Moments:
        # Each slice allocates a scatter matrix, so slices smaller than that would save no memory.
        slices = iter_slices(batch[column], dim**2 + SLICE_VALUES)
        return reduce(
            Moments.absorb, (Moments.of(to_matrix(vectors)) for vectors in slices)
        )

    limit_arrow_batch_size(df.sparkSession)
    return aggregate_batches(
        df.select(column),
        summarize_batch,
        Moments.absorb,
        estimate_moments_bytes(dim),
        task_bytes=max(TASK_BYTES, _MIN_REDUCTION * estimate_moments_bytes(dim)),
    )
