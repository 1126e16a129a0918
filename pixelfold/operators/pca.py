"""Principal component analysis (PCA) of scaled feature vectors.

Executors aggregate rows into moments with BLAS, so one pass fits both the scaler and components.
Only the covariance matrix, whose size is independent of the row count, is decomposed on the driver.
"""

import logging
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelfold.functions.matrices import mapped_vectors, to_matrix
from pixelfold.operators.features import valid_vectors
from pixelfold.operators.moments import Moments, compute_moments
from pixelfold.operators.scaling import InsufficientDataError, Scaler, fit_scaler
from pixelfold.runtime.bounded import broadcast_model
from pixelfold.runtime.frames import cached
from pixelfold.runtime.partials import aggregate_batches
from pixelfold.runtime.partitioning import repartition_if_small
from pixelfold.runtime.storage import SPARK_ERRORS, format_spark_error
from pixelfold.sources.models import load_matrices, save_matrices
from pixelfold.sources.tables import FEATURE_DIM

log = logging.getLogger(__name__)

DEFAULT_NUM_COMPONENTS = 128

# Each task in an exact fit holds a few covariance matrices, which take 2 GB each at this dimension.
MAX_EXACT_DIM = 16384

_ROUNDING_TOLERANCE = 1e-12


class ConvergenceError(ValueError):
    """Raised when an iterative fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class PCAModel:
    """A scaler, unit-norm ``components`` (one per row) and the scaled variance each explains."""

    scaler: Scaler
    components: np.ndarray
    variances: np.ndarray

    @property
    def k(self) -> int:
        """The number of fitted components, which may be fewer than requested."""
        return len(self.components)

    @property
    def dim(self) -> int:
        """The dimension of the feature vectors."""
        return len(self.scaler.std)

    @property
    def ratios(self) -> np.ndarray:
        """The explained variance ratios; each non-constant feature adds 1 to the total variance."""
        return self.variances / np.count_nonzero(self.scaler.std)

    @property
    def weights(self) -> np.ndarray:
        """The ``dim`` by ``k`` matrix that scales and projects raw features in one product."""
        return (self.components * self.scaler.factors).T

    def to_matrices(self) -> dict[str, np.ndarray | float]:
        """Convert the model to named matrices, to store on its own or within a larger model."""
        return vars(self.scaler) | {
            "components": self.components,
            "variances": self.variances,
        }

    @classmethod
    def from_matrices(cls, matrices: dict[str, np.ndarray]) -> Self:
        """Reconstruct a model from matrices loaded from storage."""
        scaler = Scaler(
            int(matrices["row_count"].item()), matrices["mean"][0], matrices["std"][0]
        )
        return cls(scaler, matrices["components"], matrices["variances"][0])

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the scaler and components so new images can be projected into the same space."""
        save_matrices(spark, location, **self.to_matrices())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls.from_matrices(load_matrices(spark, location))


def effective_k(k: int, dim: int, row_count: int) -> int:
    """Clamp the requested number of components to what the data supports, with a minimum of 1."""
    return max(1, min(k, dim, row_count - 1))


def fit_pca(
    df: DataFrame,
    k: int = DEFAULT_NUM_COMPONENTS,
    dim: int = FEATURE_DIM,
    column: str = "features",
) -> PCAModel:
    """Fit a scaler and an exact PCA with up to ``k`` components on the valid rows.

    A failed fit is retried with progressively fewer components. Each retry rescans the input.
    """
    if dim > MAX_EXACT_DIM:
        raise ValueError(
            f"The covariance matrix of {dim} features takes {8 * dim**2 >> 20} MiB, which is too"
            " much for an exact fit; choose the randomized method"
        )

    def fit(candidate_k: int) -> PCAModel:
        return _fit_exact(
            compute_moments(valid_vectors(df, dim, column), dim, column), candidate_k
        )

    return _fit_with_fallback(fit, k, dim)


def pca_from_moments(
    moments: Moments | None, k: int = DEFAULT_NUM_COMPONENTS
) -> PCAModel:
    """Fit a PCA model from precomputed moments."""
    dim = len(require_nonzero_variance(moments and moments.scaler).std)
    return _fit_with_fallback(
        lambda candidate_k: _fit_exact(moments, candidate_k),
        k,
        min(dim, moments.count - 1),
    )


def fit_approx_pca(
    df: DataFrame,
    k: int = DEFAULT_NUM_COMPONENTS,
    dim: int = FEATURE_DIM,
    column: str = "features",
    tolerance: float = 0.005,
    max_passes: int = 200,
    seed: int = 0,
) -> PCAModel:
    """Fit an approximate PCA model without materializing the covariance matrix.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass multiplies a
    block of about ``2 * k`` directions by the covariance, until the estimated remaining relative
    gain in explained variance is below ``tolerance``. Variances are exact for the directions found.
    Raises :class:`ConvergenceError` if the fit does not converge within ``max_passes``.
    """

    def fit(candidate_k: int) -> PCAModel:
        product = np.random.default_rng(seed).standard_normal(
            (dim, min(dim, 2 * candidate_k + 16))
        )
        variance_history = []
        for _ in range(max_passes):
            basis = np.linalg.qr(product).Q
            product = _covariance_times(cached_df, scaler, basis)
            variances, rotation = np.linalg.eigh(basis.T @ product)
            model = _model_from_eigenpairs(
                scaler, variances, basis @ rotation, candidate_k
            )
            variance_history.append(model.variances.cumsum())
            if _has_converged(variance_history, tolerance):
                return model
        raise ConvergenceError(
            f"The components were still improving after {max_passes} passes"
        )

    valid_df = valid_vectors(df, dim, column).select(col(column).alias("vector"))
    with cached(repartition_if_small(valid_df)) as cached_df:
        scaler = require_nonzero_variance(fit_scaler(cached_df, dim, "vector"))
        return _fit_with_fallback(fit, k, min(dim, scaler.row_count - 1))


# Fit methods that can be selected by name.
FIT_METHODS = {"exact": fit_pca, "randomized": fit_approx_pca}


def project_pca(
    df: DataFrame, model: PCAModel, column: str = "features", output: str = "scores"
) -> DataFrame:
    """Filter to valid rows and replace their features with component scores.

    As in Spark ML, the mean is not subtracted, so the scores are not zero-centred.
    """
    return multiply_vectors(
        valid_vectors(df, model.dim, column), model.weights, column, output
    )


def multiply_vectors(
    df: DataFrame, matrix: np.ndarray, column: str, output: str
) -> DataFrame:
    """Multiply a column of valid vectors by ``matrix`` and rename it to ``output``."""
    matrix_bc = broadcast_model(df.sparkSession, matrix, matrix.nbytes)
    product = mapped_vectors(
        df.sparkSession, column, lambda vectors: vectors @ matrix_bc.value
    )
    return df.withColumn(column, product).withColumnRenamed(column, output)


def require_nonzero_variance(scaler: Scaler | None) -> Scaler:
    """Return the scaler, or raise if it has fewer than two rows or only constant features."""
    if scaler is None or scaler.row_count < 2:
        raise InsufficientDataError("Principal components need at least two valid rows")
    if not scaler.std.any():
        raise InsufficientDataError(
            "Principal components need features that vary, but all rows are equal"
        )
    return scaler


def fallback_k_values(k: int) -> Iterator[int]:
    """Yield component counts from ``k`` down, each a quarter smaller (at least 1, at most 16)."""
    while k >= 1:
        yield k
        k -= max(1, min(16, k // 4))


def _fit_with_fallback(fit: Callable[[int], PCAModel], k: int, max_k: int) -> PCAModel:
    for candidate_k in fallback_k_values(max(1, min(k, max_k))):
        try:
            model = fit(candidate_k)
        except (np.linalg.LinAlgError, MemoryError, *SPARK_ERRORS) as error:
            log.warning(
                "Fitting %d components failed: %s",
                candidate_k,
                format_spark_error(error),
            )
            last_error = error
        else:
            level, row_count = (
                logging.INFO if model.k == k else logging.WARNING
            ), model.scaler.row_count
            log.log(
                level, "Fitted %d of %d components on %d rows", model.k, k, row_count
            )
            return model
    raise last_error


def _fit_exact(moments: Moments | None, k: int) -> PCAModel:
    scaler = require_nonzero_variance(moments and moments.scaler)
    k = effective_k(k, len(scaler.std), scaler.row_count)
    return _model_from_eigenpairs(
        scaler, *np.linalg.eigh(moments.scaled_covariance()), k
    )


def _model_from_eigenpairs(
    scaler: Scaler, variances: np.ndarray, eigenvectors: np.ndarray, k: int
) -> PCAModel:
    """Build a model from the top ``k`` eigenpairs, given in ascending eigenvalue order.

    An eigenvector's sign is arbitrary. Making its largest loading positive keeps runs comparable.
    """
    components = eigenvectors.T[::-1][:k].copy()
    if not np.isfinite(components).all():
        raise np.linalg.LinAlgError("The components are not finite")
    components *= np.sign(components[np.arange(k), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    components[np.abs(components) < _ROUNDING_TOLERANCE] = 0.0
    return PCAModel(scaler, components, np.maximum(variances[::-1][:k], 0.0))


def _has_converged(variance_history: list[np.ndarray], tolerance: float) -> bool:
    """Check convergence by extrapolating the last two variance gains as a geometric series."""
    if len(variance_history) < 3:
        return False
    prev_gain, gain = np.abs(
        np.diff(variance_history[-3:], axis=0) / variance_history[-1]
    ).max(axis=1)
    return gain < _ROUNDING_TOLERANCE or gain**2 <= tolerance * (prev_gain - gain)


def _covariance_times(rows: DataFrame, scaler: Scaler, basis: np.ndarray) -> np.ndarray:
    """Multiply the scaled rows' covariance by ``basis`` in one pass."""
    basis_bc = broadcast_model(rows.sparkSession, basis, basis.nbytes)

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch["vector"]) - scaler.mean
        centred *= scaler.factors
        return centred.T @ (centred @ basis_bc.value)

    try:
        total = aggregate_batches(rows, summarize_batch, operator.add, basis.nbytes)
    finally:
        basis_bc.unpersist()
    return total / (scaler.row_count - 1)
