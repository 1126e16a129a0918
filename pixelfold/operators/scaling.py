"""Scale each feature dimension to unit variance so that none dominates the principal components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    posexplode,
    stddev_samp,
    when,
    zip_with,
)

from pixelfold.functions.vectors import double_array
from pixelfold.operators.features import drop_invalid, valid_vectors
from pixelfold.sources.tables import FEATURE_DIM


class InsufficientDataError(ValueError):
    """Raised when there is not enough valid data for the requested fit."""


def get_feature_dim(features: DataFrame) -> int:
    """Return the length of the feature vectors, which is the same for every image."""
    first_row = (
        drop_invalid(features).select(array_size("features").alias("dim")).first()
    )
    if first_row is None:
        raise InsufficientDataError("None of the images could be decoded")
    return first_row.dim


@dataclass(frozen=True)
class Scaler:
    """Mean and sample standard deviation of each dimension over ``row_count`` rows."""

    row_count: int
    mean: np.ndarray
    std: np.ndarray

    @property
    def factors(self) -> np.ndarray:
        """Per-dimension scale factors: ``1 / std``, or 0 for constant dimensions."""
        return np.divide(1.0, self.std, out=np.zeros_like(self.std), where=self.std > 0)


def dimension_stats(
    df: DataFrame, dim: int = FEATURE_DIM, column: str = "features"
) -> DataFrame:
    """Compute per-dimension statistics over the valid rows of a batch or streaming DataFrame.

    Returns ``dim, row_count, mean_value, std, min_value, max_value, zero_share, is_constant``.
    Exploded values are aggregated map-side, so each task shuffles only one row per dimension.
    """
    exploded = valid_vectors(df, dim, column).select(
        posexplode(column).alias("dim", "value")
    )
    value = col("value").cast("double")
    # Merging partial variances adds rounding error, so detect constant dimensions by min == max.
    is_constant = F.min(value) == F.max(value)
    return exploded.groupBy("dim").agg(
        count("*").alias("row_count"),
        avg(value).alias("mean_value"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (count_if(value == 0) / count("*")).alias("zero_share"),
        is_constant.alias("is_constant"),
    )


def fit_scaler(
    df: DataFrame, dim: int = FEATURE_DIM, column: str = "features"
) -> Scaler:
    """Fit the scaler on all valid rows, regardless of label."""
    stats = dimension_stats(df, dim, column).select(
        "dim", "row_count", "mean_value", "std"
    )
    table = stats.toArrow().sort_by("dim")
    if table.num_rows == 0:
        raise InsufficientDataError(
            f"No row holds {dim} finite values to fit a scaler on"
        )
    return Scaler(
        table["row_count"][0].as_py(),
        table["mean_value"].to_numpy(),
        table["std"].to_numpy(),
    )


def scale_features(
    df: DataFrame, scaler: Scaler, column: str = "features"
) -> DataFrame:
    """Filter to valid rows and add ``scaled_features``, without centering, so zeros stay zero."""
    scaled = zip_with(
        column, double_array(scaler.factors), lambda value, factor: value * factor
    )
    return valid_vectors(df, len(scaler.std), column).withColumn(
        "scaled_features", scaled
    )
