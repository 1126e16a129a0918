"""PCA reports: explained variance, reconstruction error, drift, and choice of k and sample size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, explode, greatest, least, lit

from pixelfold.functions.matrices import to_matrix, to_vectors
from pixelfold.operators.features import valid_vectors
from pixelfold.operators.moments import Moments, compute_moments
from pixelfold.operators.pca import (
    DEFAULT_NUM_COMPONENTS,
    PCAModel,
    fit_pca,
    pca_from_moments,
    require_nonzero_variance,
)
from pixelfold.operators.sampling import estimate_sample_bytes, stratified_sample
from pixelfold.runtime.bounded import broadcast_model
from pixelfold.runtime.frames import cached, create_local_df
from pixelfold.runtime.shipping import ship_package
from pixelfold.sources.tables import FEATURE_DIM

# Component variances below this threshold are treated as rounding noise.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def feasible_k(
    df: DataFrame, k_values: Sequence[int], dim: int = FEATURE_DIM
) -> DataFrame:
    """Report how many components a fit would produce for each requested ``k``."""
    count_df = valid_vectors(df, dim).agg(count("*").alias("row_count"))
    requested_df = count_df.select(
        explode(lit(list(k_values))).alias("requested_k"),
        "row_count",
        lit(dim).alias("dim"),
    )
    capped_k = least("requested_k", "dim", col("row_count") - 1)
    return requested_df.withColumn(
        "effective_k", greatest(lit(1), capped_k).cast("int")
    )


def component_table(spark: SparkSession, model: PCAModel) -> DataFrame:
    """Return the model as a DataFrame of ``component, variance, loadings``."""
    return create_local_df(
        spark,
        "component int, variance double, loadings array<double>",
        range(model.k),
        model.variances,
        to_vectors(model.components),
    )


def explained_variance(spark: SparkSession, model: PCAModel) -> DataFrame:
    """Return ``component, row_count, eigenvalue, ratio, cumulative``, zeroing rounding noise."""
    ratios = _zero_below(model.ratios, 1e-12)
    return create_local_df(
        spark,
        "component int, row_count bigint, eigenvalue double, ratio double, cumulative double",
        range(model.k),
        [model.scaler.row_count] * model.k,
        _zero_below(model.variances, _ZERO_VARIANCE_TOLERANCE),
        ratios,
        ratios.cumsum(),
    )


def choose_k_for_variance(
    df: DataFrame, target_percents: Sequence[int], dim: int = FEATURE_DIM
) -> DataFrame:
    """Find the smallest ``k`` that meets each explained variance target, and the ratio achieved."""
    moments = compute_moments(valid_vectors(df, dim), dim)
    require_nonzero_variance(moments and moments.scaler)
    cum_variance = np.maximum(np.linalg.eigvalsh(moments.scaled_covariance()), 0.0)[
        ::-1
    ].cumsum()
    ratios = cum_variance / cum_variance[-1]
    cutoffs = np.searchsorted(ratios, np.asarray(target_percents) / 100)
    schema = "target_percent int, k int, explained double"
    return create_local_df(
        df.sparkSession, schema, target_percents, cutoffs + 1, ratios[cutoffs]
    )


def reconstruction_error(df: DataFrame, model: PCAModel) -> DataFrame:
    """Filter to valid rows and replace their features with the PCA reconstruction error.

    ``total_sq`` is the scaled row's squared distance from the mean, and ``residual_sq`` is the part
    the components do not explain. A large residual indicates an outlier from the training data.
    """
    ship_package(df.sparkSession)
    model_bc = broadcast_model(df.sparkSession, model, model.components.nbytes)

    @arrow_udf("struct<total_sq:double,residual_sq:double>")
    def compute_errors(features: pa.Array) -> pa.Array:
        scaler = model_bc.value.scaler
        components = model_bc.value.components
        deviations = to_matrix(features) - scaler.mean
        deviations *= scaler.factors
        total = np.einsum("ij,ij->i", deviations, deviations)
        deviations -= deviations @ components.T @ components
        residual = np.einsum("ij,ij->i", deviations, deviations)
        return pa.StructArray.from_arrays(
            [_zero_below(total, 1e-6), _zero_below(residual, 1e-6)],
            ["total_sq", "residual_sq"],
        )

    errors_df = valid_vectors(df, model.dim).withColumn(
        "features", compute_errors("features")
    )
    return errors_df.select("*", "features.*").drop("features")


def sample_size_sweep(
    df: DataFrame,
    sizes: Sequence[int],
    k: int = DEFAULT_NUM_COMPONENTS,
    dim: int = FEATURE_DIM,
) -> DataFrame:
    """Fit PCA on stratified samples of several sizes and evaluate each model on the full dataset.

    Returns ``per_label, sampled, fitted, k, explained_sample, explained_all``. The samples are
    nested, so only the largest is drawn. Score variances are derived from the full dataset's
    moments, so one pass is enough to evaluate every model.
    """
    all_moments = compute_moments(valid_vectors(df, dim), dim)
    ranked_df = stratified_sample(df, max(sizes), rank="place")
    rows = []
    expected_bytes = estimate_sample_bytes(df, max(sizes), dim)
    with cached(
        ranked_df.select("place", "features"), expected_bytes
    ) as largest_sample:
        for size in sorted(sizes):
            sample = largest_sample.filter(col("place") <= size)
            model = fit_pca(sample, k, dim)
            explained_ratios = model.ratios.sum(), _explained_variance_ratio(
                model, all_moments
            )
            rows.append(
                (
                    size,
                    sample.count(),
                    model.scaler.row_count,
                    model.k,
                    *explained_ratios,
                )
            )
    schema = (
        "per_label int, sampled bigint, fitted bigint, k int,"
        " explained_sample double, explained_all double"
    )
    return create_local_df(df.sparkSession, schema, *zip(*rows))


def model_drift(
    model: PCAModel,
    old_df: DataFrame,
    new_df: DataFrame,
    k: int = DEFAULT_NUM_COMPONENTS,
) -> DataFrame:
    """Measure feature drift in ``new_df`` relative to ``old_df``, which ``model`` was fitted on.

    Returns one row per component. ``mean_shift`` is the change in mean score, in old standard
    deviations, and ``variance_ratio`` is the new variance divided by the old; both are null with
    fewer than two new rows. ``refit_component`` is the closest match among ``k`` components fitted
    on all rows, and ``refit_correlation`` is their absolute correlation. All metrics are derived
    from the moments of the two DataFrames, so each is scanned once.
    """
    old_moments, new_moments = (
        compute_moments(valid_vectors(df, model.dim), model.dim)
        for df in (old_df, new_df)
    )
    require_nonzero_variance(old_moments and old_moments.scaler)
    all_moments = old_moments + new_moments if new_moments else old_moments
    old_weights, refit_weights = (
        pca.weights[:, pca.variances >= _ZERO_VARIANCE_TOLERANCE]
        for pca in (model, pca_from_moments(all_moments, k))
    )

    def get_variances(weights: np.ndarray, moments: Moments) -> np.ndarray:
        return (weights * (moments.scatter @ weights)).sum(axis=0) / (moments.count - 1)

    shifts = ratios = [None] * old_weights.shape[1]
    if new_moments and new_moments.count > 1:
        shifts = (
            (new_moments.mean - old_moments.mean)
            @ old_weights
            / np.sqrt(get_variances(old_weights, old_moments))
        )
        ratios = get_variances(old_weights, new_moments) / get_variances(
            old_weights, old_moments
        )
    std_products = np.sqrt(
        np.outer(
            get_variances(old_weights, all_moments),
            get_variances(refit_weights, all_moments),
        )
    )
    correlations = (
        np.abs(old_weights.T @ all_moments.scatter @ refit_weights)
        / (all_moments.count - 1)
        / std_products
    )
    best_matches = correlations.round(12).argmax(axis=1)
    schema = (
        "component int, mean_shift double, variance_ratio double,"
        " refit_component int, refit_correlation double"
    )
    columns = (
        range(len(best_matches)),
        shifts,
        ratios,
        best_matches,
        correlations.max(axis=1).clip(max=1.0),
    )
    return create_local_df(old_df.sparkSession, schema, *columns)


def _explained_variance_ratio(model: PCAModel, moments: Moments) -> float:
    """Return the fraction of variance in ``moments`` that the model explains, using its scaler."""
    covariance = moments.scaled_covariance(model.scaler)
    return (
        np.trace(model.components @ covariance @ model.components.T)
        / covariance.trace()
    )


def _zero_below(values: np.ndarray, threshold: float) -> np.ndarray:
    return np.where(values < threshold, 0.0, values)
