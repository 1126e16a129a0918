"""Reduce feature vectors with PCA, then export and audit the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators.features import valid_vectors, widen_vector
from pixelfold.operators.listings import file_size_report
from pixelfold.operators.pca import (
    DEFAULT_NUM_COMPONENTS,
    PCAModel,
    fit_pca,
    project_pca,
)
from pixelfold.operators.quality import audit_scores
from pixelfold.operators.sampling import (
    DEFAULT_PER_LABEL,
    estimate_sample_bytes,
    stratified_sample,
)
from pixelfold.operators.scaling import InsufficientDataError
from pixelfold.plans.resumable import open_feature_table, is_incomplete
from pixelfold.runtime.frames import cached, combine_summaries
from pixelfold.runtime.storage import require_disjoint_locations
from pixelfold.sources.export import list_data_files, write_features
from pixelfold.sources.tables import FEATURE_DIM, scan_parquet


def build_score_table(features: DataFrame, model: PCAModel) -> DataFrame:
    """Project valid batch or streaming rows to ``path, label, pca_0, pca_1, ...``."""
    return widen_vector(project_pca(features, model), "scores", model.k)


def reduce_features(
    features: DataFrame,
    output: str,
    per_label: int = DEFAULT_PER_LABEL,
    k: int = DEFAULT_NUM_COMPONENTS,
    dim: int = FEATURE_DIM,
    target_files: str | int | None = None,
) -> PCAModel:
    """Fit PCA on a stratified sample of a feature table and export the sample's scores.

    Invalid rows count toward the per-label limit, as corrupt images do in the end-to-end pipeline.
    """
    sample = stratified_sample(features, per_label).select("path", "label", "features")
    with cached(sample, estimate_sample_bytes(features, per_label, dim)):
        model = fit_pca(sample, k, dim)
        write_features(build_score_table(sample, model), output, target_files)
    return model


def project_stored_features(
    spark: SparkSession,
    features_location: str,
    model_location: str,
    output: str,
    target_files: str | int | None = None,
) -> None:
    """Apply a saved PCA model to a stored feature table and export the scores.

    The existing export is left intact if the table is incomplete or has no valid vectors of the
    model's input dimension.
    """
    require_disjoint_locations(
        spark,
        written={"output": output},
        read={"features": features_location, "model": model_location},
    )
    features = open_feature_table(spark, features_location).required().read()
    if is_incomplete(spark, features_location):
        raise ValueError(
            f"The embedding into {features_location} was stopped and has to be resumed first"
        )
    model = PCAModel.load(spark, model_location)
    if valid_vectors(features, model.dim).isEmpty():
        raise InsufficientDataError(
            f"The table at {features_location} holds no features of width {model.dim}"
        )
    write_features(build_score_table(features, model), output, target_files)


def audit_export(spark: SparkSession, output: str) -> DataFrame:
    """Read an export back from storage and compute data quality and file size metrics.

    Returns one row: the columns of :func:`~pixelfold.operators.quality.audit_scores`, followed by
    ``files, total_mib, avg_mib, min_mib, max_mib``.
    """
    file_sizes = file_size_report(list_data_files(spark, output)).drop("dataset")
    return combine_summaries(audit_scores(scan_parquet(spark, output)), file_sizes)
