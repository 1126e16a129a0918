"""PCA queries over the image feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from pixelfold.analysis.classification import split_held_out
from pixelfold.operators import pca, pca_reports
from pixelfold.operators.features import components_to_array
from pixelfold.operators.sampling import flag_sampled, stratified_sample
from pixelfold.plans import reduction
from pixelfold.queries.sql_fragments import VALID_FEATURES
from pixelfold.runtime.scratch import new_scratch_location
from pixelfold.sources.tables import (
    read_table,
    scan_parquet,
    score_schema,
    with_data_file,
)


def feasible_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective component count for several requested k, in and out of range."""
    return pca_reports.feasible_k(_read_features(spark, data_dir), [0, 128, 256, 2000])


FEASIBLE_K_SQL = f"""
SELECT *, greatest(1, least(requested_k, dim, row_count - 1))::INT AS effective_k
FROM (
    SELECT unnest([0, 128, 256, 2000]) AS requested_k, count(*) AS row_count, 1280 AS dim
    FROM {VALID_FEATURES}
)
"""


def fit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA and return the loadings as ``component, dim, loading``."""
    components = pca_reports.component_table(
        spark, pca.fit_pca(_read_features(spark, data_dir))
    )
    return components.select(
        "component", posexplode("loadings").alias("dim", "loading")
    )


def approx_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate PCA without computing a covariance matrix."""
    return pca_reports.component_table(
        spark, pca.fit_approx_pca(_read_features(spark, data_dir))
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-component and cumulative explained variance ratios."""
    report = pca_reports.explained_variance(
        spark, pca.fit_pca(_read_features(spark, data_dir))
    )
    return report.select("component", "ratio", "cumulative")


def project_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on all valid rows and project each row to its ``scores``."""
    features = _read_features(spark, data_dir)
    return pca.project_pca(features, pca.fit_pca(features))


def widen_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`project_pca` scores in the wide export format, one column per component."""
    features = _read_features(spark, data_dir)
    return reduction.build_score_table(features, pca.fit_pca(features))


def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample, scale, reduce and export the features, then read the export back."""
    output_path = new_scratch_location(spark, "scores")
    model = reduction.reduce_features(
        with_data_file(_read_features(spark, data_dir)), output_path
    )
    scores = components_to_array(
        scan_parquet(spark, output_path, schema=score_schema(model.k))
    )
    return scores.select("path", "label", lit(model.k).alias("k"), "scores")


def project_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the stratified sample, save and reload the model, then project every row."""
    features = _read_features(spark, data_dir)
    model_path = new_scratch_location(spark, "model")
    pca.fit_pca(stratified_sample(with_data_file(features))).save(spark, model_path)
    projected = pca.project_pca(
        flag_sampled(features), pca.PCAModel.load(spark, model_path)
    )
    return projected.select("path", "label", "in_sample", "scores")


def choose_k_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the component counts needed for explained variance targets from 50% to 99%."""
    return pca_reports.choose_k_for_variance(
        _read_features(spark, data_dir), [50, 80, 90, 95, 99]
    )


def sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default sample size with one third of it and three times it."""
    features = with_data_file(_read_features(spark, data_dir))
    return pca_reports.sample_size_sweep(features, [15, 45, 135])


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PCA reconstruction error of each feature vector."""
    features = _read_features(spark, data_dir)
    return pca_reports.reconstruction_error(features, pca.fit_pca(features))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a saved model for drift between its training rows and the newer, held-out rows."""
    train_df, held_out_df = split_held_out(_read_features(spark, data_dir))
    model_path = new_scratch_location(spark, "model")
    pca.fit_pca(train_df).save(spark, model_path)
    return pca_reports.model_drift(
        pca.PCAModel.load(spark, model_path), train_df, held_out_df
    )


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_features")
