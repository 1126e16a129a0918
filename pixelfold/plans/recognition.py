"""Jobs for building and querying a similarity search gallery and training an image classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixelfold.analysis.classification import fit_feature_classifier
from pixelfold.analysis.search import Ranking, search_collection
from pixelfold.operators.inference import embed_images
from pixelfold.operators.pca import (
    DEFAULT_NUM_COMPONENTS,
    PCAModel,
    fit_pca,
    project_pca,
)
from pixelfold.operators.sampling import DEFAULT_PER_LABEL, stratified_sample
from pixelfold.operators.scaling import get_feature_dim
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.storage import child
from pixelfold.sources.network import Network
from pixelfold.sources.tables import scan_parquet

_GALLERY_SCHEMA = "path string, label string, vector array<double>"


def build_gallery(
    images: DataFrame,
    network: Network,
    location: str,
    per_label: int = DEFAULT_PER_LABEL,
    k: int = DEFAULT_NUM_COMPONENTS,
) -> None:
    """Fit PCA on a stratified sample and write the scores of all valid images.

    The model is saved last, inside the directory that the scores overwrite, so an interrupted
    build cannot be searched.
    """
    features = materialize_to_parquet(embed_images(images, network), "features")
    model = fit_pca(
        stratified_sample(features, per_label), k, get_feature_dim(features)
    )
    project_pca(features, model, output="vector").write.mode("overwrite").parquet(
        location
    )
    model.save(images.sparkSession, _get_model_location(location))


def search_gallery(
    query_images: DataFrame, key: str, network: Network, location: str, top_k: int = 10
) -> DataFrame:
    """Find the exact nearest neighbours of each query image in the gallery.

    ``query_images`` must have ``content`` and a unique column named by ``key``. Returns that column
    followed by ``rank, path, label, distance``. Corrupt query images produce no matches.
    """
    spark = query_images.sparkSession
    model = PCAModel.load(spark, _get_model_location(location))
    features = embed_images(query_images.select(key, "content"), network)
    probes = materialize_to_parquet(
        project_pca(features, model, output="vector"), "probes"
    )
    gallery = scan_parquet(spark, location, schema=_GALLERY_SCHEMA)
    matches = search_collection(
        probes, gallery, Ranking(top_k, key, "path", decimals=6)
    )
    return matches.select(key, "rank", "path", "label", "distance")


def train_recogniser(
    images: DataFrame, network: Network, location: str, k: int = DEFAULT_NUM_COMPONENTS
) -> None:
    """Fit a scaler, PCA and classifier on all valid labelled images and save them as one model."""
    features = materialize_to_parquet(embed_images(images, network), "features")
    fit_feature_classifier(features, k, get_feature_dim(features)).save(location)


def _get_model_location(gallery_location: str) -> str:
    return child(gallery_location, "_model", "components")
