"""Streaming jobs for feature vectors and scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pixelfold.operators.features import valid_vectors
from pixelfold.operators.moments import Moments, compute_moments
from pixelfold.operators.pca import DEFAULT_NUM_COMPONENTS, PCAModel, pca_from_moments
from pixelfold.operators.quality import audit_by_label
from pixelfold.operators.scaling import InsufficientDataError, dimension_stats
from pixelfold.plans.reduction import build_score_table
from pixelfold.sources import models
from pixelfold.sources.tables import FEATURE_DIM
from pixelfold.sources.versioned import VersionedTable
from pixelfold.streaming.sinks import (
    append_to_parquet,
    for_each_batch,
    validate_output_checkpoint,
    upsert_totals,
)

log = logging.getLogger(__name__)


def open_scaler_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the output table of :func:`maintain_scaler`."""
    schema = "dim int, row_count bigint, mean_value double, std double"
    return VersionedTable(spark, location, schema)


def open_model_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the output table of :func:`maintain_pca`."""
    return VersionedTable(spark, location, models.MATRICES_SCHEMA)


def open_audit_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the output table of :func:`monitor_scores`."""
    schema = (
        "label string, row_count bigint, total_nans bigint, zero_vector_rows bigint"
    )
    return VersionedTable(spark, location, schema, ["label"])


def maintain_scaler(
    features: DataFrame, table: VersionedTable, checkpoint: str, dim: int = FEATURE_DIM
) -> DataStreamWriter:
    """Maintain running ``dim, row_count, mean_value, std`` statistics over all valid rows."""
    stats = dimension_stats(features, dim).select(
        "dim", "row_count", "mean_value", "std"
    )
    writer = for_each_batch(stats, lambda batch, _: table.replace(batch), checkpoint)
    return writer.outputMode("complete")


def maintain_pca(
    features: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    k: int = DEFAULT_NUM_COMPONENTS,
    dim: int = FEATURE_DIM,
) -> DataStreamWriter:
    """Incrementally fit an exact scaler and PCA on all valid rows; see :func:`load_latest_pca`.

    Each micro-batch is merged into the stored moments. The moments, model and batch ID are
    committed atomically, so a replayed batch can be detected and skipped.
    """
    validate_output_checkpoint(
        table.spark, table.location, _load_moments(table)[0], checkpoint
    )

    def refit(batch: DataFrame, batch_id: int) -> None:
        last_batch_id, stored_moments = _load_moments(table)
        if batch_id <= last_batch_id:
            return
        moments = compute_moments(batch, dim)
        if moments is None:
            return
        if stored_moments is not None:
            moments += stored_moments
        matrices = moments.to_matrices() | {"batch_id": batch_id}
        try:
            matrices |= pca_from_moments(moments, k).to_matrices()
        except InsufficientDataError as exc:
            log.info("No model yet: %s", exc)
        table.replace(models.matrices_to_df(table.spark, **matrices))

    return for_each_batch(
        valid_vectors(features.select("features"), dim), refit, checkpoint
    )


def load_latest_pca(table: VersionedTable) -> PCAModel:
    """Load the latest model written by :func:`maintain_pca`."""
    model_df = table.read()
    matrices = models.matrices_from_df(model_df.filter(model_df.name != "scatter"))
    if "components" not in matrices:
        raise InsufficientDataError(
            "The stream has not yet delivered two valid rows that differ"
        )
    return PCAModel.from_matrices(matrices)


def project_feature_stream(
    features: DataFrame, model: PCAModel, output: str, checkpoint: str
) -> DataStreamWriter:
    """Append the scores of valid rows to an export; malformed rows are skipped."""
    return append_to_parquet(build_score_table(features, model), output, checkpoint)


def monitor_scores(
    scores: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain running counts of rows, NaNs and zero vectors per label."""
    return upsert_totals(audit_by_label(scores), table, checkpoint)


def _load_moments(table: VersionedTable) -> tuple[int, Moments | None]:
    if not table.exists():
        return -1, None
    matrices = models.matrices_from_df(table.read())
    return int(matrices["batch_id"].item()), Moments.from_matrices(matrices)
