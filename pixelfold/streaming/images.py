"""Streaming jobs for image files and change events.

Events can arrive weeks late and must still be processed, so no watermark is set. Deduplication
state holds one ``upload_id`` per event and never the image content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from pixelfold.analysis.classification import Classifier
from pixelfold.functions.decoding import get_decode_error
from pixelfold.operators.changes import upload_changes, uploaded_images
from pixelfold.operators.inference import BATCH_SIZE, embed_without_repartition
from pixelfold.operators.quality import invalid_rates
from pixelfold.operators.sampling import DEFAULT_PER_LABEL, stratified_sample
from pixelfold.plans.refresh import merge_image_changes
from pixelfold.runtime.bounded import fits_broadcast
from pixelfold.runtime.frames import cached
from pixelfold.runtime.skew import deduplicate_by_key
from pixelfold.sources.compaction import IMAGE_COLUMNS, IMAGE_WRITE_OPTIONS
from pixelfold.sources.network import Network
from pixelfold.sources.tree import label_from_path
from pixelfold.sources.versioned import VersionedTable
from pixelfold.streaming.sinks import (
    append_batches,
    append_to_parquet,
    for_each_batch,
    upsert_totals,
)

UPLOAD_FEATURES_SCHEMA = (
    "upload_id bigint, path string, label string, features array<float>"
)

PREDICTIONS_SCHEMA = (
    "upload_id bigint, path string, label string, is_valid boolean, predicted string,"
    " confidence double"
)

_SECONDS_PER_DAY = 86400


def open_sample_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the output table of :func:`maintain_sample`."""
    return VersionedTable(spark, location, "path string, label string, place int")


def open_invalid_rate_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the output table of :func:`monitor_invalid_rates`."""
    schema = "event_day date, label string, total bigint, invalid bigint, invalid_rate double"
    return VersionedTable(spark, location, schema, ["event_day", "label"])


def compact_image_stream(
    files: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Label a stream of image files and append it to a compacted dataset for the batch jobs."""
    images = label_from_path(files).select(*IMAGE_COLUMNS)
    return append_to_parquet(images, output, checkpoint).options(**IMAGE_WRITE_OPTIONS)


def upsert_uploads(
    uploads: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert uploads into the image table. A replayed batch has no newer events and is a no-op."""
    changes = upload_changes(uploads)
    return for_each_batch(
        changes, lambda batch, _: merge_image_changes(table, batch), checkpoint
    )


def maintain_sample(
    images: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    per_label: int = DEFAULT_PER_LABEL,
) -> DataStreamWriter:
    """Maintain each label's first distinct paths in sort order, as ``path, label, place``.

    An evicted path can never re-enter the sample, so the stored sample is the only state needed.
    """

    def update_sample(batch: DataFrame, _: int) -> None:
        sample = table.read()
        cutoffs = sample.filter(col("place") == per_label).select("label", "path")
        cutoffs = cutoffs.toDF("full_label", "last_path")
        # Prefilter: in a long-running stream, nearly every new path sorts after its label's cutoff.
        if fits_broadcast(cutoffs):
            past_cutoff = col("label").eqNullSafe(cutoffs.full_label) & (
                col("path") >= cutoffs.last_path
            )
            batch = batch.join(broadcast(cutoffs), past_cutoff, "left_anti")
        candidates = sample.drop("place").unionByName(batch).distinct()
        table.replace(stratified_sample(candidates, per_label, rank="place"))

    return for_each_batch(images.select("path", "label"), update_sample, checkpoint)


def embed_uploads(
    uploads: DataFrame,
    network: Network,
    output: str,
    checkpoint: str,
    batch_size: int = BATCH_SIZE,
) -> DataStreamWriter:
    """Append ``upload_id, path, label, features`` for every uploaded image.

    The deduplication shuffle also balances the images across partitions for inference.
    """
    return append_to_parquet(
        _extract_upload_features(uploads, network, batch_size), output, checkpoint
    )


def classify_uploads(
    uploads: DataFrame,
    network: Network,
    classifier: Classifier,
    output: str,
    checkpoint: str,
    batch_size: int = BATCH_SIZE,
) -> DataStreamWriter:
    """Append the predicted class of each uploaded image; see ``PREDICTIONS_SCHEMA``.

    ``classifier`` must have been fitted on features from ``network``. A corrupt image produces a
    row with a null prediction.
    """

    def write_predictions(batch: DataFrame, path: str) -> None:
        with cached(batch) as features:
            predictions = classifier.predict(
                features.drop("path", "label"), ["upload_id"]
            )
            flagged = features.withColumn("is_valid", isnotnull("features")).drop(
                "features"
            )
            flagged.join(predictions, "upload_id", "left").write.mode(
                "overwrite"
            ).parquet(path)

    return append_batches(
        _extract_upload_features(uploads, network, batch_size),
        write_predictions,
        output,
        checkpoint,
    )


def monitor_invalid_rates(
    uploads: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain the rate of corrupt uploads per UTC day and label.

    Images are validated map-side, so only a flag is shuffled instead of the image content.
    """
    epoch_days = floor(unix_seconds("event_time") / _SECONDS_PER_DAY).cast("int")
    flagged = uploaded_images(uploads).select(
        "upload_id",
        date_from_unix_date(epoch_days).alias("event_day"),
        "label",
        get_decode_error(uploads.sparkSession, "content").isNotNull().alias("corrupt"),
    )
    deduplicated = deduplicate_by_key(flagged, "upload_id")
    rates = invalid_rates(deduplicated, ["event_day", "label"], col("corrupt"))
    return upsert_totals(rates, table, checkpoint)


def _extract_upload_features(
    uploads: DataFrame, network: Network, batch_size: int
) -> DataFrame:
    images = uploaded_images(uploads).select("upload_id", "path", "label", "content")
    return embed_without_repartition(
        deduplicate_by_key(images, "upload_id"), network, batch_size
    )
