"""Queries that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2

from pixelfold.analysis.classification import Classifier, split_held_out
from pixelfold.functions.vectors import l2_norm
from pixelfold.operators.features import components_to_array
from pixelfold.operators.pca import fit_pca
from pixelfold.operators.pca_reports import explained_variance
from pixelfold.plans.recognition import train_recogniser
from pixelfold.queries import sql_fragments as sql
from pixelfold.runtime.scratch import new_scratch_location
from pixelfold.sources.compaction import open_image_table
from pixelfold.sources.network import read_network
from pixelfold.sources.tables import (
    SCHEMAS,
    read_table,
    scan_parquet,
    score_schema,
    stream_table,
)
from pixelfold.sources.tree import is_image_file, select_labelled_images
from pixelfold.sources.versioned import filter_deleted_rows
from pixelfold.streaming import features, images
from pixelfold.streaming.sinks import run_available_now


def stream_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact incoming image files and return the image count and total bytes per label."""
    output_path, checkpoint = _new_stream_locations(spark)
    files = stream_table(spark, data_dir, "image_files").filter(is_image_file())
    run_available_now(
        spark, images.compact_image_stream(files, output_path, checkpoint)
    )
    by_label = scan_parquet(
        spark, output_path, schema=SCHEMAS["packed_images"]
    ).groupBy("label")
    return by_label.agg(
        count("*").alias("images"), F.sum(octet_length("content")).alias("total_bytes")
    )


STORED_IMAGE_TOTALS_SQL = f"""
SELECT {sql.LABEL} AS label, count(*) AS images, sum(length)::BIGINT AS total_bytes
FROM image_files WHERE length > 0 AND {sql.IS_IMAGE_FILE} GROUP BY label
"""


def stream_apply_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, duplicate and out-of-order upload events and return the current images."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = open_image_table(spark, output_path)
    uploads = stream_table(spark, data_dir, "image_uploads")
    run_available_now(spark, images.upsert_uploads(uploads, table, checkpoint))
    return filter_deleted_rows(table.read()).select(
        "path",
        "label",
        "upload_id",
        col("changed_at").alias("event_time"),
        sha2("content", 256).alias("content_sha256"),
    )


CURRENT_UPLOADS_SQL = f"""
SELECT path, {sql.LABEL} AS label, upload_id, event_time, sha256(content) AS content_sha256
FROM image_uploads WHERE {sql.IS_IMAGE_FILE}
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) = 1
    AND kind = 'put' AND octet_length(content) > 0
"""


def stream_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stratified sample as images arrive."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = images.open_sample_table(spark, output_path)
    image_stream = stream_table(spark, data_dir, "packed_images")
    run_available_now(spark, images.maintain_sample(image_stream, table, checkpoint))
    return table.read()


SAMPLE_PLACES_SQL = """
SELECT *, row_number() OVER (PARTITION BY label ORDER BY path)::INT AS place
FROM (SELECT DISTINCT path, label FROM packed_images) QUALIFY place <= 45
"""


def stream_embed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed incoming uploads and return the L2 norm of each stored vector."""
    output_path, checkpoint = _new_stream_locations(spark)
    uploads = stream_table(spark, data_dir, "image_uploads")
    network = read_network(spark, data_dir)
    run_available_now(
        spark, images.embed_uploads(uploads, network, output_path, checkpoint)
    )
    embeddings = scan_parquet(spark, output_path, schema=images.UPLOAD_FEATURES_SCHEMA)
    return embeddings.select(
        "upload_id", "path", "label", l2_norm("features").alias("feature_norm")
    )


def stream_recognise_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the image files, then classify incoming uploads."""
    output_path, checkpoint = _new_stream_locations(spark)
    network = read_network(spark, data_dir)
    model_path = new_scratch_location(spark, "classifier")
    train_recogniser(
        select_labelled_images(read_table(spark, data_dir, "image_files")),
        network,
        model_path,
    )
    uploads = stream_table(spark, data_dir, "image_uploads")
    classifier = Classifier.load(spark, model_path)
    run_available_now(
        spark,
        images.classify_uploads(uploads, network, classifier, output_path, checkpoint),
    )
    return scan_parquet(spark, output_path, schema=images.PREDICTIONS_SCHEMA).drop(
        "batch"
    )


def stream_invalid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily rate of corrupt uploads per label."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = images.open_invalid_rate_table(spark, output_path)
    uploads = stream_table(spark, data_dir, "image_uploads")
    run_available_now(spark, images.monitor_invalid_rates(uploads, table, checkpoint))
    return table.read()


def stream_fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scaler statistics as feature vectors arrive."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = features.open_scaler_table(spark, output_path)
    feature_stream = stream_table(spark, data_dir, "image_features")
    run_available_now(
        spark, features.maintain_scaler(feature_stream, table, checkpoint)
    )
    return table.read()


SCALER_STATISTICS_SQL = f"""
SELECT dim, count(*) AS row_count, avg(x) AS mean_value, {sql.STD} AS std
FROM {sql.FEATURE_VALUES} GROUP BY dim
"""


def stream_refit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit PCA as feature vectors arrive and return the latest model's explained variance."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = features.open_model_table(spark, output_path)
    feature_stream = stream_table(spark, data_dir, "image_features")
    run_available_now(spark, features.maintain_pca(feature_stream, table, checkpoint))
    return explained_variance(spark, features.load_latest_pca(table)).drop("cumulative")


def stream_project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the training rows, then project the held-out rows as they arrive."""
    output_path, checkpoint = _new_stream_locations(spark)
    train_df, _ = split_held_out(read_table(spark, data_dir, "image_features"))
    _, held_out_stream = split_held_out(stream_table(spark, data_dir, "image_features"))
    model = fit_pca(train_df)
    run_available_now(
        spark,
        features.project_feature_stream(
            held_out_stream, model, output_path, checkpoint
        ),
    )
    return components_to_array(
        scan_parquet(spark, output_path, schema=score_schema(model.k))
    )


def stream_audit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export's data quality checks per label as score rows arrive."""
    output_path, checkpoint = _new_stream_locations(spark)
    table = features.open_audit_table(spark, output_path)
    score_stream = stream_table(spark, data_dir, "image_scores")
    run_available_now(spark, features.monitor_scores(score_stream, table, checkpoint))
    return table.read()


AUDIT_BY_LABEL_SQL = f"""
SELECT label, count(*) AS row_count,
    sum(len(list_filter({sql.SCORE_LIST}, lambda x: isnan(x))))::BIGINT AS total_nans,
    count(*) FILTER ({sql.IS_ZERO}) AS zero_vector_rows
FROM image_scores GROUP BY label
"""


def _new_stream_locations(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_location(spark, "stream-output"), new_scratch_location(
        spark, "stream-checkpoint"
    )
