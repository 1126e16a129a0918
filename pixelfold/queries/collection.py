"""Queries for profiling and sampling an image collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
)

from pixelfold.operators import profiles, sampling
from pixelfold.queries.sql_fragments import LABEL
from pixelfold.sources import tree
from pixelfold.sources.tables import read_table, with_data_file


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the compacted table, replacing image content with its SHA-256 digest."""
    return _with_digest(read_table(spark, data_dir, "packed_images"))


SCAN_PARQUET_SQL = (
    "SELECT path, label, sha256(content) AS content_sha256 FROM packed_images"
)


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each file with the name of its parent directory."""
    return tree.label_from_path(read_table(spark, data_dir, "image_files")).select(
        "path", "label"
    )


LABEL_FROM_PATH_SQL = f"SELECT path, {LABEL} AS label FROM image_files"


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per label before sampling."""
    return sampling.label_counts(read_table(spark, data_dir, "packed_images"))


LABEL_COUNTS_SQL = (
    "SELECT label, count(*) AS image_count FROM packed_images GROUP BY label"
)


def smallest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the label with the fewest images."""
    return sampling.smallest_label(read_table(spark, data_dir, "packed_images"))


SMALLEST_LABEL_SQL = (
    f"{LABEL_COUNTS_SQL} ORDER BY image_count, label NULLS FIRST LIMIT 1"
)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 45 images per label, ordered by path."""
    images = with_data_file(read_table(spark, data_dir, "packed_images"))
    return _with_digest(sampling.stratified_sample(images))


STRATIFIED_SAMPLE_SQL = f"""
{SCAN_PARQUET_SQL}
QUALIFY row_number() OVER (PARTITION BY label ORDER BY path) <= 45
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images and labels in the stratified sample."""
    images = read_table(spark, data_dir, "packed_images")
    return sampling.dataset_summary(images, sampling.DEFAULT_PER_LABEL)


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS total_images, count(DISTINCT [label]) AS category_count
FROM ({STRATIFIED_SAMPLE_SQL})
"""


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition images as for inference and report the image count and bytes per partition."""
    repartitioned = sampling.rebalance(read_table(spark, data_dir, "packed_images"))
    return repartitioned.groupBy(spark_partition_id().alias("task")).agg(
        count("*").alias("images"),
        coalesce(F.sum(octet_length("content")), lit(0)).alias("total_bytes"),
    )


def label_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per label, which pipeline stages drop files before the export."""
    return profiles.label_funnel(
        with_data_file(read_table(spark, data_dir, "image_files"))
    )


def approx_collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct image counts and file size percentiles, per label and overall."""
    return profiles.collection_profile(read_table(spark, data_dir, "packed_images"))


def _with_digest(images: DataFrame) -> DataFrame:
    return images.select("path", "label", sha2("content", 256).alias("content_sha256"))
