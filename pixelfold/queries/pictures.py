"""Queries that decode, preprocess and embed image files and raw rasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from pixelfold.functions.vectors import l2_norm
from pixelfold.operators import images, inference
from pixelfold.runtime.partitioning import repartition_if_small
from pixelfold.sources.network import read_network
from pixelfold.sources.tables import read_table
from pixelfold.sources.tree import select_labelled_images


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image file to ``height, width, pixels``, all null for a corrupt file."""
    files = select_labelled_images(read_table(spark, data_dir, "image_files"))
    return images.decode_images(files).select("path", "label", "image.*")


def list_invalid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid images in the compacted table that need re-uploading, with the reason."""
    return images.list_invalid_images(read_table(spark, data_dir, "packed_images"))


def convert_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raster to RGB and return its dimensions and the SHA-256 of its pixels."""
    digest = sha2("image.pixels", 256).alias("rgb_sha256")
    rgb_images = _read_rgb_rasters(spark, data_dir)
    return rgb_images.select("path", "label", "image.height", "image.width", digest)


CONVERT_TO_RGB_SQL = r"""
WITH checked AS (
    SELECT path, label, CASE
        WHEN image.height > 0 AND image.width > 0 AND image.channels IN (1, 3, 4)
         AND octet_length(image.pixels) = image.height::HUGEINT * image.width * image.channels
        THEN image END AS image
    FROM image_rasters
)
SELECT path, label, image.height, image.width, sha256(unhex(CASE image.channels
    WHEN 1 THEN regexp_replace(hex(image.pixels), '(..)', '\1\1\1', 'g')
    WHEN 3 THEN regexp_replace(hex(image.pixels), '(..)(..)(..)', '\3\2\1', 'g')
    WHEN 4 THEN regexp_replace(hex(image.pixels), '(..)(..)(..)..', '\3\2\1', 'g')
END)) AS rgb_sha256
FROM checked
"""


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each raster to 224x224 and return its channel means and diagonal."""
    rasters = repartition_if_small(
        read_table(spark, data_dir, "image_rasters").select("path", "image")
    )
    return images.describe_images(images.resize_images(images.convert_to_rgb(rasters)))


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raster to a normalized, channel-first tensor at its native resolution."""
    tensors = images.normalize_images(_read_rgb_rasters(spark, data_dir))
    return tensors.select("path", "image.height", "image.width", "tensor")


def batch_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on the rasters at their native resolution."""
    rgb_images = images.convert_to_rgb(
        repartition_if_small(read_table(spark, data_dir, "image_rasters"))
    )
    features = inference.batch_infer(rgb_images, read_network(spark, data_dir))
    return features.withColumn("feature_norm", l2_norm("features"))


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each image file as a feature vector, which is null for a corrupt file."""
    files = select_labelled_images(read_table(spark, data_dir, "image_files"))
    features = inference.embed_images(files, read_network(spark, data_dir))
    return features.withColumn("feature_norm", l2_norm("features"))


def _read_rgb_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.convert_to_rgb(read_table(spark, data_dir, "image_rasters"))
