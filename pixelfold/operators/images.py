"""Decode, convert, resize and normalize DataFrames of images.

These transformations do not shuffle. Invalid images produce nulls, and their rows are retained.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, octet_length, when

from pixelfold.functions import pixels
from pixelfold.functions.decoding import decode_image, get_decode_error
from pixelfold.runtime.shipping import ship_package

# Maximum number of unpacked images that a task holds in memory at a time.
_SLICE_ROWS = 64


def decode_images(
    images: DataFrame, content: str = "content", explain: bool = False
) -> DataFrame:
    """Replace the encoded ``content`` with an ``image`` struct of height, width and RGB pixels.

    The format is detected from the bytes, not the file name. Greyscale is copied to all three
    channels, alpha is dropped and colour profiles are ignored. Truncated content, including
    truncated pixel data, decodes to null; ``explain`` adds the ``reason`` for each null.
    """
    images = images.withColumn("image", decode_image(images.sparkSession, content))
    if explain:
        reason = when(isnull("image"), get_decode_error(images.sparkSession, content))
        images = images.withColumn("reason", reason)
    return images.drop(content)


def list_invalid_images(images: DataFrame) -> DataFrame:
    """Return the distinct ``path, label, length, reason`` of images that embedding would skip."""
    reason = get_decode_error(images.sparkSession, "content").alias("reason")
    length = octet_length("content").cast("bigint").alias("length")
    validated_df = images.select("path", "label", length, reason)
    return validated_df.filter(col("reason").isNotNull()).distinct()


def convert_to_rgb(rasters: DataFrame, column: str = "image") -> DataFrame:
    """Convert greyscale, BGR and BGRA rasters to the RGB format of :func:`decode_images`.

    A raster is a struct of ``height, width, channels, pixels``. The result is null if its byte
    count does not match its shape.
    """

    @arrow_udf(pixels.RGB_IMAGE_TYPE)
    def to_rgb(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pixels.pack_images(map(_rgb_planes, batch.to_pylist()))

    ship_package(rasters.sparkSession)
    return rasters.withColumn(column, to_rgb(column))


def resize_images(
    images: DataFrame, size: tuple[int, int] = pixels.INPUT_SIZE, column: str = "image"
) -> DataFrame:
    """Resize RGB images to ``size`` (height, width) bilinearly, with antialiasing and no crop."""

    @arrow_udf(pixels.RGB_IMAGE_TYPE)
    def resize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for image_batch in pixels.unpack_images(batches, _SLICE_ROWS):
            yield pixels.pack_images(
                None if planes is None else pixels.resize(planes, size)
                for planes in image_batch
            )

    ship_package(images.sparkSession)
    return images.withColumn(column, resize(column))


def normalize_images(
    images: DataFrame,
    mean: Sequence[float] = pixels.IMAGENET_MEAN,
    std: Sequence[float] = pixels.IMAGENET_STD,
    column: str = "image",
) -> DataFrame:
    """Add a ``tensor`` column with each image's normalized planes, flattened in R, G, B order."""

    def to_tensor(planes: np.ndarray) -> np.ndarray:
        pixel_values = planes.astype(np.float64, order="C")
        return pixels.normalize(pixel_values, mean, std).astype(np.float32).ravel()

    @arrow_udf("array<float>")
    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for image_batch in pixels.unpack_images(batches, _SLICE_ROWS):
            tensors = [
                None if planes is None else to_tensor(planes) for planes in image_batch
            ]
            yield pa.array(tensors, pa.list_(pa.float32()))

    ship_package(images.sparkSession)
    return images.withColumn("tensor", normalize(column))


def describe_images(images: DataFrame, column: str = "image") -> DataFrame:
    """Replace RGB images with compact summary statistics for inspection.

    ``mean_r, mean_g, mean_b`` are the channel means, and ``diagonal`` lists the R, G and B values
    of the pixels on the main diagonal, starting at the top left.
    """
    mean_fields = [(f"mean_{channel}", pa.float64()) for channel in "rgb"]
    stats_type = pa.struct([*mean_fields, ("diagonal", pa.list_(pa.int32()))])

    def compute_stats(planes: np.ndarray) -> tuple:
        diagonal = planes.diagonal(axis1=1, axis2=2).T.astype(np.int32).ravel()
        return *(plane.mean() for plane in planes), diagonal

    @arrow_udf("struct<mean_r:double,mean_g:double,mean_b:double,diagonal:array<int>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for image_batch in pixels.unpack_images(batches, _SLICE_ROWS):
            stats = [
                None if planes is None else compute_stats(planes)
                for planes in image_batch
            ]
            yield pa.array(stats, stats_type)

    ship_package(images.sparkSession)
    return (
        images.withColumn(column, describe(column))
        .select("*", f"{column}.*")
        .drop(column)
    )


def _rgb_planes(raster: dict | None) -> np.ndarray | None:
    if raster is None or None in raster.values():
        return None
    height = raster["height"]
    width = raster["width"]
    channels = raster["channels"]
    if min(height, width) <= 0 or channels not in (1, 3, 4):
        return None
    if len(raster["pixels"]) != height * width * channels:
        return None
    interleaved = np.frombuffer(raster["pixels"], np.uint8).reshape(
        height, width, channels
    )
    return interleaved.transpose(2, 0, 1)[[0, 0, 0] if channels == 1 else [2, 1, 0]]
