"""Read a directory tree of images, laid out as ``<root>/<label>/<name>.jpg``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, timestamp_millis

from pixelfold.functions.paths import (
    IMAGE_GLOB,
    has_image_name,
    is_hidden,
    parent_folder,
)
from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.jvm import list_empty_files
from pixelfold.runtime.session import default_settings, task_slots
from pixelfold.runtime.storage import escape_glob, path_prefix
from pixelfold.sources.inventory import OPEN_COST_BYTES, read_listed_files
from pixelfold.sources.tables import UNLIMITED_FILE_AGE
from pixelfold.sources.walk import is_large_mounted_tree, walk_tree

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_files(
    spark: SparkSession,
    source: str,
    glob: str = IMAGE_GLOB,
    relative_to: str | None = None,
) -> DataFrame:
    """Read every matching file under ``source`` as ``path, modification_time, length, content``.

    Empty files, hidden files and hidden directories are skipped. Paths are full URIs unless
    ``relative_to`` gives a base directory (``source`` or an ancestor) to strip. A large tree on a
    mounted file system is listed on the executors, without collecting the listing to the driver.
    """
    if is_large_mounted_tree(spark, source):
        return _read_walked_files(spark, source, glob, relative_to).filter("length > 0")
    return _select_visible_files(
        _load_binary_files(spark, source, glob), source, relative_to
    ).filter("length > 0")


def scan_tree(
    spark: SparkSession,
    source: str,
    glob: str = IMAGE_GLOB,
    relative_to: str | None = None,
) -> DataFrame:
    """Like :func:`scan_files`, but include empty files, whose timestamps mark image deletions."""
    if is_large_mounted_tree(spark, source):
        return _read_walked_files(spark, source, glob, relative_to)
    files = _load_binary_files(spark, source, glob)
    if empty_files := list_empty_files(files):
        empty_files_df = create_local_df(
            spark, "path string, millis bigint", *zip(*empty_files)
        )
        modification_time = timestamp_millis("millis")
        files = files.union(
            empty_files_df.select("path", modification_time, lit(0), lit(b""))
        )
    return _select_visible_files(files, source, relative_to)


def stream_files(
    spark: SparkSession,
    source: str,
    glob: str = IMAGE_GLOB,
    relative_to: str | None = None,
    batch_files: int = 1_000_000,
) -> DataFrame:
    """Like :func:`scan_files`, but stream files as they arrive, regardless of modification time."""
    files = spark.readStream.load(
        escape_glob(source),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=glob,
        recursiveFileLookup=True,
        maxFilesPerTrigger=batch_files,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _select_visible_files(files, source, relative_to).filter("length > 0")


def label_from_path(files: DataFrame) -> DataFrame:
    """Add ``label``, the name of each file's parent directory."""
    return files.withColumn("label", parent_folder())


def is_image_file() -> Column:
    """Return a predicate matching the file table rows that :func:`scan_files` would read."""
    return has_image_name() & (col("length") > 0)


def select_labelled_images(files: DataFrame) -> DataFrame:
    """Filter a file table to images and return ``path, label, content``."""
    return label_from_path(files.filter(is_image_file())).select(
        "path", "label", "content"
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading large numbers of small files."""
    return {
        # The 4 MB default would limit each task, and therefore each output file, to 32 images.
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        # Data locality costs a block lookup per file and does not help tasks that read thousands.
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * task_slots(spark)
        ),
    }


def _read_walked_files(
    spark: SparkSession, source: str, glob: str, relative_to: str | None
) -> DataFrame:
    return read_listed_files(walk_tree(spark, source), source, glob, relative_to)


def _load_binary_files(spark: SparkSession, source: str, glob: str) -> DataFrame:
    with default_settings(spark, small_file_settings(spark)):
        return spark.read.load(
            escape_glob(source),
            "binaryFile",
            pathGlobFilter=glob,
            recursiveFileLookup=True,
        )


def _select_visible_files(
    files: DataFrame, source: str, relative_to: str | None
) -> DataFrame:
    spark = files.sparkSession
    relative_path = substr("path", lit(len(path_prefix(spark, source)) + 1))
    # Spark's file listing does not exclude some hidden names, such as _a=b and _metadata.jpg.
    return files.filter(~is_hidden(relative_path)).select(
        concat(lit(path_prefix(spark, source, relative_to)), relative_path).alias(
            "path"
        ),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
