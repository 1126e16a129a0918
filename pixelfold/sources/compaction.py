"""Compact the images in a directory tree into a few large Parquet files.

Opening millions of small files dominates the first run, so later runs read the compacted copy
instead. The copy also stores each file's modification time as a baseline for later changes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from pixelfold.functions.paths import has_bytes
from pixelfold.runtime import storage
from pixelfold.runtime.frames import create_empty_df
from pixelfold.runtime.partitioning import coalesce_splits
from pixelfold.runtime.session import default_settings
from pixelfold.runtime.storage import SPARK_ERRORS, format_spark_error
from pixelfold.sources.inventory import INVENTORY_SCHEMA, read_listed_files
from pixelfold.sources.tables import DATA_FILE, scan_with_schema_check, scan_parquet
from pixelfold.sources.tree import (
    IMAGE_GLOB,
    label_from_path,
    scan_tree,
    small_file_settings,
)
from pixelfold.sources.versioned import VersionedTable, filter_deleted_rows

log = logging.getLogger(__name__)

IMAGE_COLUMNS = ("path", "label", "content")

# The last three columns are null until changes are merged into the compacted copy.
_TABLE_SCHEMA = (
    "path string, label string, content binary,"
    " changed_at timestamp, upload_id bigint, deleted boolean"
)

_LISTING_SCHEMA = "path string, modification_time timestamp"

_NO_COMMIT_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Image content rarely repeats and is never filtered on, so skip dictionary encoding and statistics.
# Images can be large, so the writer must check the page size more often than every 100 rows.
IMAGE_WRITE_OPTIONS = {
    "parquet.enable.dictionary#content": "false",
    "parquet.column.statistics.enabled#content": "false",
    "parquet.page.size.row.check.min": "10",
}


@dataclass(frozen=True)
class LoadedImages:
    """An image dataset and where this run loaded it from.

    ``rows`` from a compacted copy include a data file column, which lets sampling skip files.
    """

    rows: DataFrame
    route: Literal["source", "compacted"]

    @property
    def images(self) -> DataFrame:
        """The images as ``path, label, content``, regardless of where they were loaded from."""
        return self.rows.select(*IMAGE_COLUMNS)


def open_image_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open a compacted copy for reading or for merging changes into it."""
    return VersionedTable(spark, location, _TABLE_SCHEMA, ["path"])


def read_compacted(spark: SparkSession, compacted: str) -> DataFrame:
    """Read a committed copy as ``path, label, content, data_file``, including merged changes."""
    df = open_image_table(spark, compacted).required().read_with_files()
    return filter_deleted_rows(df).select(*IMAGE_COLUMNS, DATA_FILE)


def has_listing(spark: SparkSession, compacted: str) -> bool:
    """Return whether a copy has a source file listing; :func:`compact_files` always writes one."""
    return storage.exists(spark, _get_listing_location(compacted))


def read_listing(spark: SparkSession, compacted: str) -> DataFrame:
    """Read a copy's source file listing as ``path, modification_time``; empty if it has none."""
    if not has_listing(spark, compacted):
        return create_empty_df(spark, _LISTING_SCHEMA)
    return scan_parquet(spark, _get_listing_location(compacted), schema=_LISTING_SCHEMA)


def compact_files(files_df: DataFrame, compacted: str) -> None:
    """Overwrite the compacted copy with a table of ``path, modification_time, length, content``.

    Empty files are recorded only in the listing. The commit marker is written after both the
    images and the listing.
    """
    spark = files_df.sparkSession
    if storage.is_stream_output(spark, compacted):
        raise ValueError(
            f"The copy {compacted} cannot be rebuilt, since a stream appends to it"
        )
    writer = _files_to_images(files_df).write.options(
        **IMAGE_WRITE_OPTIONS, **_NO_COMMIT_MARKER_OPTIONS
    )
    with default_settings(spark, small_file_settings(spark)):
        writer.mode("overwrite").parquet(compacted)
        listing_df = coalesce_splits(files_df.select("path", "modification_time"))
        listing_df.write.parquet(_get_listing_location(compacted))
    storage.write_bytes(spark, storage.child(compacted, storage.COMMIT_MARKER), b"")


def load_or_compact(
    spark: SparkSession,
    source: str,
    compacted: str,
    *,
    glob: str = IMAGE_GLOB,
    relative_to: str | None = None,
    inventory: str | None = None,
    refresh: bool = False,
) -> LoadedImages:
    """Load the compacted copy if it is committed; otherwise rebuild it from the source files.

    The copy is only a cache: if the write fails, the run falls back to the source files.

    Args:
        source: Root of the source directory tree.
        compacted: Location to read the compacted copy from or write it to.
        glob: Pattern that image file names must match.
        relative_to: Directory at or above ``source`` to strip from paths, which are otherwise URIs.
        inventory: Parquet table with each file's ``path``, used instead of listing the tree.
        refresh: Rebuild even a committed copy. Only its marker is checked, so it may be stale.
    """
    if storage.is_within(spark, source, compacted):
        raise ValueError(f"A compacted copy at {compacted} would replace source images")
    if not refresh and _has_commit_marker(spark, compacted):
        log.info("Reading the compacted copy %s", compacted)
        return LoadedImages(read_compacted(spark, compacted), "compacted")

    log.info("Compacting the image files of %s into %s", source, compacted)
    if inventory is None:
        files_df = scan_tree(spark, source, glob, relative_to)
    else:
        inventory_df = scan_with_schema_check(spark, inventory, INVENTORY_SCHEMA)
        files_df = read_listed_files(inventory_df, source, glob, relative_to)
    try:
        compact_files(files_df, compacted)
    except SPARK_ERRORS as error:
        log.warning(
            "No compacted copy was written to %s: %s",
            compacted,
            format_spark_error(error),
        )
        return LoadedImages(coalesce_splits(_files_to_images(files_df)), "source")
    return LoadedImages(read_compacted(spark, compacted), "source")


def _files_to_images(files_df: DataFrame) -> DataFrame:
    return label_from_path(files_df.filter(has_bytes())).select(*IMAGE_COLUMNS)


def _get_listing_location(compacted: str) -> str:
    return storage.child(compacted, "_listing", "files")


def _has_commit_marker(spark: SparkSession, compacted: str) -> bool:
    """Check for a commit marker. Return False on failure, since the source can be read instead."""
    try:
        return open_image_table(spark, compacted).exists()
    except SPARK_ERRORS as error:
        log.warning(
            "Could not check the commit marker of %s: %s",
            compacted,
            format_spark_error(error),
        )
        return False
