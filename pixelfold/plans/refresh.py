"""Incrementally refresh a compacted table from change events.

An event is applied only if it is newer than both the original source file and every previously
merged change. Duplicate, late and out-of-order events are therefore safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from pixelfold.operators.changes import filter_newer_changes, upload_changes
from pixelfold.runtime.storage import is_committed
from pixelfold.sources.compaction import has_listing, open_image_table, read_listing
from pixelfold.sources.versioned import VersionedTable, filter_deleted_rows


def refresh_compacted_table(compacted: str, uploads: DataFrame) -> None:
    """Merge change events into a committed compacted table.

    Tables without source file modification times are rejected, because a stale event could
    otherwise delete or overwrite a newer image.
    """
    spark = uploads.sparkSession
    table = open_image_table(spark, compacted).required()
    if is_committed(spark, compacted) and not has_listing(spark, compacted):
        raise ValueError(
            f"The copy {compacted} lacks the times of its files; compact it anew"
        )
    merge_image_changes(table, upload_changes(uploads))


def merge_image_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Upsert change records from :mod:`pixelfold.operators.changes` into an image table."""
    listing = read_listing(table.spark, table.location).toDF("path", "changed_at")
    existing = table.read().unionByName(listing, allowMissingColumns=True)
    table.upsert(filter_newer_changes(changes, existing))


def read_with_timestamps(
    spark: SparkSession, compacted: str, *columns: Column | str
) -> DataFrame:
    """Read ``path, changed_at`` from a compacted table, plus ``columns`` evaluated map-side."""
    images = filter_deleted_rows(open_image_table(spark, compacted).required().read())
    timestamped = images.select("path", "changed_at", *columns)
    timestamped = timestamped.join(read_listing(spark, compacted), "path", "left")
    changed_at = coalesce("changed_at", "modification_time")
    return timestamped.withColumn("changed_at", changed_at).drop("modification_time")
