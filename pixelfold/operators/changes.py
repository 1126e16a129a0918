"""Derive the current state of a collection from a file listing and change events.

Both are converted to change records: ``path, label, content, changed_at, upload_id, deleted``. For
each path the latest ``changed_at`` wins; ties go to an event over the listing, then to the higher
``upload_id``. A deletion is kept as a tombstone (a ``deleted`` row), so that an older,
late-arriving upload cannot restore the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from pixelfold.functions.paths import has_bytes, has_image_name, parent_folder
from pixelfold.operators.sampling import DEFAULT_PER_LABEL
from pixelfold.runtime.bounded import fits_broadcast
from pixelfold.runtime.partitioning import is_small_input
from pixelfold.runtime.skew import top_per_group

# Required schema of a change event. The kind is "put" or "delete".
UPLOADS_SCHEMA = (
    "upload_id bigint, path string, kind string, event_time timestamp, content binary"
)

# Columns that determine which change is newer, compared in this order with nulls lowest.
_VERSION_COLUMNS = ("changed_at", "upload_id")


def listing_changes(files: DataFrame) -> DataFrame:
    """Convert a file listing to one change record per image path. Empty files become tombstones."""
    null_upload_id = lit(None).cast("bigint")
    return _to_change_records(
        files, col("modification_time"), null_upload_id, has_bytes()
    )


def upload_changes(uploads: DataFrame) -> DataFrame:
    """Convert change events to change records. Deletes and empty puts become tombstones."""
    return _to_change_records(
        uploads, col("event_time"), col("upload_id"), _is_non_empty_put()
    )


def uploaded_images(uploads: DataFrame) -> DataFrame:
    """Keep the non-empty put events for image files, and add ``label``."""
    return uploads.filter(_is_non_empty_put() & has_image_name()).withColumn(
        "label", parent_folder()
    )


def latest_per_path(changes: DataFrame) -> DataFrame:
    """Return the latest change for each path, regardless of duplicates or arrival order."""
    return top_per_group(
        changes, ["path"], [desc(name) for name in _VERSION_COLUMNS], 1
    )


def filter_newer_changes(changes: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep the latest change for each path if it is newer than every stored version of that path.

    Only the path and version columns of ``stored_df`` are read.
    """
    stored_versions = stored_df.select(
        "path", struct(*_VERSION_COLUMNS).alias("stored_version")
    )
    changed_paths = changes.select("path").distinct()
    if not is_small_input(stored_versions) and fits_broadcast(changed_paths):
        stored_versions = stored_versions.join(
            broadcast(changed_paths), "path", "left_semi"
        )
    stored_versions = top_per_group(
        stored_versions, ["path"], [desc("stored_version")], 1
    )
    is_newer = col("stored_version").isNull() | (
        struct(*_VERSION_COLUMNS) > col("stored_version")
    )
    joined_df = latest_per_path(changes).join(stored_versions, "path", "left")
    return joined_df.filter(is_newer).drop("stored_version")


def measure_staleness(
    files: DataFrame, uploads: DataFrame, per_label: int = DEFAULT_PER_LABEL
) -> DataFrame:
    """Report, per label, how stale a snapshot of ``files`` is after ``uploads``.

    Returns ``added, removed, replaced, unchanged`` counts and ``sample_changed``, which is true if
    a run on the old snapshot would use a different balanced sample. Digests are shuffled instead
    of file contents.
    """
    changes = listing_changes(files).unionByName(upload_changes(uploads))
    digests = changes.select(
        "path", *_VERSION_COLUMNS, sha2("content", 256).alias("digest")
    )
    old_digest = col("old")
    new_digest = col("new")
    path_digests = digests.groupBy("path").agg(
        F.max(when(col("upload_id").isNull(), col("digest"))).alias("old"),
        max_by("digest", struct(*_VERSION_COLUMNS)).alias("new"),
    )
    outcome = (
        when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .when(old_digest != new_digest, "replaced")
        .otherwise("unchanged")
    )
    outcomes = path_digests.filter(
        old_digest.isNotNull() | new_digest.isNotNull()
    ).select("path", parent_folder().alias("label"), outcome.alias("outcome"))
    # The samples match if and only if the first per_label paths across both states are unchanged.
    sample_flags = top_per_group(outcomes, ["label"], ["path"], per_label).select(
        "label", (col("outcome") != "unchanged").alias("disturbs")
    )
    counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("added", "removed", "replaced", "unchanged")
    ]
    by_label = outcomes.unionByName(sample_flags, allowMissingColumns=True).groupBy(
        "label"
    )
    return by_label.agg(*counts, (count_if("disturbs") > 0).alias("sample_changed"))


def _is_non_empty_put() -> Column:
    return (col("kind") == "put") & has_bytes()


def _to_change_records(
    df: DataFrame, changed_at: Column, upload_id: Column, is_live: Column
) -> DataFrame:
    return df.filter(has_image_name()).select(
        "path",
        parent_folder().alias("label"),
        when(is_live, col("content")).alias("content"),
        changed_at.alias("changed_at"),
        upload_id.alias("upload_id"),
        (~is_live).alias("deleted"),
    )
