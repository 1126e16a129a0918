"""Incrementally sync a feature table with a compacted image table, in resumable chunks.

Each run finds pending work by diffing the tables' keys, so the image table can be refreshed or
recompacted between runs. Pending images are selected from their data files by row index and
embedded map-side, without shuffling images or reading stored vectors.

The initial build writes each chunk as a partition ``<output>/chunk=<n>``. Later changes are
upserted into that table as revisions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    isnotnull,
    isnull,
    lit,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)

from pixelfold.operators.inference import BATCH_SIZE, embed_without_repartition
from pixelfold.runtime import storage
from pixelfold.runtime.bounded import broadcast_if_small
from pixelfold.runtime.frames import create_empty_df
from pixelfold.runtime.partitioning import repartition_if_small
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.sources.compaction import open_image_table
from pixelfold.sources.network import Network
from pixelfold.sources.tables import DATA_FILE, FILE_ROW, scan_parquet
from pixelfold.sources.versioned import VersionedTable, filter_deleted_rows

log = logging.getLogger(__name__)

FILES_PER_CHUNK = 8192

# Each chunk broadcasts one 4 KB bitmap per bucket of this many rows in a data file.
_BITMAP_ROWS = 32768
_MAX_FILES_PER_CHUNK = 32768

# Each vector is stored with its lineage: the content hash and data file of its source image.
_SCHEMA = (
    "path string, label string, features array<float>, run_no int, content_sha256 string,"
    " source_file string, deleted boolean"
)

# Contents of the commit marker while a merge is in progress.
_UPDATING_MARKER = b"updating"


def open_feature_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open a feature table whose initial build is complete."""
    return VersionedTable(spark, output, _SCHEMA, ["path"])


def embed_collection(
    spark: SparkSession,
    compacted: str,
    output: str,
    network: Network,
    batch_size: int = BATCH_SIZE,
    files_per_chunk: int = FILES_PER_CHUNK,
    max_chunks: int | None = None,
) -> bool:
    """Sync ``output`` to one feature row per image path and return whether the sync completed.

    Only new or modified images are embedded, and paths no longer in the compacted table are
    deleted. Corrupt images are stored with null features and are not retried. ``max_chunks``
    stops a run early to fit a time budget. A file counts toward ``files_per_chunk`` once per
    32,768 rows.
    """
    if not 1 <= files_per_chunk <= _MAX_FILES_PER_CHUNK:
        raise ValueError(f"A chunk must have from 1 to {_MAX_FILES_PER_CHUNK} files")
    storage.require_disjoint_locations(
        spark, written={"output": output}, read={"compacted": compacted}
    )
    source = open_image_table(spark, compacted).required()
    target = open_feature_table(spark, output)
    positions = filter_deleted_rows(source.read_with_files())
    file_scan = source.scan_files()
    embeddings = read_embeddings(spark, output)
    run_no = (embeddings.agg(F.max("run_no")).first()[0] or 0) + 1
    added, moved, removed = _diff_paths(positions, embeddings)
    # Data files whose moved images were already checked for content changes by a completed run.
    checked_files = VersionedTable(
        spark, storage.child(output, "_checked"), "file string"
    )
    unchecked = moved.join(checked_files.read().toDF(DATA_FILE), DATA_FILE, "left_anti")
    modified = _filter_changed_content(unchecked, file_scan)

    def write_partition(features: DataFrame) -> None:
        # Resuming at the first uncommitted chunk overwrites partial output from an interrupted run.
        features.write.mode("overwrite").parquet(_next_chunk_location(spark, output))

    def embed_chunks(
        pending: DataFrame, write_chunk: Callable[[DataFrame], None]
    ) -> bool:
        for images in _iter_chunks(pending, file_scan, files_per_chunk):
            if (num_completed := next(chunk_counter)) == max_chunks:
                log.info(
                    "Run %d stops after %d chunks, with more to do",
                    run_no,
                    num_completed,
                )
                return False
            write_chunk(
                embed_without_repartition(
                    repartition_if_small(with_lineage_columns(images, run_no)),
                    network,
                    batch_size,
                )
            )
            log.info("Run %d has stored %d chunks", run_no, num_completed + 1)
        return True

    chunk_counter = count()
    is_initial_build = not target.exists()
    if is_initial_build and not embed_chunks(added, write_partition):
        return False
    # If nothing was pending, partial output from an interrupted run has not been overwritten yet.
    if storage.list_child_names(spark, _next_chunk_location(spark, output)):
        write_partition(create_empty_df(spark, _SCHEMA))
    storage.write_bytes(spark, _commit_marker_location(output), _UPDATING_MARKER)
    if not embed_chunks(
        modified if is_initial_build else modified.unionByName(added), target.upsert
    ):
        return False
    if not removed.isEmpty():
        target.upsert(removed.select("path", lit(True).alias("deleted")))
    if not moved.isEmpty():
        checked_files.replace(moved.select(DATA_FILE).distinct().toDF("file"))
    storage.write_bytes(spark, _commit_marker_location(output), b"")
    return True


def with_lineage_columns(images: DataFrame, run_no: int = 1) -> DataFrame:
    """Select a compacted table's image columns and add the feature table's lineage columns."""
    return images.select(
        "path",
        "label",
        "content",
        lit(run_no).alias("run_no"),
        sha2("content", 256).alias("content_sha256"),
        col(DATA_FILE).alias("source_file"),
    )


def init_feature_table(features: DataFrame, images: DataFrame, output: str) -> None:
    """Write precomputed vectors as the first chunk of a new, resumable feature table.

    ``features`` holds rows of the compacted ``images``, embedded with the columns from
    :func:`with_lineage_columns`. Duplicate paths are skipped, because :func:`embed_collection`
    must choose which row to keep.
    """
    duplicate_paths = materialize_to_parquet(
        images.groupBy("path").count().filter("count > 1").select("path"), "repeated"
    )
    unique_rows = features.join(
        broadcast_if_small(duplicate_paths), "path", "left_anti"
    )
    unique_rows.filter(isnotnull("path")).write.parquet(get_chunk_location(output, 0))


def is_incomplete(spark: SparkSession, output: str) -> bool:
    """Return whether the last run that wrote to ``output`` stopped before completing."""
    if not storage.is_committed(spark, output):
        return storage.exists(spark, get_chunk_location(output, 0))
    return (
        storage.read_bytes(spark, _commit_marker_location(output)) == _UPDATING_MARKER
    )


def read_embeddings(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed embeddings as ``path, label, features, run_no`` plus lineage columns."""
    if (table := open_feature_table(spark, output)).exists():
        return filter_deleted_rows(table.read())
    chunks = _list_committed_chunks(spark, output)
    df = (
        scan_parquet(spark, *chunks, schema=_SCHEMA)
        if chunks
        else create_empty_df(spark, _SCHEMA)
    )
    return filter_deleted_rows(df)


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two feature table snapshots, adding ``change`` (added, replaced, kept) to ``after``."""
    previous = before.select("path", struct("content_sha256").alias("earlier"))
    change_type = (
        when(isnull("earlier"), "added")
        .when(col("earlier") != struct("content_sha256"), "replaced")
        .otherwise("kept")
    )
    return (
        after.join(previous, "path", "left")
        .withColumn("change", change_type)
        .drop("earlier")
    )


def get_chunk_location(output: str, chunk_index: int) -> str:
    """Return the partition directory for a chunk of the initial build."""
    return storage.child(output, f"chunk={chunk_index}")


def _diff_paths(positions: DataFrame, embeddings: DataFrame) -> tuple[DataFrame, ...]:
    """Return the paths that were added, moved to another data file, and removed.

    Data files are immutable, so a path that is still in the same file has unchanged content.
    """
    first_positions = positions.groupBy("path").agg(
        F.min(struct(DATA_FILE, FILE_ROW)).alias("place")
    )
    lineage = embeddings.select(
        "path", struct("content_sha256", "source_file").alias("origin")
    )
    joined = first_positions.select("path", "place.*").join(lineage, "path", "full")
    diff = materialize_to_parquet(
        joined.filter(
            ~coalesce(col(DATA_FILE) == col("origin.source_file"), lit(False))
        ),
        "pending",
    )
    is_added = isnull("origin")
    is_removed = isnull(DATA_FILE)
    return (
        diff.filter(is_added),
        diff.filter(~is_added & ~is_removed),
        diff.filter(is_removed),
    )


def _filter_changed_content(moved: DataFrame, file_scan: DataFrame) -> DataFrame:
    digest = sha2("content", 256).alias("digest")
    digests = [
        chunk.select("path", digest)
        for chunk in _iter_chunks(moved, file_scan, FILES_PER_CHUNK)
    ]
    if not digests:
        return moved.limit(0)
    current_digests = reduce(
        DataFrame.union, (materialize_to_parquet(chunk, "digests") for chunk in digests)
    )
    is_unchanged = col("digest").eqNullSafe(col("origin.content_sha256"))
    return moved.join(current_digests, "path").filter(~is_unchanged).drop("digest")


def _iter_chunks(
    positions: DataFrame, file_scan: DataFrame, files_per_chunk: int
) -> Iterator[DataFrame]:
    """Yield the rows of ``file_scan`` at ``positions``, one range of data files at a time."""
    if positions.isEmpty():
        return
    bucket = struct(DATA_FILE, floor(col(FILE_ROW) / _BITMAP_ROWS).alias("number"))
    bit_pos = (col(FILE_ROW) % _BITMAP_ROWS).cast("int")
    bitmap_agg = bitmap_construct_agg(bit_pos).alias("bits")
    remaining = bitmaps = materialize_to_parquet(
        positions.groupBy(bucket.alias("stretch")).agg(bitmap_agg), "bitmaps"
    )
    byte = conv(F.hex(substring("bits", shiftright(bit_pos, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_selected = (bucket == col("stretch")) & (bit_get(byte, bit_pos % 8) == 1)
    while (
        chunk := remaining.select("stretch.*")
        .orderBy(DATA_FILE, "number")
        .take(files_per_chunk)
    ):
        last_bucket = struct(
            lit(chunk[-1][0]).alias(DATA_FILE), lit(chunk[-1][1]).alias("number")
        )
        pruned_scan = file_scan.filter(
            col(DATA_FILE).between(chunk[0][0], chunk[-1][0])
        )
        chunk_bitmaps = broadcast(remaining.filter(col("stretch") <= last_bucket))
        yield pruned_scan.join(chunk_bitmaps, is_selected, "left_semi")
        remaining = bitmaps.filter(col("stretch") > last_bucket)


def _list_committed_chunks(spark: SparkSession, output: str) -> list[str]:
    chunks: list[str] = []
    while storage.is_committed(
        spark, location := get_chunk_location(output, len(chunks))
    ):
        chunks.append(location)
    return chunks


def _next_chunk_location(spark: SparkSession, output: str) -> str:
    return get_chunk_location(output, len(_list_committed_chunks(spark, output)))


def _commit_marker_location(output: str) -> str:
    return storage.child(output, storage.COMMIT_MARKER)
