"""Queries that incrementally update stored images and features from change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from pixelfold.functions.paths import has_image_name
from pixelfold.functions.vectors import l2_norm
from pixelfold.operators.changes import measure_staleness
from pixelfold.plans.refresh import read_with_timestamps, refresh_compacted_table
from pixelfold.plans.resumable import (
    classify_changes,
    embed_collection,
    read_embeddings,
)
from pixelfold.queries.sql_fragments import IS_IMAGE_FILE, LABEL
from pixelfold.runtime.scratch import new_scratch_location
from pixelfold.sources.compaction import compact_files
from pixelfold.sources.network import read_network
from pixelfold.sources.tables import read_table


def refresh_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the listed files, merge in the uploads and return the refreshed table."""
    compacted_path = _compact_listed_files(spark, data_dir)
    refresh_compacted_table(
        compacted_path, read_table(spark, data_dir, "image_uploads")
    )
    digest = sha2("content", 256).alias("content_sha256")
    return read_with_timestamps(spark, compacted_path, "label", digest).select(
        "path", "label", "changed_at", "content_sha256"
    )


REFRESH_COMPACTED_SQL = f"""
SELECT path, {LABEL} AS label, changed_at, sha256(content) AS content_sha256
FROM (
    SELECT path, modification_time AS changed_at, NULL AS upload_id, 'put' AS kind, content
    FROM image_files
    UNION ALL
    SELECT path, event_time, upload_id, kind, content FROM image_uploads
)
WHERE {IS_IMAGE_FILE}
QUALIFY kind = 'put' AND octet_length(content) > 0
    AND row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, upload_id DESC) = 1
"""


def compacted_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per label how stale a snapshot of the listed files is relative to the uploads."""
    files = read_table(spark, data_dir, "image_files")
    return measure_staleness(files, read_table(spark, data_dir, "image_uploads"))


COMPACTED_STALENESS_SQL = f"""
WITH paths AS (
    SELECT path, {LABEL} AS label, listed, content_sha256 AS latest
    FROM (SELECT path, sha256(content) AS listed FROM image_files WHERE length > 0 AND {IS_IMAGE_FILE})
    FULL JOIN ({REFRESH_COMPACTED_SQL}) USING (path)
)
SELECT label,
    count(*) FILTER (listed IS NULL) AS added,
    count(*) FILTER (latest IS NULL) AS removed,
    count(*) FILTER (listed <> latest) AS replaced,
    count(*) FILTER (listed = latest) AS unchanged,
    (list(path || listed ORDER BY path) FILTER (listed IS NOT NULL))[:45] IS DISTINCT FROM
    (list(path || latest ORDER BY path) FILTER (latest IS NOT NULL))[:45] AS sample_changed
FROM paths GROUP BY label
"""


def incremental_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the listed files, then apply the uploads and embed only new or changed images."""
    compacted_path = _compact_listed_files(spark, data_dir)
    output_path = new_scratch_location(spark, "features")
    network = read_network(spark, data_dir)
    embed_collection(spark, compacted_path, output_path, network)
    before = read_embeddings(spark, output_path)
    refresh_compacted_table(
        compacted_path, read_table(spark, data_dir, "image_uploads")
    )
    embed_collection(spark, compacted_path, output_path, network)
    after = read_embeddings(spark, output_path).withColumn(
        "feature_norm", l2_norm("features")
    )
    return classify_changes(before, after).select(
        "path", "label", "change", "feature_norm"
    )


def _compact_listed_files(spark: SparkSession, data_dir: str) -> str:
    compacted_path = new_scratch_location(spark, "compacted")
    compact_files(
        read_table(spark, data_dir, "image_files").filter(has_image_name()),
        compacted_path,
    )
    return compacted_path
