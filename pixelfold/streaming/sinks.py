"""Idempotent sinks and helpers for running streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelfold.runtime import storage
from pixelfold.runtime.session import default_settings, shuffle_defaults
from pixelfold.sources.tree import small_file_settings
from pixelfold.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Use RocksDB to keep unbounded state, such as deduplication keys, on disk instead of on the heap.
# Spark pins the state store provider in the checkpoint when a stream first starts.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_parquet(
    stream: DataFrame, location: str, checkpoint: str
) -> DataStreamWriter:
    """Append to a Parquet dataset, whose sink log hides uncommitted files from Spark readers.

    The log would also hide existing batch job output, so such a location raises ``ValueError``.
    """
    spark = stream.sparkSession
    if storage.is_stream_output(spark, location):
        last_batch_id = _get_last_batch_id(
            spark, storage.child(location, storage.SINK_LOG)
        )
        validate_output_checkpoint(spark, location, last_batch_id, checkpoint)
    elif VersionedTable(spark, location, stream.schema.toDDL()).exists():
        raise ValueError(
            f"A stream cannot append to {location}, which a batch job wrote"
        )
    writer = stream.writeStream.format("parquet").option("path", location)
    return writer.option("checkpointLocation", checkpoint)


def append_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    location: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Write each micro-batch to its own partition with ``write_batch``; a replay overwrites it."""
    spark = stream.sparkSession
    validate_output_checkpoint(
        spark, location, _get_last_batch_id(spark, location), checkpoint
    )
    if not storage.exists(spark, location):
        storage.write_bytes(spark, storage.child(location, "_started"), b"")

    def write_partition(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, storage.child(location, f"batch={batch_id}"))

    return for_each_batch(stream, write_partition, checkpoint)


def validate_output_checkpoint(
    spark: SparkSession, output: str, last_batch_id: int, checkpoint: str
) -> None:
    """Raise if the output is ahead of the checkpoint, as new batches would look like replays."""
    if last_batch_id > _get_last_batch_id(spark, storage.child(checkpoint, "offsets")):
        raise ValueError(f"{output} belongs to a stream with another checkpoint")


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Call ``process_batch`` on every micro-batch. The last batch may be replayed on restart."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def upsert_totals(
    totals: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Write a streaming aggregate, upserting only the groups that each micro-batch changed."""
    writer = for_each_batch(totals, lambda batch, _: table.upsert(batch), checkpoint)
    return writer.outputMode("update")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, with defaults for any unset state store, small-file and shuffle settings."""
    defaults = (
        _STATE_STORE_SETTINGS | small_file_settings(spark) | shuffle_defaults(spark)
    )
    with default_settings(spark, defaults):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("The stream has caught up with its input")


def _get_last_batch_id(spark: SparkSession, directory: str) -> int:
    """Return the highest batch ID in a stream's log or output directory, or -1 if there is none."""
    names = storage.list_child_names(spark, directory)
    names = [name.removeprefix("batch=").removesuffix(".compact") for name in names]
    return max((int(name) for name in names if name.isdecimal()), default=-1)
