"""Aggregate a table into one fixed-size NumPy summary, such as a covariance matrix."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pixelfold.runtime.partitioning import (
    choose_coalesced_partitions,
    choose_partitions_by_size,
)
from pixelfold.runtime.shipping import ship_package

Summary = TypeVar("Summary")

# Input limits for a single merge step, including the final merge on the driver.
MAX_MERGED_BYTES = 256 << 20
MAX_FAN_IN = 64

# The fan-in exceeds _NARROW_FAN_IN only if the summaries' total size stays within this limit.
_WIDE_MERGE_BYTES = 48 << 20
_NARROW_FAN_IN = 8


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int,
    max_fan_in: int = MAX_FAN_IN,
    task_bytes: int | None = None,
) -> Summary | None:
    """Summarize each Arrow batch of ``df`` and merge the results. Return None if ``df`` is empty.

    A summary can be as large as an input split, so each task aggregates multiple splits, up to
    about ``task_bytes`` if given. The partial aggregates are then combined in a tree reduction
    whose fan-in is derived from ``summary_bytes``.
    """

    def reduce_summaries(summaries: Iterable[Summary]) -> Summary | None:
        acc = None
        for summary in summaries:
            acc = summary if acc is None else merge(acc, summary)
            # Release this summary before the next one is computed.
            del summary
        return acc

    def serialize(summary: Summary | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(summary, pickle.HIGHEST_PROTOCOL)]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            pickle.loads(item.as_buffer())
            for batch in batches
            for item in batch["summary"]
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return serialize(
            reduce_summaries(summarize(batch) for batch in batches if batch.num_rows)
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(reduce_summaries(deserialize(batches)))

    ship_package(df.sparkSession)
    num_partitions = choose_coalesced_partitions(df)
    if task_bytes is not None:
        num_partitions = max(num_partitions, choose_partitions_by_size(df, task_bytes))
    target_fan_in = max(_NARROW_FAN_IN, _WIDE_MERGE_BYTES // summary_bytes)
    fan_in = max(2, min(target_fan_in, max_fan_in, MAX_MERGED_BYTES // summary_bytes))
    partials_df = df.coalesce(num_partitions).mapInArrow(
        summarize_partition, "summary binary"
    )
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        # Round-robin would send each task's single row to a random partition, causing skew.
        keyed_df = partials_df.withColumn("task", spark_partition_id())
        partials_df = keyed_df.repartitionById(num_partitions, "task").mapInArrow(
            merge_partition, "summary binary"
        )
    return reduce_summaries(deserialize(partials_df.toArrow().to_batches()))
