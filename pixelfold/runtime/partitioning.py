"""Choose partition counts based on input size and cluster size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from pixelfold.runtime import jvm
from pixelfold.runtime.session import task_slots

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Minimum input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 << 10

# Maximum splits per task, which bounds its run time and the work lost if it fails.
SPLITS_PER_TASK = 16


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to justify an extra pass to profile or prune it."""
    return jvm.input_bytes(df) <= jvm.get_broadcast_threshold(df.sparkSession)


def count_full_splits(df: DataFrame) -> int:
    """Return the number of full-sized splits in the input files of ``df``."""
    return jvm.input_bytes(df) // jvm.get_max_partition_bytes(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split; return larger ones unchanged."""
    size_bytes = jvm.input_bytes(df)
    num_slots = task_slots(df.sparkSession)
    num_partitions = min(num_slots, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_slots * _MIN_SPLIT_BYTES
        else df
    )


def choose_coalesced_partitions(df: DataFrame) -> int:
    """Choose a partition count to coalesce to: one per core, and more for large inputs.

    The core count alone is unreliable: an autoscaling cluster may report two at planning time.
    """
    num_splits = jvm.estimate_source_bytes(df) / jvm.get_max_partition_bytes(
        df.sparkSession
    )
    return max(task_slots(df.sparkSession), math.ceil(num_splits / SPLITS_PER_TASK))


def choose_partitions_by_size(df: DataFrame, task_bytes: int) -> int:
    """Choose a multiple of the core count that limits each partition to about ``task_bytes``.

    Cached data is measured by its in-memory size, which can be many times its size on disk.
    """
    size_bytes = jvm.get_cached_bytes(df) or jvm.estimate_source_bytes(df)
    num_slots = task_slots(df.sparkSession)
    return num_slots * math.ceil(size_bytes / (num_slots * task_bytes))


def coalesce_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits to reduce the number of partial results to merge."""
    return df.coalesce(choose_coalesced_partitions(df))


def limit_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Limit the partition count without leaving cores idle in the upstream stage.

    A plain file scan has no upstream computation, so it is coalesced without a shuffle.
    """
    if (
        partitions >= task_slots(df.sparkSession)
        or is_small_input(df)
        or jvm.is_plain_scan(df)
    ):
        return df.coalesce(partitions)
    return df.repartition(partitions)
