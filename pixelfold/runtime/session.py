"""Cluster parallelism helpers and defaults for Spark settings that the user has not set."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark keeps several off-heap copies of each Arrow batch, in buffers that grow by doubling.
# Batches of this size fit in 8 MB buffers, whereas the 64 MB default needs 128 MB buffers.
BATCH_BYTES = 7 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster.

    An autoscaling cluster reports few cores before its first job, so outside local mode an explicit
    ``spark.sql.shuffle.partitions`` is used as a lower bound.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS, None) or 0))


def shuffle_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for shuffles that Spark does not coalesce, such as in streaming queries.

    In local mode, the default of 200 partitions would spend most of the run time on empty tasks.
    """
    return {_SHUFFLE_PARTITIONS: str(task_slots(spark))} if is_local_mode(spark) else {}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless the user has set a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding those the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
