"""Read files from an inventory table, for directory trees too large to list.

Spark holds file listings on the driver, which fails at tens of millions of files. Object stores
and HDFS can export their listing as a table instead, and this module processes that table without
collecting it to the driver.

Files are opened through PyArrow, which reads credentials from the executors' environment rather
than from the Hadoop configuration.
"""

import logging
import math
import re
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    isnotnull,
    lit,
    timestamp_micros,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pixelfold.functions.paths import IMAGE_GLOB, is_hidden, name_matches
from pixelfold.runtime.jvm import get_max_partition_bytes
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.shipping import ship_package
from pixelfold.runtime.storage import path_prefix, to_uri

log = logging.getLogger(__name__)

INVENTORY_SCHEMA = "path string"

# Estimated cost of opening a file, used when sizing partitions.
OPEN_COST_BYTES = 16 << 10

# Small-object reads are latency-bound, so each task issues concurrent requests.
_CONCURRENT_READS = 16

# Threads are a net cost on fast disks, so a slice switches to the thread pool only after this long.
_SLOW_READ_THRESHOLD_SECONDS = 0.01

# Per task: the number of files held in memory at once, and the total number of status lookups.
_SLICE_ROWS = 128
_LOOKUPS_PER_TASK = 100_000


def read_listed_files(
    inventory_df: DataFrame,
    source: str,
    glob: str = IMAGE_GLOB,
    relative_to: str | None = None,
) -> DataFrame:
    """Read the inventory's files in the same format as :func:`~pixelfold.sources.tree.scan_tree`.

    ``inventory_df`` holds each file's ``path`` relative to ``source``, and may be stale or contain
    duplicates. Modification times and lengths come from the file system. Missing files are skipped
    and their count is logged. If all are missing, the inventory is assumed to describe another
    directory and ValueError is raised.

    Paths are sorted before content is read, which clusters the output by label without shuffling
    image data. A file deleted between the status lookup and the read has null content.
    """
    spark = inventory_df.sparkSession
    root = path_prefix(inventory_df.sparkSession, source)
    ship_package(spark)
    paths_df = inventory_df.where(name_matches(glob) & ~is_hidden(col("path"))).select(
        "path"
    )
    num_partitions = max(
        task_slots(spark), math.ceil(inventory_df.count() / _LOOKUPS_PER_TASK)
    )
    status = _fetch_per_file(
        root, _get_file_status, "struct<micros:bigint,length:bigint>"
    ).alias("status")
    status_df = materialize_to_parquet(
        paths_df.repartition(num_partitions, "path").distinct().select("path", status),
        "inventory",
    )
    read_cost = F.sum(col("status.length") + OPEN_COST_BYTES)
    num_listed, num_existing, total_bytes = status_df.agg(
        count("*"), count("status"), read_cost
    ).first()
    if num_listed and not num_existing:
        raise ValueError(f"The inventory's paths do not lead to files below {source}")
    if num_existing < num_listed:
        log.warning(
            "%d of the %d listed images no longer exist",
            num_listed - num_existing,
            num_listed,
        )

    num_partitions = max(
        task_slots(spark),
        math.ceil((total_bytes or 0) / get_max_partition_bytes(spark)),
    )
    files_df = status_df.where(isnotnull("status")).repartitionByRange(
        num_partitions, "path"
    )
    return files_df.sortWithinPartitions("path").select(
        concat(lit(path_prefix(spark, source, relative_to)), "path").alias("path"),
        timestamp_micros("status.micros").alias("modification_time"),
        "status.length",
        _fetch_per_file(root, _read_file_content, "binary").alias("content"),
    )


def _get_file_status(file_system: FileSystem, path: str) -> tuple[int, int] | None:
    file_info = file_system.get_file_info(path)
    return (
        (file_info.mtime_ns // 10**6 * 1000, file_info.size)
        if file_info.is_file
        else None
    )


def _read_file_content(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _fetch_per_file(
    root: str, fetch: Callable[[FileSystem, str], object], return_type: str
) -> Column:
    """Return a column that applies ``fetch`` to each row's ``path``, resolved against ``root``."""
    root_uri = to_uri(re.sub(r"^s3[an]:", "s3:", root))
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def fetch_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root_dir = FileSystem.from_uri(root_uri)

        def fetch_one(path: str) -> object:
            return fetch(file_system, f"{root_dir.rstrip('/')}/{path}")

        def fetch_slice(paths: list[str]) -> list[object]:
            results = []
            deadline = time.monotonic() + _SLOW_READ_THRESHOLD_SECONDS
            while len(results) < len(paths) and time.monotonic() < deadline:
                results.append(fetch_one(paths[len(results)]))
            return [*results, *pool.map(fetch_one, paths[len(results) :])]

        with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
            for batch in batches:
                for start in range(0, len(batch), _SLICE_ROWS):
                    paths = batch.slice(start, _SLICE_ROWS).to_pylist()
                    yield pa.array(fetch_slice(paths), arrow_type)

    # Mark the UDF nondeterministic so that a filter on the result does not fetch every file twice.
    return fetch_all.asNondeterministic()("path")
