"""List a large directory tree on the executors.

Spark's built-in listing collects an entry for every file on the driver. A file system mounted on
all nodes can instead be traversed breadth-first, producing the inventory as a DataFrame.
"""

import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.shipping import ship_package
from pixelfold.runtime.storage import path_prefix

# Up to this many files and directories, listing on the driver is faster than on the executors.
MAX_DRIVER_ENTRIES = 10_000

_LOCAL_FILE_SCHEME = "file:"
_ENTRIES_PER_BATCH = 10_000

# The Hadoop shell adds this suffix to a file while it is being copied.
_IN_PROGRESS_SUFFIX = "._COPYING_"


def is_large_mounted_tree(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a mounted tree over the driver's entry limit, stopping early."""
    root = path_prefix(spark, source)
    if not root.startswith(_LOCAL_FILE_SCHEME) or not os.path.isdir(
        root.removeprefix(_LOCAL_FILE_SCHEME)
    ):
        return False
    pending_dirs, entry_count = [""], 0
    while pending_dirs:
        for path, is_dir in _iter_visible_entries(root, pending_dirs.pop()):
            entry_count += 1
            if entry_count > MAX_DRIVER_ENTRIES:
                return True
            if is_dir:
                pending_dirs.append(path)
    return False


def walk_tree(spark: SparkSession, source: str) -> DataFrame:
    """Return the relative ``path`` of every non-hidden file under a mounted directory."""
    root = path_prefix(spark, source)

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dir_paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry for path in dir_paths for entry in _iter_visible_entries(root, path)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["path", "is_folder"]
            )

    ship_package(spark)
    pending_dirs = create_local_df(spark, "path string", [""])
    file_dfs = []
    while dir_count := pending_dirs.count():
        partitioned_dirs = pending_dirs.repartition(min(dir_count, task_slots(spark)))
        level_df = materialize_to_parquet(
            partitioned_dirs.mapInArrow(list_dirs, "path string, is_folder boolean"),
            "walk",
        )
        file_dfs.append(level_df.filter("NOT is_folder").select("path"))
        pending_dirs = level_df.filter("is_folder").select("path")
    return reduce(DataFrame.union, file_dfs)


def _iter_visible_entries(root: str, directory: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_dir)`` for each visible entry in a directory, relative to ``root``."""
    with os.scandir(root.removeprefix(_LOCAL_FILE_SCHEME) + directory) as entries:
        for entry in entries:
            if _is_visible(entry.name) and (entry.is_dir() or entry.is_file()):
                yield (
                    f"{directory}/{entry.name}" if directory else entry.name
                ), entry.is_dir()


def _is_visible(name: str) -> bool:
    """Return False for names that Spark's listing skips, including those with invalid UTF-8."""
    is_utf8 = name.encode(errors="replace").decode() == name
    return (
        is_utf8
        and not name.startswith((".", "_"))
        and not name.endswith(_IN_PROGRESS_SUFFIX)
    )
