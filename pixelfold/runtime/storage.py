"""Commit markers and small-file I/O on any Hadoop-compatible file system.

Spark's readers skip ``_SUCCESS`` and cannot fetch a single file, so these helpers use the
session's Hadoop ``FileSystem`` directly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import suppress
from itertools import permutations
from urllib.parse import quote

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pixelfold.runtime.jvm import get_hadoop_path

COMMIT_MARKER = "_SUCCESS"

# Metadata log in which a streaming file sink records the files it has appended to a dataset.
SINK_LOG = "_spark_metadata"

# Exception types raised in Python when a Spark action or file system call fails.
SPARK_ERRORS = (PySparkException, Py4JError)


def child(location: str, *names: str) -> str:
    """Join the path segments ``names`` onto the directory ``location``."""
    return "/".join([location.rstrip("/"), *names])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def to_uri(location: str) -> str:
    """Percent-encode a location for APIs that expect a URI."""
    return quote(location, safe="/:@")


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return ``location`` as Spark reports it: an absolute path with a scheme."""
    fs, path = get_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def path_prefix(
    spark: SparkSession, source: str, relative_to: str | None = None
) -> str:
    """Return the path prefix of the files under ``source``, including the trailing slash."""
    root = qualify_location(spark, source).rstrip("/") + "/"
    base_prefix = "" if relative_to is None else path_prefix(spark, relative_to)
    if not root.startswith(base_prefix):
        raise ValueError(f"{source} does not lie in {relative_to}")
    return root.removeprefix(base_prefix)


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether ``location`` equals or is under ``directory``, after qualifying both."""
    return _with_trailing_slash(spark, location).startswith(
        _with_trailing_slash(spark, directory)
    )


def require_disjoint_locations(
    spark: SparkSession,
    written: Mapping[str, str | None],
    read: Mapping[str, str | None],
) -> None:
    """Raise ValueError if an output location overlaps any other location. None is ignored."""
    locations = {
        name: location for name, location in {**read, **written}.items() if location
    }
    for inner, outer in permutations(locations, 2):
        if written.keys() & {inner, outer} and is_within(
            spark, locations[inner], locations[outer]
        ):
            raise ValueError(
                f"The location of {inner} must not lie within that of {outer}"
            )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = get_hadoop_path(spark, location)
    return fs.exists(path)


def is_committed(spark: SparkSession, location: str) -> bool:
    """Return whether a dataset has a commit marker, indicating a completed write."""
    return exists(spark, child(location, COMMIT_MARKER))


def is_stream_output(spark: SparkSession, location: str) -> bool:
    """Return whether a dataset has a streaming sink log, which replaces the commit marker."""
    return exists(spark, child(location, SINK_LOG))


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, path = get_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = get_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, path = get_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, path = get_hadoop_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


class CreatedDirectories:
    """Tracks the directories created by this run, so that only those can be removed."""

    def __init__(self) -> None:
        self._created: set[str] = set()

    def __contains__(self, directory: str) -> bool:
        return directory in self._created

    def write(self, df: DataFrame, directory: str) -> None:
        """Write ``df`` as Parquet to a new directory, failing if it already exists."""
        df.write.mode("errorifexists").parquet(directory)
        self._created.add(directory)

    def remove(self, spark: SparkSession, directory: str) -> None:
        """Remove a directory created by :meth:`write`."""
        self._created.remove(directory)
        fs, path = get_hadoop_path(spark, directory)
        fs.delete(path, True)


def format_spark_error(error: Exception) -> str:
    """Return the message of a Spark error without its JVM stack trace."""
    return " ".join(str(error).split("\n\tat ")[0].split())


def _with_trailing_slash(spark: SparkSession, location: str) -> str:
    # Fall back to the unqualified location if its file system is unreachable.
    with suppress(*SPARK_ERRORS):
        location = qualify_location(spark, location)
    return location.rstrip("/") + "/"
