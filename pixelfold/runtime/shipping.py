"""Make this package's code available on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from pixelfold.runtime.scratch import new_scratch_location
from pixelfold.runtime.storage import to_uri, write_bytes

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the Python workers' import path, once per application.

    A package imported from an archive was already distributed via ``--py-files`` and is skipped.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE.is_dir():
            return
        modules = {
            module.relative_to(_PACKAGE.parent).as_posix(): module.read_bytes()
            for module in _PACKAGE.rglob("*.py")
        }
        sc.addPyFile(write_archive(spark, modules, ".zip"))
        _shipped_contexts.add(sc)


def write_archive(
    spark: SparkSession, members: Mapping[str, bytes], suffix: str
) -> str:
    """Write ``members`` to a ZIP archive in the shared directory and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    location = new_scratch_location(spark, "code") + suffix
    write_bytes(spark, location, buffer.getvalue())
    return to_uri(location)
