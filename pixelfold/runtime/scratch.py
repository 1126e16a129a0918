"""Scratch storage for intermediate data that must survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``. Results are read from
it lazily, so the library never cleans it up; configure a retention policy on the directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pixelfold.runtime.session import is_local_mode
from pixelfold.runtime.storage import child, escape_glob, qualify_location

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pixelfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return qualify_location(
        spark,
        child(ensure_shared_dir(spark), f"pixelfold-{purpose}-{uuid.uuid4().hex}"),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, has a known size and supports column pruning.
    """
    location = new_scratch_location(df.sparkSession, purpose)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(location))
