"""Broadcast and collect helpers that enforce size limits."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from pixelfold.runtime.partitioning import is_small_input

MAX_BROADCAST_BYTES = 128 << 20
MAX_MODEL_BYTES = 1 << 30

# Per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 48


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Measure a DataFrame of join keys and return whether it is within the broadcast limit."""
    string_cols = [col(name).cast("string") for name in keys_df.columns]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _ROW_OVERHEAD_BYTES
    return (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the join keys are measured to fit; otherwise let Spark decide."""
    return (
        broadcast(keys_df)
        if not is_small_input(keys_df) and fits_broadcast(keys_df)
        else keys_df
    )


def broadcast_model(spark: SparkSession, model: Any, size: int) -> Broadcast:
    """Broadcast a model after checking its ``size`` in bytes, which depends only on its shape."""
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {size} bytes is over the limit of {MAX_MODEL_BYTES}"
        )
    return spark.sparkContext.broadcast(model)


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None
