"""Helpers for building, combining and caching DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelfold.runtime.session import default_settings

CACHED_PIECE_BYTES = 32 << 20


def create_local_df(spark: SparkSession, schema: str, *columns: Sequence) -> DataFrame:
    """Build a DataFrame from one sequence per column.

    Using Arrow creates a local relation, which Spark reads without starting Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Build a DataFrame that the optimizer can treat as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine summaries of at most one row each into one row; Spark computes them concurrently."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


@contextmanager
def cached(df: DataFrame, size: int = 0) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block and unpersist it even if the block raises.

    Lineage is preserved, so partitions are recomputed after executor loss. If the expected ``size``
    in bytes is large, the shuffle output is split into partitions of ``CACHED_PIECE_BYTES`` and
    materialized eagerly, so downstream stages can be planned from its actual size.
    """
    num_partitions = math.ceil(size / CACHED_PIECE_BYTES)
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    split_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    # Let AQE coalesce a small result; otherwise it is cached with the full shuffle partition count.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(df.sparkSession, split_conf if is_large else coalesce_conf):
        df.persist()
    try:
        if is_large:
            df.count()
        yield df
    finally:
        df.unpersist()
