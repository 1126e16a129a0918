"""Ranking, joins and deduplication for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from pixelfold.runtime.session import task_slots


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``rank_col`` if given.

    No task sorts an entire group, only its top ``n`` rows from each input partition. For small
    ``n``, Spark does this by applying a window group limit before the shuffle. Above Spark's
    threshold, groups are first ranked within each input partition.
    """

    def filter_top_n(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("_place", row_number).filter(col("_place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = df.withColumn("_piece", spark_partition_id())
        df = filter_top_n(with_partition_id_df, [*group_by, "_piece"]).drop(
            "_piece", "_place"
        )
    ranked_df = filter_top_n(df, group_by)
    return (
        ranked_df.drop("_place")
        if rank_col is None
        else ranked_df.withColumnRenamed("_place", rank_col)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``join_key``, using salting to avoid skew.

    The salt is a hash of ``salt_by``, and each lookup row is replicated only for the salts that
    occur with its key. AQE skew join handling does not apply when ``lookup_df`` is an aggregate.
    """
    salt = pmod(xxhash64(salt_by), lit(task_slots(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on the integer column ``key``.

    In a streaming query, Spark would shuffle all duplicates of a key to one task, so each Arrow
    batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
