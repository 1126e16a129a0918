"""DataFrame transformations shared by the text operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from pixelfold.runtime.bounded import (
    broadcast_if_small,
    broadcast_model,
    fits_broadcast,
)
from pixelfold.runtime.partials import aggregate_batches
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import default_settings

# Size limit for the document id bitset. Hitting it only increases the false positive rate.
MAX_PREFILTER_BYTES = 128 << 20

# Use large Arrow batches because each batch of ids allocates its own bitset.
_LARGE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(1 << 22)}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _UPPER, _UPPER.lower())


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a materialized ``lookup`` with one row per key.

    The lookup is broadcast if its measured size is small enough, and shuffled otherwise. Because
    it is read from storage rather than directly from an aggregation, Spark can split skewed keys.
    """
    return df.join(broadcast_if_small(lookup), on, how)


def fetch_texts(texts: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Join ``texts`` to a materialized table of selected documents with one row per ``doc_id``.

    If that table is too large to broadcast, a bitset of its hashed ids is broadcast instead and
    used to filter out most non-matching texts before the shuffle.
    """
    if fits_broadcast(selected_docs) or not (num_docs := selected_docs.count()):
        return texts.join(broadcast(selected_docs), "doc_id")
    num_bytes = min(MAX_PREFILTER_BYTES, 4 * num_docs)
    bit_index = pmod(xxhash64("doc_id"), lit(8 * num_bytes))

    def build_bitset(batch: pa.RecordBatch) -> np.ndarray:
        bitset = np.zeros(num_bytes, np.uint8)
        indices = batch[0].to_numpy()
        np.bitwise_or.at(bitset, indices >> 3, (1 << (indices & 7)).astype(np.uint8))
        return bitset

    @arrow_udf("boolean")
    def is_bit_set(column: pa.Array) -> pa.Array:
        indices = column.to_numpy()
        return pa.array(broadcast_bitset.value[indices >> 3] >> (indices & 7) & 1 == 1)

    with default_settings(texts.sparkSession, _LARGE_BATCHES):
        bitset = aggregate_batches(
            selected_docs.select(bit_index), build_bitset, np.bitwise_or, num_bytes
        )
    broadcast_bitset = broadcast_model(texts.sparkSession, bitset, num_bytes)
    return texts.filter(is_bit_set.asNondeterministic()(bit_index)).join(
        selected_docs, "doc_id"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with one row per integer id, for operators keyed by document.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is
    kept. Only the texts of duplicate ids are shuffled.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = (
        texts.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return texts
    duplicate_ids = broadcast_if_small(
        materialize_to_parquet(duplicate_ids, "repeated-ids")
    )
    deduplicated = (
        texts.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "anti").union(deduplicated)


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by a hash of their values, added as the ``lot`` column.

    Sorting by hash with a limit would send ``sample_size`` rows from every partition to one task.
    """
    hash_fraction = pmod(xxhash64(*df.columns), lit(1 << 52)) / (1 << 52)
    return df.withColumn("lot", hash_fraction).filter(
        col("lot") < sample_size / max(df.count(), 1)
    )


def split_duplicates(df: DataFrame, sort_key: Column) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into the first per ``digest`` by ``sort_key`` and the duplicates.

    Duplicates get a ``first`` column holding the sort key of the first occurrence. Only digests
    that occur more than once are joined back.
    """
    groups = df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("count")
    )
    duplicate_digests = materialize_to_parquet(
        groups.filter(col("count") > 1).drop("count"), "repeated-digests"
    )
    if fits_broadcast(duplicate_digests):
        joined = df.join(broadcast(duplicate_digests), "digest", "left")
    else:
        # Both outputs are read several times, so materialize the join to shuffle only once.
        joined = materialize_to_parquet(
            df.join(duplicate_digests, "digest", "left"), "marked"
        )
    is_duplicate = coalesce(col("first") != sort_key, lit(False))
    return joined.filter(~is_duplicate).drop("digest", "first"), joined.filter(
        is_duplicate
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows of the same group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group, each partition is summed independently, and only the partition
    totals are combined. ``df`` is read twice, so it should be cheap to compute.
    """

    def sum_preceding(window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value_col).over(preceding_rows), lit(0))

    # Nulls inside a struct compare as equal, which makes the join key null-safe.
    segment_key = struct(spark_partition_id().alias("_range"), *group_by)
    partitioned = materialize_to_parquet(
        df.repartitionByRange(*group_by, *order_by).withColumn("_piece", segment_key),
        "ranges",
    )
    totals = partitioned.groupBy("_piece").agg(F.sum(value_col).alias(value_col))
    group_window = Window.partitionBy(
        *[col("_piece")[key] for key in group_by]
    ).orderBy("_piece._range")
    offsets = materialize_to_parquet(
        totals.select("_piece", sum_preceding(group_window).alias("_offset")), "offsets"
    )
    prefix_sum = col("_offset") + sum_preceding(
        Window.partitionBy("_piece").orderBy(*order_by)
    )
    return join_lookup(partitioned, offsets, "_piece").select(
        *df.columns, prefix_sum.alias(output_col)
    )
