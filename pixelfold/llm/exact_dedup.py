"""Exact deduplication against a persisted index of previously seen texts.

The index is sharded by digest. Each shard is one row containing a minimal perfect hash of its
distinct digests and, for each slot, the full digest, the canonical document id and the duplicate
group size. Only digests are shuffled, never texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    max_by,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from pixelfold.llm.arrays import binary_array, flatten_bytes
from pixelfold.llm.frames import join_lookup, null_to_empty
from pixelfold.llm.perfect_hash import PerfectHash
from pixelfold.llm.tables import LARGE_ROW_OPTIONS
from pixelfold.runtime.scratch import new_scratch_location, materialize_to_parquet
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.shipping import ship_package
from pixelfold.sources.tables import scan_parquet

# Target number of digests per shard, and the approximate limit on lookups per probe batch.
SHARD_ROWS = 1 << 17

_SHARD_SCHEMA = (
    "shard int, shard_count int, level_sizes array<bigint>, bits binary, digests binary,"
    " keep_ids array<bigint>, group_sizes array<bigint>"
)
_PROBED_SCHEMA = (
    "doc_id bigint, digest binary, length int, keep_id bigint, group_size bigint"
)


@dataclass(frozen=True)
class DigestIndex:
    """The shards of an index and the shard count used to hash-partition digests."""

    shards: DataFrame
    shard_count: int


def fingerprint(docs_df: DataFrame) -> DataFrame:
    """Materialize ``doc_id, digest, length`` for each row, the only columns needed downstream.

    The digest is the SHA-256 of the text with ASCII whitespace removed, so null, empty and blank
    texts share a digest. ``length`` is the number of code points in the original text.
    """
    text = null_to_empty("text")
    digest = unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))
    columns = (
        col("doc_id").cast("long"),
        digest.alias("digest"),
        length(text).alias("length"),
    )
    return materialize_to_parquet(docs_df.select(*columns), "fingerprints")


def build_index(history_df: DataFrame, location: str | None = None) -> DigestIndex:
    """Build a fingerprint index at a new ``location``, by default in the shared scratch directory.

    The canonical document among duplicates is the longest, with ties broken by smallest id
    (nulls last).
    """
    return _write_index(
        _select_canonical_docs(history_df), history_df.count(), location
    )


def extend_index(
    index: DigestIndex, batch_df: DataFrame, location: str | None = None
) -> DigestIndex:
    """Write a new index that merges in a batch of fingerprints, keeping existing canonical ids."""

    def unpack_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            digests, _ = flatten_bytes(shard["digests"])
            digests = binary_array(digests, np.arange(0, len(digests) + 1, 32))
            columns = [
                digests,
                shard["keep_ids"].flatten(),
                shard["group_sizes"].flatten(),
            ]
            yield pa.record_batch(columns, ["digest", "keep_id", "group_size"])

    existing_df = index.shards.mapInArrow(
        unpack_shards, "digest binary, keep_id bigint, group_size bigint"
    )
    combined_df = existing_df.withColumn("age", lit(1)).union(
        _select_canonical_docs(batch_df).withColumn("age", lit(0))
    )
    canonical_df = combined_df.groupBy("digest").agg(
        max_by("keep_id", "age"), F.sum("group_size")
    )
    existing_count = index.shards.agg(F.sum(size("keep_ids"))).first()[0] or 0
    return _write_index(
        canonical_df.toDF(*existing_df.columns),
        existing_count + batch_df.count(),
        location,
    )


def load_index(spark: SparkSession, location: str) -> DigestIndex:
    """Load an index written by :func:`build_index`."""
    shards_df = scan_parquet(spark, location, schema=_SHARD_SCHEMA)
    return DigestIndex(shards_df, shards_df.agg(F.max("shard_count")).first()[0] or 1)


def find_exact_duplicates(fingerprints_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, in_history`` for each fingerprint.

    Texts found in the index get the stored canonical id and group size. Unmatched texts are
    deduplicated among themselves by the same rule. Duplicate rows are each counted and get the same
    result. With an empty index this is plain deduplication, and empty input produces no rows.
    """
    probed_df = materialize_to_parquet(
        _probe_index(fingerprints_df, index), "probed-digests"
    )
    in_history = col("group_size").isNotNull()
    unmatched_df = probed_df.filter(~in_history).drop("keep_id", "group_size")
    new_docs_df = join_lookup(
        unmatched_df,
        materialize_to_parquet(_select_canonical_docs(unmatched_df), "new-winners"),
        "digest",
    )
    matched_df = probed_df.filter(in_history).withColumn("in_history", lit(True))
    return matched_df.unionByName(
        new_docs_df.withColumn("in_history", lit(False))
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
    )


def drop_exact_duplicates(docs_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows whose ids :func:`find_exact_duplicates` keeps, preserving all columns.

    Rows with a null id cannot be distinguished, so they are all retained.
    """
    results_by_id = find_exact_duplicates(fingerprint(docs_df), index).groupBy("doc_id")
    duplicate_ids_df = (
        results_by_id.agg(bool_or("kept").alias("kept"))
        .filter(~col("kept"))
        .drop("kept")
    )
    return join_lookup(
        docs_df, materialize_to_parquet(duplicate_ids_df, "dropped"), "doc_id", "anti"
    ).select(docs_df["*"])


def _select_canonical_docs(fingerprints_df: DataFrame) -> DataFrame:
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id")
    keep_id = F.min(sort_key)["doc_id"].alias("keep_id")
    group_size = count("*").alias("group_size")
    return fingerprints_df.groupBy("digest").agg(keep_id, group_size)


def _write_index(
    canonical_df: DataFrame, max_digests: int, location: str | None
) -> DigestIndex:
    spark = canonical_df.sparkSession
    ship_package(spark)
    shard_count = max(task_slots(spark), math.ceil(max_digests / SHARD_ROWS))

    def build_shard(key: tuple[pa.Scalar], entries: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(entries["digest"])
        perfect_hash = PerfectHash.build(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        return pa.table(
            {
                "shard": pa.array(key, pa.int32()),
                "shard_count": pa.array([shard_count], pa.int32()),
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.words.tobytes()],
                "digests": [digests[slot_order].tobytes()],
                "keep_ids": _as_list(entries["keep_id"].take(slot_order)),
                "group_sizes": _as_list(entries["group_size"].take(slot_order)),
            }
        )

    location = location or new_scratch_location(spark, "digest-index")
    entries_by_shard = canonical_df.withColumn("shard", _shard_id(shard_count)).groupBy(
        "shard"
    )
    shards_df = entries_by_shard.applyInArrow(build_shard, _SHARD_SCHEMA)
    shards_df.write.options(**LARGE_ROW_OPTIONS).parquet(location)
    return load_index(spark, location)


def _probe_index(fingerprints_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Look up each digest in its shard.

    Lookups for a skewed shard, e.g. from a heavily duplicated text, are salted into several splits.
    """
    ship_package(fingerprints_df.sparkSession)
    keyed_df = fingerprints_df.withColumn("shard", _shard_id(index.shard_count))
    rows_per_split = min(
        SHARD_ROWS, 1 + 2 * fingerprints_df.count() // index.shard_count
    )
    split_counts_df = keyed_df.groupBy("shard").agg(
        ceil(count("*") / rows_per_split).alias("pieces")
    )
    split_counts_df = materialize_to_parquet(split_counts_df, "shard-pieces")
    salt = pmod(xxhash64("doc_id"), "pieces")
    probes_df = join_lookup(keyed_df, split_counts_df, "shard").withColumn(
        "piece", salt
    )
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    shards_df = (
        join_lookup(index.shards, split_counts_df, "shard")
        .withColumn("piece", all_salts)
        .drop("pieces")
    )
    cogrouped = probes_df.groupBy("shard", "piece").cogroup(
        shards_df.groupBy("shard", "piece")
    )
    return cogrouped.applyInArrow(_probe_shard, _PROBED_SCHEMA)


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    keep_ids = group_sizes = pa.nulls(probes.num_rows, pa.int64())
    if probes.num_rows and shard.num_rows:
        bits = np.frombuffer(shard["bits"][0].as_py(), "<u8")
        digests = _digests_to_uint64(probes["digest"])
        slots = PerfectHash(bits, shard["level_sizes"][0].as_py()).slots(digests)
        slots = pa.array(
            slots,
            mask=(_digests_to_uint64(shard["digests"])[slots] != digests).any(axis=1),
        )
        keep_ids = shard["keep_ids"][0].values.take(slots)
        group_sizes = shard["group_sizes"][0].values.take(slots)
    result = probes.select(["doc_id", "digest", "length"])
    return result.append_column("keep_id", keep_ids).append_column(
        "group_size", group_sizes
    )


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count)).cast("int")


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 4)


def _as_list(values: pa.ChunkedArray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())
