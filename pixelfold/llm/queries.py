"""Predefined ``(spark, data_dir)`` jobs over the tables in :mod:`tables`, one per operator."""

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pixelfold.llm import (
    chat,
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    token_shards,
    toxicity,
    url_filter,
)
from pixelfold.llm.frames import join_lookup
from pixelfold.llm.tables import read_table
from pixelfold.runtime.scratch import new_scratch_location, materialize_to_parquet
from pixelfold.runtime.session import limit_arrow_batch_size
from pixelfold.runtime.shipping import ship_package

SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

TOKENIZER_NAME = "byte_bpe_50k.json"


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on labelled documents and return every document's expected severity."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels"), grade="toxic"
    )
    return toxicity.grade_toxicity(docs, model).drop("probabilities")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, assigning the source weights 5, 2 and 1 round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards and return their offsets and checksums."""
    return write_and_check_tokens(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return near_dedup.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are similar to an earlier line in the corpus."""
    return line_dedup.remove_similar_lines(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus by digest and look up the canonical copy of every document."""
    fingerprints = exact_dedup.fingerprint(read_table(spark, data_dir, "documents"))
    index = exact_dedup.build_index(fingerprints)
    return exact_dedup.find_exact_duplicates(fingerprints, index).drop("in_history")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and count and hash the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on heuristic labels and return every document's probability of being clean."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs))


def chat_digests(
    turns: DataFrame, turns_per_record: int = chat.TURNS_PER_RECORD
) -> DataFrame:
    """Format conversations, then parse the turns and loss spans back out and hash their text."""
    records = chat.format_chats(turns, turns_per_record)
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    parsed = records.withColumn("turns", chat.parse_chat("formatted")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        length("formatted").cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("lines"),
        array_join(chat.extract_loss_texts("formatted", "loss_spans"), "").alias(
            "loss"
        ),
    )
    return _digest_conversations(parsed, turns, turns_per_record)


def write_and_check_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token shards, then read them back and return ``doc_id, start, n_tokens, ids_crc32``.

    By default, shards are written to the shared scratch directory and the tokenizer is loaded from
    ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    location = location or new_scratch_location(spark, "tokens")
    if tokenizer_file is None:
        tokenizer_file = (
            f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).absolute()}"
        )
    token_shards.write_token_shards(docs, location, tokenizer_file)
    return token_shards.read_documents(
        spark, location, "ids_crc32 bigint", _compute_checksums
    )


def _digest_conversations(
    parts: DataFrame, turns: DataFrame, turns_per_record: int
) -> DataFrame:
    """Hash conversations with built-in Spark functions, except for the few with multiple parts."""
    join_key = struct("conv_id").alias("key")
    part_idx = chat.get_part_index(turns_per_record)
    multipart_keys = (
        turns.groupBy(join_key)
        .agg((F.min(part_idx) < F.max(part_idx)).alias("is_long"))
        .where("is_long")
    )
    if multipart_keys.count() == 0:
        return _digest_whole(parts)
    multipart_keys = materialize_to_parquet(multipart_keys.select("key"), "long-chats")
    parts = materialize_to_parquet(parts.select("*", join_key), "chats")
    single_part_digests = _digest_whole(
        join_lookup(parts, multipart_keys, "key", "anti")
    )
    return single_part_digests.union(
        _digest_in_parts(join_lookup(parts, multipart_keys, "key").drop("key"))
    )


def _digest_whole(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_in_parts(parts: DataFrame) -> DataFrame:
    """Hash parts incrementally and in order, to avoid holding a whole conversation in memory."""
    schema = _digest_whole(parts).schema
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
            for part in conv_parts:
                turns_hasher.update(part["lines"].encode())
                loss_hasher.update(part["loss"].encode())
                totals = {name: total + part[name] for name, total in totals.items()}
            record = totals | {
                "turns_sha256": turns_hasher.hexdigest(),
                "loss_sha256": loss_hasher.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [record | {"conv_id": conv_id}], arrow_schema
            )

    ship_package(parts.sparkSession)
    limit_arrow_batch_size(parts.sparkSession)
    parts = parts.withColumn("loss_chars", length("loss")).repartition("conv_id")
    return parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, schema
    )


def _compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], pa.int64()
    )
