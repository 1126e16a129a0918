"""Write a corpus as a single token id stream in grammar-compressed shards, and read it back.

``<location>/shards`` has one Parquet row per shard: its document ids and token counts, its
:class:`Grammar`, its partition (``part``) and its ``offset`` within that partition.
``<location>/parts`` holds each partition's global start offset and is written last. This way the
texts are shuffled and tokenized only once, and no task waits for earlier partitions' token counts.
"""

import logging
import math
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelfold.llm.arrays import counts_to_offsets, list_array, slice_by_budget
from pixelfold.llm.frames import join_lookup, with_exclusive_prefix_sum
from pixelfold.llm.grammar import Grammar, compress
from pixelfold.llm.tables import LARGE_ROW_OPTIONS
from pixelfold.llm.tokenizing import Encoder, Vocabulary
from pixelfold.runtime.bounded import broadcast_model
from pixelfold.runtime.jvm import estimate_source_bytes
from pixelfold.runtime.shipping import ship_package
from pixelfold.runtime.storage import child, read_bytes
from pixelfold.sources.tables import scan_parquet

log = logging.getLogger(__name__)

# Target bytes of stored input per task, and approximate maximum bytes of text per shard.
PART_BYTES = 32 << 20
SHARD_BYTES = 4 << 20

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    + Grammar.SCHEMA
)
_PART_SCHEMA = "part int, part_start bigint, part_tokens bigint"


def write_token_shards(
    docs: DataFrame, location: str, tokenizer_file: str, eos_id: int = 0
) -> None:
    """Tokenize full texts, append ``eos_id`` to each, and write them to a new ``location``.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. Documents are ordered by
    ``doc_id`` (nulls last), then by text; every row is written, including duplicates. A null or
    empty text yields only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Other columns
    are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = read_bytes(spark, tokenizer_file)
    vocabulary = broadcast_model(
        spark, Vocabulary(tokenizer_json.decode()), len(tokenizer_json)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, offset = Encoder(vocabulary.value), 0
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_budget(text_sizes, SHARD_BYTES):
                ids, doc_offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, doc_offsets[1:], eos_id)
                shard = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(ids),
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "doc_tokens": np.diff(doc_offsets) + 1,
                }
                yield pa.RecordBatch.from_pylist(
                    [shard | compress(ids).to_row()], schema
                )
                offset += len(ids)

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_source_bytes(docs) / PART_BYTES),
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sort_key = asc_nulls_last("doc_id")
    sorted_df = texts.repartitionByRange(num_partitions, sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    writer = sorted_df.mapInArrow(tokenize_partition, _SHARD_SCHEMA).write.options(
        **LARGE_ROW_OPTIONS
    )
    writer.parquet(child(location, "shards"))

    part_sizes = (
        _read_shards(spark, location)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_offsets = with_exclusive_prefix_sum(
        part_sizes, "part_tokens", "part_start", ["part"]
    )
    part_offsets.write.parquet(child(location, "parts"))
    log.info("Wrote token shards to %s", location)


def read_documents(
    spark: SparkSession,
    location: str,
    column_ddl: str = "ids array<int>",
    convert: Callable[[np.ndarray, np.ndarray], pa.Array] | None = None,
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every document; ``ids`` includes the EOS token.

    To process the ids in the task that decodes them, define a different last column with
    ``column_ddl``. ``convert`` builds it from a shard's uint32 token ids and its document offsets.
    """
    convert = convert or (lambda ids, offsets: list_array(ids.view(np.int32), offsets))
    schema = StructType.fromDDL(
        f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = counts_to_offsets(shard["doc_tokens"])
            converted = convert(
                Grammar.from_row(shard).decode(0, shard["n_tokens"]), offsets
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            columns = [
                doc_ids,
                shard["start"] + offsets[:-1],
                np.diff(offsets),
                converted,
            ]
            yield pa.record_batch(columns, schema.names)

    return _with_global_offsets(
        _read_shards(spark, location), _read_parts(spark, location)
    ).mapInArrow(decode_shards, schema)


def read_range(spark: SparkSession, location: str, start: int, stop: int) -> DataFrame:
    """Return the token ids in ``[start, stop)`` as ``start, ids``, one row per overlapping shard.

    Files of other partitions are skipped using Parquet statistics, and only the grammar symbols
    around the range are expanded.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            read_start = max(start, shard["start"])
            ids = Grammar.from_row(shard).decode(
                read_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [read_start], "ids": [ids.view(np.int32)]})

    def overlaps_range(start_col: str, size_col: str):
        return greatest(start_col, lit(start)) < least(
            col(start_col) + col(size_col), lit(stop)
        )

    parts = _read_parts(spark, location).where(
        overlaps_range("part_start", "part_tokens")
    )
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _with_global_offsets(
        _read_shards(spark, location).where(col("part").between(min_part, max_part)),
        parts,
    )
    overlapping_shards = shards.where(overlaps_range("start", "n_tokens"))
    return overlapping_shards.mapInArrow(decode_shards, "start bigint, ids array<int>")


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return scan_parquet(spark, child(location, "shards"), schema=_SHARD_SCHEMA)


def _read_parts(spark: SparkSession, location: str) -> DataFrame:
    return scan_parquet(spark, child(location, "parts"), schema=_PART_SCHEMA)


def _with_global_offsets(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``start``, each shard's global offset in the token stream."""
    ship_package(shards.sparkSession)
    return join_lookup(shards, parts, "part").withColumn(
        "start", col("part_start") + col("offset")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
