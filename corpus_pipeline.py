"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with all their columns. See the underlying operators for how
nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.llm import decontamination, mixing, near_dedup, quality
from pixelfold.llm.queries import SOURCE_WEIGHTS, write_and_check_tokens
from pixelfold.llm.tables import read_table
from pixelfold.runtime.scratch import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the weakly supervised classifier rejects, including null and blank texts."""
    return quality.drop_low_quality(docs, quality.fit_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all null-id rows."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to match the source weights. Repeated rows keep their ``doc_id``."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return the location and checksum of every row, including repeats."""
    return write_and_check_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
