"""Tests for the helpers shared by the text operators."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, when

from pixelfold.llm import frames
from pixelfold.llm.words import split_words, make_text_udf
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import BATCH_BYTES, BATCH_BYTES_SETTING, default_settings
from tests.llm.corpora import tokenize_words
from tests.support.compare import assert_rows_equal, physical_plan


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB1é🙂 .\n\0", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_prefix_sum_continues_across_range_partitions(spark, no_broadcasts):
    df = spark.range(3000).withColumn("group", when(col("id") % 10 == 0, "rare"))
    expected = []
    for ids in (range(0, 3000, 10), [i for i in range(3000) if i % 10]):
        expected += zip(ids, accumulate(ids, initial=0))
    totals = frames.with_exclusive_prefix_sum(df, "id", "before", ["id"], ["group"])
    assert_rows_equal(totals.drop("group"), expected)


def test_fetch_texts_filters_before_shuffle(spark, no_broadcasts):
    texts = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    fetched = frames.fetch_texts(texts, spark.range(0, 9000, 50).toDF("doc_id"))
    assert physical_plan(fetched).index("Exchange") < physical_plan(fetched).index(
        "is_marked"
    )
    assert_rows_equal(fetched, [(i, str(i)) for i in range(0, 5000, 50)])


def test_shuffle_lookup_join_splits_skewed_key(spark, no_broadcasts):
    keys_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(hex(id))"
    )
    lookup_df = materialize_to_parquet(
        spark.range(90_000).selectExpr("id AS key", "-id AS value"), "values"
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with default_settings(spark, skew_join_settings):
        joined_df = frames.join_lookup(keys_df, lookup_df, "key", "left")
        partition_ids = joined_df.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
    assert (
        len(partition_ids) == 90_000
        and max(partition_ids.value_counts().field("counts").to_pylist()) < 15_000
    )


def test_text_udf_limits_arrow_batch_size_unless_overridden(spark):
    texts = spark.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 100000, '.') AS text"
    )

    @arrow_udf("bigint")
    def batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    def measure_max_batch_bytes():
        length_udf = make_text_udf(spark, pc.binary_length, "int")
        sizes_df = texts.select(
            length_udf("text").alias("length"), batch_bytes("text").alias("batch")
        )
        total_bytes, max_batch_bytes = sizes_df.agg(
            F.sum("length"), F.max("batch")
        ).first()
        assert total_bytes == 30_000_000
        return max_batch_bytes

    spark.conf.set(BATCH_BYTES_SETTING, "20m")
    assert measure_max_batch_bytes() > 2 * BATCH_BYTES
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert measure_max_batch_bytes() < BATCH_BYTES + 200_000
