"""Tests for sampling and data skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, spark_partition_id

from pixelfold.operators import sampling
from pixelfold.operators.sampling import (
    dataset_summary,
    sample_random_rows,
    stratified_sample,
)
from pixelfold.plans.refresh import refresh_compacted_table
from pixelfold.queries import collection
from pixelfold.runtime import bounded
from pixelfold.runtime.session import default_settings, task_slots
from pixelfold.runtime.skew import salted_left_join, top_per_group
from pixelfold.sources.compaction import compact_files, open_image_table, read_compacted
from pixelfold.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    count_files_read,
    physical_plan,
    to_tuples,
)


@pytest.fixture
def images(spark, odd_dir):
    return read_table(spark, odd_dir, "packed_images")


@pytest.mark.parametrize("per_label", [0, 1, 47, 52, 1001])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_all_sampling_strategies_select_first_paths_per_label(
    images, odd_dir, at_scale, monkeypatch, per_label, broadcast_bytes
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = brute_force.sample(
        brute_force.read_rows(odd_dir, "packed_images"), per_label
    )
    assert_rows_equal(
        stratified_sample(images, per_label), [tuple(row.values()) for row in expected]
    )


def test_stratified_sample_is_idempotent(images):
    sample = stratified_sample(images)
    assert_rows_equal(stratified_sample(sample.repartition(5)), to_tuples(sample))


def test_large_input_is_prefiltered_before_sorting_images(images, at_scale):
    plan = physical_plan(stratified_sample(images))
    assert (
        plan.index("hashpartitioning") < plan.index("Partial") < plan.index("LeftSemi")
    )


def test_only_sampled_images_of_skewed_label_are_ranked_without_broadcast(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    ranked_counts = []

    def top_per_group_spy(df, by, *args):
        if by == ["label"] and "content" in df.columns:
            ranked_counts.append(df.count())
        return top_per_group(df, by, *args)

    monkeypatch.setattr(sampling, "top_per_group", top_per_group_spy)
    df = spark.range(0, 4000, numPartitions=20)
    df = df.selectExpr(
        "id AS path", "nullif(least(id % 9, 2), 0) AS label", "X'00' AS content"
    )
    assert stratified_sample(df, 5).count() == 15 and ranked_counts == [15]


@pytest.mark.parametrize(("most_files", "opened"), [(2, 2), (1, 10)])
def test_sampling_prunes_files_without_sampled_rows(
    spark, tmp_path, at_scale, monkeypatch, most_files, opened
):
    monkeypatch.setattr(sampling, "MAX_PICKED_FILES", most_files)
    location = str(tmp_path / "[a] 100% é+")
    df = spark.range(1000, 2000, numPartitions=10)
    columns = "string(id) AS path", "string(id DIV 500) AS label", "X'00' AS content"
    df.selectExpr(*columns).write.parquet(location)
    sample = stratified_sample(read_compacted(spark, location), 2)
    assert_rows_equal(
        sample.select("path"), [("1000",), ("1001",), ("1500",), ("1501",)]
    )
    assert count_files_read(sample) == opened


def test_sample_reflects_changes_merged_into_compacted_table(
    spark, odd_dir, tmp_path, at_scale
):
    table = open_image_table(spark, str(tmp_path))
    compact_files(read_table(spark, odd_dir, "image_files"), table.location)
    refresh_compacted_table(table.location, read_table(spark, odd_dir, "image_uploads"))
    assert len(table.superseded()) == 0
    current_df = read_compacted(spark, str(tmp_path))
    assert_rows_equal(
        stratified_sample(current_df, 3), brute_force.sample(current_df.collect(), 3)
    )


def test_stratified_sample_orders_nulls_first(spark, at_scale):
    df = spark.createDataFrame(
        [(1, n, "x") for n in (3, None, 2)], "kind int, n int, x string"
    )
    assert_rows_equal(
        stratified_sample(df, 2, "kind", "n").select("n"), [(None,), (2,)]
    )


def test_top_per_group_ranks_in_two_stages_for_large_limit(spark):
    df = spark.range(0, 9000, numPartitions=3).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 1200)
    assert physical_plan(top_df).count("Exchange") == 2
    assert to_tuples(top_df.agg(count("*"), F.min("id"))) == [(2400, 6600)]


def test_salted_join_spreads_hot_key_across_partitions(spark, at_scale):
    df = spark.range(3000).withColumn("key", greatest(col("id") - 2990, lit(0)))
    lookup_df = spark.range(5).selectExpr("id AS key", "id + 10 AS value")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_left_join(df, lookup_df, "key", "id")
        actual = to_tuples(joined_df.select("value", spark_partition_id()))
    assert Counter(value for value, _ in actual) == {
        10: 2991,
        11: 1,
        12: 1,
        13: 1,
        14: 1,
        None: 5,
    }
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1600


def test_count_queries_read_only_label_column(spark, sample_dir):
    for query in (
        collection.label_counts,
        collection.smallest_label,
        collection.dataset_summary,
    ):
        assert "ReadSchema: struct<label:string>" in physical_plan(
            query(spark, sample_dir)
        )


def test_summary_without_limit_counts_all_rows(images):
    assert to_tuples(dataset_summary(images)) == [(216, 12)]


def test_rebalance_splits_single_file_into_even_partitions(spark, sample_dir):
    row_counts = [
        row.images for row in collection.rebalance(spark, sample_dir).collect()
    ]
    assert sum(row_counts) == len(brute_force.read_rows(sample_dir, "packed_images"))
    assert (
        len(row_counts) == 2 * task_slots(spark)
        and max(row_counts) - min(row_counts) <= 1
    )


def test_seeded_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).toDF("path")
    sample = to_tuples(sample_random_rows(df, seed=1))
    assert len(set(sample)) == 3
    assert sample == to_tuples(sample_random_rows(df.repartition(7), seed=1))
    assert sample != to_tuples(sample_random_rows(df, seed=2))


def test_unseeded_sample_covers_all_partitions(spark):
    sample = sample_random_rows(spark.range(0, 8000, numPartitions=8), n=800).collect()
    row_counts = Counter(row.id // 1000 for row in sample)
    assert (
        len(set(sample)) == 800
        and len(row_counts) == 8
        and max(row_counts.values()) < 170
    )
