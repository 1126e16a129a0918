"""Label counts and deterministic stratified sampling for an image collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    rand,
    spark_partition_id,
    struct,
    xxhash64,
)

from pixelfold.runtime.bounded import (
    broadcast_if_small,
    collect_bounded,
    fits_broadcast,
)
from pixelfold.runtime.partitioning import coalesce_splits, count_full_splits
from pixelfold.runtime.scratch import checkpoint
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.skew import top_per_group
from pixelfold.sources.tables import DATA_FILE

DEFAULT_PER_LABEL = 45

# If the sample spans more data files than this, skip file pruning and fall back to a full scan.
MAX_PICKED_FILES = 50_000


def label_counts(images: DataFrame) -> DataFrame:
    """Count rows per label as ``label, image_count``, treating null as its own label."""
    return images.groupBy("label").agg(count("*").alias("image_count"))


def smallest_label(images: DataFrame) -> DataFrame:
    """Return the label with the fewest rows, which bounds the size of a fully balanced sample.

    Ties are broken by ascending label, nulls first. Empty input returns no rows.
    """
    return label_counts(images).orderBy("image_count", "label").limit(1)


def dataset_summary(images: DataFrame, per_label: int | None = None) -> DataFrame:
    """Return ``total_images, category_count`` for a collection or its ``per_label`` sample.

    The sample size is derived from the label counts, without computing the sample.
    """
    capped_count = least("image_count", lit(per_label).cast("bigint"))
    return label_counts(images).agg(
        coalesce(F.sum(capped_count), lit(0)).alias("total_images"),
        count("*").alias("category_count"),
    )


def estimate_sample_bytes(features: DataFrame, per_label: int, dim: int) -> int:
    """Estimate the in-memory size of a sample's ``dim``-dimensional vectors without sampling."""
    return 4 * dim * dataset_summary(features, per_label).first().total_images


def stratified_sample(
    df: DataFrame,
    per_label: int = DEFAULT_PER_LABEL,
    group_by: str = "label",
    order_by: str = "path",
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``per_label`` rows of each label, or all of its rows if it has fewer.

    Sampling is deterministic, and duplicate rows count toward the limit. ``rank`` names an
    optional output column for each row's 1-based rank within its label. If ``df`` has a
    ``data_file`` column, only the files that contain sampled rows are read in full.
    """
    if per_label < 0:
        raise ValueError(f"Cannot take {per_label} rows per label")
    if set(df.columns) != {group_by, order_by} and count_full_splits(df) > 0:
        df = _prefilter_candidates(df, per_label, group_by, order_by)
    return top_per_group(df, [group_by], [order_by], per_label, rank)


def flag_sampled(df: DataFrame, per_label: int = DEFAULT_PER_LABEL) -> DataFrame:
    """Add an ``in_sample`` column that flags rows whose path is in the stratified sample."""
    paths = (
        stratified_sample(df.select("label", "path"), per_label)
        .select("path")
        .distinct()
    )
    sampled = broadcast_if_small(paths).withColumn("in_sample", lit(True))
    return df.join(sampled, "path", "left").fillna({"in_sample": False})


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition round-robin, regardless of label or file. Defaults to two tasks per core."""
    return df.repartition(partitions or 2 * task_slots(df.sparkSession))


def sample_random_rows(
    df: DataFrame, n: int = 3, seed: int | None = None, key: str = "path"
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement.

    For a given ``seed``, the result depends only on ``key`` and is independent of partitioning.
    """
    sort_key = rand() if seed is None else xxhash64(lit(seed), key)
    return df.orderBy(sort_key).limit(n)


def _prefilter_candidates(
    df: DataFrame, per_label: int, group_by: str, order_by: str
) -> DataFrame:
    """Filter out rows that cannot be sampled before their images are read, sorted or shuffled.

    Ranking only the key columns identifies the files that contain the sample and each label's
    upper bound. If the bounds are too large to broadcast, the top rows of each split are
    semi-joined with the sampled keys instead, which hash evenly even when labels are skewed.
    """
    keys = df.select(
        *[name for name in df.columns if name in (group_by, order_by, DATA_FILE)]
    )
    sampled = checkpoint(
        top_per_group(coalesce_splits(keys), [group_by], [order_by], per_label)
    )
    if DATA_FILE in df.columns:
        files = collect_bounded(sampled.select(DATA_FILE).distinct(), MAX_PICKED_FILES)
        if files is not None:
            df = df.filter(col(DATA_FILE).isin(files[DATA_FILE].to_pylist()))
    bounds = sampled.groupBy(group_by).agg(F.max(order_by)).toDF("_group", "_last")
    if not fits_broadcast(bounds):
        by_split = df.withColumn("_split", spark_partition_id())
        candidates = top_per_group(
            by_split, [group_by, "_split"], [order_by], per_label
        ).drop("_split")
        sampled_keys = sampled.select(struct(group_by, order_by).alias("_chosen"))
        return candidates.join(
            sampled_keys, struct(group_by, order_by) == col("_chosen"), "left_semi"
        )
    in_range = col(order_by).isNull() | (col(order_by) <= col("_last"))
    return df.join(
        broadcast(bounds),
        col(group_by).eqNullSafe(col("_group")) & in_range,
        "left_semi",
    )
