"""Profile an image dataset and its exported scores to size and validate a run."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from pixelfold.functions.decoding import get_decode_error
from pixelfold.functions.vectors import component_columns
from pixelfold.operators.features import scores_to_vectors
from pixelfold.operators.moments import Moments, compute_moments
from pixelfold.operators.sampling import DEFAULT_PER_LABEL, stratified_sample
from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.partitioning import coalesce_splits
from pixelfold.sources.tree import is_image_file, label_from_path

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_K = 8192


def label_funnel(files: DataFrame, per_label: int = DEFAULT_PER_LABEL) -> DataFrame:
    """Count the files remaining per label after file name filtering, sampling and decoding.

    Returns ``files, counted, sampled, invalid, exported``. Only sampled files are decoded.
    """
    files = label_from_path(files)
    listing_df = files.select("label", is_image_file().alias("is_image"))
    sampled_df = stratified_sample(files.filter(is_image_file()), per_label).select(
        "label",
        get_decode_error(files.sparkSession, "content").isNull().alias("decodes"),
    )
    by_label = listing_df.unionByName(sampled_df, allowMissingColumns=True).groupBy(
        "label"
    )
    return by_label.agg(
        F.count("is_image").alias("files"),
        count_if("is_image").alias("counted"),
        F.count("decodes").alias("sampled"),
        count_if(~col("decodes")).alias("invalid"),
        count_if("decodes").alias("exported"),
    )


def collection_profile(images: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate distinct path counts and file size percentiles per label and overall (``is_total``).

    Returns ``row_count, distinct_paths, median_bytes, p99_bytes`` from one scan that shuffles only
    sketches of bounded size.
    """
    file_sizes = coalesce_splits(images).select(
        "label",
        xxhash64("path").alias("path_hash"),
        octet_length("content").cast("bigint").alias("bytes"),
    )
    distinct_paths = hll_sketch_estimate(
        hll_sketch_agg("path_hash", _DISTINCT_SKETCH_BITS)
    )
    percentiles = percentile_approx("bytes", [0.5, 0.99], round(1 / rank_error))
    label_rollup = _append_null_row(file_sizes).rollup("label")
    profile = label_rollup.agg(
        (grouping("label") == 1).alias("is_total"),
        F.count("path_hash").alias("row_count"),
        distinct_paths.alias("distinct_paths"),
        percentiles[0].alias("median_bytes"),
        percentiles[1].alias("p99_bytes"),
    )
    return profile.filter(col("is_total") | (col("row_count") > 0)).select(
        "is_total", "label", "row_count", "distinct_paths", "median_bytes", "p99_bytes"
    )


def score_quantiles(
    scores: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of each component's finite values: ``component, finite_count, p01, ...``.

    Each partition builds a KLL sketch for every column. The sketches are then merged per
    component, so no single task has to merge all of them.
    """
    columns = component_columns(scores)
    finite_exprs = [
        f"if(abs({name}) < double('inf'), {name}, NULL)" for name in columns
    ]
    sketch_exprs = [
        f"kll_sketch_agg_double({expr}, {_QUANTILE_SKETCH_K})" for expr in finite_exprs
    ]
    by_partition = _append_null_row(coalesce_splits(scores)).groupBy(
        spark_partition_id()
    )
    partials = by_partition.agg(
        F.expr(f"array({', '.join(sketch_exprs)})").alias("sketches")
    )
    exploded_df = partials.select(posexplode("sketches").alias("component", "sketch"))
    merged_df = exploded_df.groupBy("component").agg(
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K).alias("sketch")
    )
    count = kll_sketch_get_n_double("sketch")
    quantiles = {
        f"p{percent:02d}": kll_sketch_get_quantile_double("sketch", lit(percent / 100))
        for percent in percents
    }
    quantile_cols = [
        when(count > 0, expr).alias(name) for name, expr in quantiles.items()
    ]
    return merged_df.select("component", count.alias("finite_count"), *quantile_cols)


def component_correlation(scores: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every pair of components over rows with finite scores.

    Scores of the training data are uncorrelated, so large values indicate that the dataset has
    drifted from the model. Correlations involving a constant column are null.
    """
    num_components = len(component_columns(scores))
    moments = compute_moments(scores_to_vectors(scores), num_components, "vector")
    moments = moments or Moments.of(np.zeros((1, num_components)))
    indices_a, indices_b = np.triu_indices(num_components, 1)
    is_constant = moments.scaler.std == 0
    correlations = pa.array(
        moments.scaled_covariance()[indices_a, indices_b].clip(-1.0, 1.0),
        mask=is_constant[indices_a] | is_constant[indices_b],
    )
    schema = "component_a int, component_b int, correlation double"
    return create_local_df(
        scores.sparkSession, schema, indices_a, indices_b, correlations
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which the aggregates ignore, so empty input still yields a group."""
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )
