"""Data quality checks for feature tables and exports. They report issues without failing a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    format_number,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    rpad,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pixelfold.functions import vectors
from pixelfold.operators.features import components_to_array
from pixelfold.operators.sampling import sample_random_rows

# A row whose scores have an L1 norm at or below this threshold is treated as a zero vector.
ZERO_TOLERANCE = 1e-12

# Score display format: decimal places and column width in characters.
_DECIMALS = 4
_TEXT_WIDTH = 10


def invalid_rates(
    df: DataFrame, group_cols: Sequence[str], is_invalid: Column
) -> DataFrame:
    """Return ``total, invalid, invalid_rate`` per group; the rate is null if there are no rows."""
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("total"), count_if(is_invalid).alias("invalid")
    )
    return counts.withColumn("invalid_rate", try_divide("invalid", "total"))


def invalid_by_label(features: DataFrame) -> DataFrame:
    """Return the count and rate of images that could not be embedded, per label."""
    return invalid_rates(features, ["label"], col("features").isNull())


def invalid_summary(features: DataFrame) -> DataFrame:
    """Return ``g_total, g_invalid, g_invalid_rate`` across all labels."""
    summary_df = invalid_rates(features, [], col("features").isNull())
    return summary_df.toDF("g_total", "g_invalid", "g_invalid_rate")


def worst_labels(features: DataFrame, n: int = 5) -> DataFrame:
    """Rank the top ``n`` labels by invalid rate; return no rows if all images are valid."""
    sort_order = [desc("invalid_rate"), desc("invalid"), asc("label")]
    top_labels = invalid_by_label(features).orderBy(*sort_order).limit(n)
    # An unpartitioned window is safe here because its input is limited to n rows.
    rank_window = Window.orderBy(*sort_order)
    ranked_df = top_labels.select(
        row_number().over(rank_window).alias("rank"),
        "*",
        F.max("invalid").over(rank_window).alias("most_invalid"),
    )
    return ranked_df.filter(col("most_invalid") > 0).drop("most_invalid")


def row_l1_norm(scores: DataFrame, eps: float = ZERO_TOLERANCE) -> DataFrame:
    """Add ``sum_abs``, the L1 norm of each row's scores, and a non-null ``is_zero`` flag."""
    norm_df = scores.withColumn(
        "sum_abs", vectors.l1_norm(vectors.component_columns(scores))
    )
    return norm_df.withColumn("is_zero", (col("sum_abs") <= eps).eqNullSafe(True))


def zero_vector_count(scores: DataFrame, eps: float = ZERO_TOLERANCE) -> DataFrame:
    """Count the rows whose L1 norm is at most ``eps``, as ``zero_vector_rows``."""
    return _compute_row_checks(scores, eps).agg(
        count_if("is_zero").alias("zero_vector_rows")
    )


def nan_report(scores: DataFrame) -> DataFrame:
    """Return ``column_name, nan_count, total_nans`` for every component, even if it has no NaNs."""
    names = explode(_column_names_array(vectors.component_columns(scores))).alias(
        "column_name"
    )
    by_column = audit_scores(scores).select(names, "nan_counts", "total_nans")
    nan_count = coalesce(try_element_at("nan_counts", "column_name"), lit(0))
    return by_column.select("column_name", nan_count.alias("nan_count"), "total_nans")


def audit_scores(scores: DataFrame, eps: float = ZERO_TOLERANCE) -> DataFrame:
    """Run all quality checks on an export in one scan.

    Returns one row of ``row_count, total_nans, nan_counts, zero_vector_rows``, where ``nan_counts``
    maps each column containing NaNs to its NaN count. NaNs are rare, so exploding their positions
    is much cheaper than maintaining a counter per column.
    """
    exploded_nans = posexplode_outer("nan_positions").alias("nth", "position")
    checks_df = _compute_row_checks(scores, eps).select("is_zero", exploded_nans)
    is_first_of_row = col("nth").isNull() | (col("nth") == 0)
    by_position = checks_df.groupBy("position").agg(
        count_if(is_first_of_row).alias("rows"),
        count("position").alias("nans"),
        count_if("is_zero").alias("zero_rows"),
    )
    column_name = _column_names_array(vectors.component_columns(scores))[
        col("position")
    ]
    nan_entries = collect_list(when(col("nans") > 0, struct(column_name, "nans")))
    return by_position.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        coalesce(F.sum("nans"), lit(0)).alias("total_nans"),
        map_from_entries(nan_entries).alias("nan_counts"),
        coalesce(F.sum("zero_rows"), lit(0)).alias("zero_vector_rows"),
    )


def audit_by_label(scores: DataFrame, eps: float = ZERO_TOLERANCE) -> DataFrame:
    """Return ``row_count, total_nans, zero_vector_rows`` per label for batch or streaming input."""
    by_label = _compute_row_checks(scores, eps).groupBy("label")
    return by_label.agg(
        count("*").alias("row_count"),
        F.sum(array_size("nan_positions")).alias("total_nans"),
        count_if("is_zero").alias("zero_vector_rows"),
    )


def format_components(
    scores: DataFrame, num_components: int = 5, keep: Sequence[str] = ("path", "label")
) -> DataFrame:
    """Format the leading components as fixed-width text. Very large values are truncated."""
    formatted_cols = [
        rpad(format_number(name, _DECIMALS), _TEXT_WIDTH, " ").alias(name)
        for name in vectors.component_columns(scores)[:num_components]
    ]
    return scores.select(*keep, *formatted_cols)


def random_preview(
    scores: DataFrame, n: int = 3, num_components: int = 5, seed: int | None = None
) -> DataFrame:
    """Sample ``n`` random rows for a spot check; only the sampled rows are formatted."""
    preview_df = scores.select(
        "path", "label", *vectors.component_columns(scores)[:num_components]
    )
    return format_components(sample_random_rows(preview_df, n, seed), num_components)


def _compute_row_checks(scores: DataFrame, eps: float) -> DataFrame:
    """Replace the component columns with ``is_zero`` and ``nan_positions``."""
    check_cols = {
        "is_zero": vectors.is_near_zero("scores", eps),
        "nan_positions": vectors.nan_positions("scores"),
    }
    return components_to_array(scores, "scores").withColumns(check_cols).drop("scores")


def _column_names_array(columns: Sequence[str]) -> Column:
    return split(lit(",".join(columns)), ",")
