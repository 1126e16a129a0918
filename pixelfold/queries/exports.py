"""Queries that write exports, check their data quality and audit their output directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pixelfold.operators import listings, profiles, quality
from pixelfold.plans import reduction
from pixelfold.queries.sql_fragments import (
    COMPONENT_COLUMNS,
    IS_ZERO,
    POINTS,
    SCORE_LIST,
    SUM_ABS,
)
from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.scratch import new_scratch_location
from pixelfold.sources import export
from pixelfold.sources.tables import read_table, scan_parquet

_FILES_SQL = """(
    SELECT DISTINCT dataset, file_name, length,
        NOT regexp_matches(file_name, '(^|/)[._]') AS is_data,
        starts_with(file_name, '_temporary/') AS is_leftover
    FROM dataset_files
)"""


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores to one path with each kind of file count setting and report the results."""
    scores = _read_scores(spark, data_dir)
    output_path = new_scratch_location(spark, "export")
    results = []
    for setting in ("", " AUTO ", "4", "0", "many"):
        file_limit = export.write_features(scores, output_path, setting)
        stored = scan_parquet(spark, output_path)
        counts = (
            stored.count(),
            len(stored.columns),
            export.list_data_files(spark, output_path).count(),
        )
        results.append((setting, file_limit.files, file_limit.malformed, *counts))
    schema = (
        "setting string, target_files int, warned boolean,"
        " row_count bigint, column_count int, files bigint"
    )
    return create_local_df(spark, schema, *zip(*results))


def written_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores and count the rows read back from storage."""
    return export.written_row_count(spark, _export_scores(spark, data_dir))


WRITTEN_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM image_scores"


def audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores and run all data quality checks on the written output."""
    audit = reduction.audit_export(spark, _export_scores(spark, data_dir))
    summary = audit.withColumn("nan_counts", size("nan_counts"))
    return summary.withColumnRenamed("nan_counts", "nan_columns")


def nan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaNs per component and in total."""
    return quality.nan_report(_read_scores(spark, data_dir))


# Unnesting a list stops DuckDB from relying on Parquet statistics, which exclude NaNs.
NAN_REPORT_SQL = f"""
SELECT column_name, count(*) FILTER (isnan(x)) AS nan_count,
    sum(nan_count) OVER ()::BIGINT AS total_nans
FROM (SELECT unnest({COMPONENT_COLUMNS}) AS column_name)
LEFT JOIN (SELECT unnest({COMPONENT_COLUMNS}) AS column_name, unnest({SCORE_LIST}) AS x FROM image_scores)
    USING (column_name)
GROUP BY column_name
"""


def row_l1_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L1 norm of each image's scores and flag zero vectors."""
    norms = quality.row_l1_norm(_read_scores(spark, data_dir))
    return norms.select("path", "label", "sum_abs", "is_zero")


ROW_L1_NORM_SQL = f"""
SELECT path, label, {SUM_ABS} AS sum_abs, {IS_ZERO} AS is_zero FROM image_scores
"""


def zero_vector_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images whose scores are all zero."""
    return quality.zero_vector_count(_read_scores(spark, data_dir))


ZERO_VECTOR_COUNT_SQL = (
    f"SELECT count(*) AS zero_vector_rows FROM image_scores WHERE {IS_ZERO}"
)


def format_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each image's first five scores as fixed-width strings."""
    return quality.format_components(_read_scores(spark, data_dir))


FORMAT_COMPONENTS_SQL = """
SELECT path, label, rpad(
    regexp_replace(replace(format('{:,.4f}', COLUMNS('^pca_[0-4]$')), 'inf', '∞'), '-?nan', 'NaN'),
    10, ' '
)
FROM image_scores
"""


def random_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three random rows for a spot check."""
    return quality.random_preview(_read_scores(spark, data_dir))


def component_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between components."""
    return profiles.component_correlation(_read_scores(spark, data_dir))


COMPONENT_CORRELATION_SQL = f"""
WITH pairs AS (
    SELECT a::INT AS component_a, unnest(range(a + 1, {len(COMPONENT_COLUMNS)}))::INT AS component_b
    FROM range({len(COMPONENT_COLUMNS)}) AS components(a)
), scores AS (
    SELECT path, generate_subscripts(vector, 1) - 1 AS component, unnest(vector) AS x FROM {POINTS}
), measured AS (
    SELECT a.component AS component_a, b.component AS component_b, corr(a.x, b.x) AS correlation
    FROM scores AS a JOIN scores AS b ON a.path = b.path AND a.component < b.component
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT * FROM pairs LEFT JOIN measured USING (component_a, component_b)
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each component's distribution with approximate percentiles."""
    return profiles.score_quantiles(_read_scores(spark, data_dir))


def dataset_commit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the commit status and leftover temporary files of each listed dataset."""
    return listings.dataset_commit_status(read_table(spark, data_dir, "dataset_files"))


DATASET_COMMIT_STATUS_SQL = f"""
SELECT dataset, bool_or(file_name = '_SUCCESS') AS committed,
    count(*) FILTER (is_data) AS data_files,
    count(*) FILTER (is_leftover) AS leftover_files,
    coalesce(sum(length) FILTER (is_leftover), 0)::BIGINT AS leftover_bytes
FROM {_FILES_SQL} GROUP BY dataset
"""


def file_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data file count and size statistics of each listed dataset."""
    return listings.file_size_report(read_table(spark, data_dir, "dataset_files"))


FILE_SIZE_REPORT_SQL = f"""
SELECT dataset, count(*) AS files, sum(length) / 1048576 AS total_mib, total_mib / files AS avg_mib,
    min(length) / 1048576 AS min_mib, max(length) / 1048576 AS max_mib
FROM {_FILES_SQL} WHERE is_data GROUP BY dataset HAVING count(length) > 0
"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_scores")


def _export_scores(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_location(spark, "export")
    export.write_features(_read_scores(spark, data_dir), output_path)
    return output_path
