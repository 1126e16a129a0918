"""Data quality and scaling queries over the image feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from pixelfold.functions.vectors import l2_norm
from pixelfold.operators import features, quality, scaling
from pixelfold.queries.sql_fragments import FEATURE_VALUES, STD, VALID_FEATURES
from pixelfold.runtime.frames import create_local_df
from pixelfold.sources.tables import read_table


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validation status and vector length, plus the L2 norm for valid rows."""
    validated = features.validate_features(
        read_table(spark, data_dir, "image_features")
    )
    return validated.select(
        "path",
        "label",
        "status",
        array_size("features").alias("dims"),
        l2_norm("valid_features").alias("vector_norm"),
    )


VALIDATE_FEATURES_SQL = f"""
SELECT path, stored.label,
    CASE
        WHEN stored.features IS NULL THEN 'no_features'
        WHEN len(stored.features) <> 1280 THEN 'wrong_length'
        WHEN sound.features IS NULL THEN 'bad_value'
        ELSE 'valid'
    END AS status,
    len(stored.features)::INT AS dims,
    sqrt(list_sum(list_transform(sound.features, lambda x: x * x))) AS vector_norm
FROM image_features AS stored LEFT JOIN {VALID_FEATURES} AS sound USING (path)
"""


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose image failed to embed and return the length of each remaining vector."""
    embedded = features.drop_invalid(read_table(spark, data_dir, "image_features"))
    return embedded.select("path", "label", array_size("features").alias("dims"))


DROP_INVALID_SQL = """
SELECT path, label, len(features)::INT AS dims FROM image_features WHERE features IS NOT NULL
"""


def to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid rows to Spark ML vectors and return the values as arrays of doubles."""
    valid_df, _ = features.split_valid(read_table(spark, data_dir, "image_features"))
    return features.vector_column_to_array(valid_df, "features_vec").select(
        "path", "label", "features_vec"
    )


TO_VECTOR_SQL = f"SELECT path, label, features AS features_vec FROM {VALID_FEATURES}"


def invalid_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of embedding failures per label."""
    return quality.invalid_by_label(read_table(spark, data_dir, "image_features"))


INVALID_BY_LABEL_SQL = """
SELECT label, count(*) AS total, total - count(features) AS invalid, invalid / total AS invalid_rate
FROM image_features GROUP BY label
"""


def invalid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall count and rate of embedding failures."""
    return quality.invalid_summary(read_table(spark, data_dir, "image_features"))


INVALID_SUMMARY_SQL = """
SELECT count(*) AS g_total, g_total - count(features) AS g_invalid,
    g_invalid / nullif(g_total, 0) AS g_invalid_rate
FROM image_features
"""


def worst_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five labels with the highest invalid image rate."""
    return quality.worst_labels(read_table(spark, data_dir, "image_features"))


WORST_LABELS_SQL = f"""
SELECT row_number() OVER (ORDER BY invalid_rate DESC, invalid DESC, label NULLS FIRST)::INT AS rank,
    *
FROM ({INVALID_BY_LABEL_SQL})
QUALIFY rank <= 5 AND sum(invalid) OVER () > 0
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dimension to find constant and sparse ones before scaling amplifies them."""
    stats = scaling.dimension_stats(read_table(spark, data_dir, "image_features"))
    return stats.drop("row_count", "std")


FEATURE_PROFILE_SQL = f"""
SELECT dim, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
    avg((x = 0)::INT) AS zero_share, min(x) = max(x) AS is_constant
FROM {FEATURE_VALUES} GROUP BY dim
"""


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler and return the standard deviation of each dimension."""
    std = scaling.fit_scaler(read_table(spark, data_dir, "image_features")).std
    return create_local_df(spark, "dim int, std double", range(len(std)), std)


FIT_SCALER_SQL = f"SELECT dim, {STD} AS std FROM {FEATURE_VALUES} GROUP BY dim"


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the valid rows to unit variance in every dimension, without centring."""
    features_df = read_table(spark, data_dir, "image_features")
    return scaling.scale_features(features_df, scaling.fit_scaler(features_df)).drop(
        "features"
    )


SCALE_FEATURES_SQL = f"""
SELECT path, label,
    list_transform(features, lambda x, i: if(stds[i] = 0, 0, x / stds[i])) AS scaled_features
FROM (
    SELECT *, (SELECT list(std ORDER BY dim) FROM ({FIT_SCALER_SQL})) AS stds FROM {VALID_FEATURES}
)
"""
