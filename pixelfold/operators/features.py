"""Validate feature vectors, and convert between arrays, ML vectors and per-component columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when
from pyspark.sql.types import ArrayType

from pixelfold.functions import vectors
from pixelfold.sources.tables import FEATURE_DIM


def drop_invalid(df: DataFrame, column: str = "features") -> DataFrame:
    """Drop the rows whose image could not be embedded."""
    return df.filter(col(column).isNotNull())


def valid_vectors(
    df: DataFrame, dim: int = FEATURE_DIM, column: str = "features"
) -> DataFrame:
    """Keep the rows whose vector has exactly ``dim`` values, all finite."""
    return df.filter(vectors.is_valid_vector(column, dim))


def validate_features(
    df: DataFrame, dim: int = FEATURE_DIM, column: str = "features"
) -> DataFrame:
    """Add ``status`` and ``valid_<column>`` (the values as doubles, or null for invalid rows).

    The status is ``no_features``, ``wrong_length``, ``bad_value`` or ``valid``.
    """
    status = (
        when(col(column).isNull(), "no_features")
        .when(array_size(column) != dim, "wrong_length")
        .when(~vectors.all_finite(column), "bad_value")
        .otherwise("valid")
    )
    valid_values = when(col("status") == "valid", col(column).cast("array<double>"))
    return df.withColumn("status", status).withColumn(f"valid_{column}", valid_values)


def split_valid(
    df: DataFrame, dim: int = FEATURE_DIM, column: str = "features"
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with a Spark ML vector added, and the invalid rows with their status."""
    validated_df = validate_features(df, dim, column).drop(f"valid_{column}")
    is_valid = col("status") == "valid"
    return to_vector(validated_df.filter(is_valid), column), validated_df.filter(
        ~is_valid
    )


def to_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Add ``<column>_vec``, the array as a dense vector of doubles for Spark ML estimators."""
    return df.withColumn(f"{column}_vec", array_to_vector(col(column)))


def vector_column_to_array(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of Spark ML vectors with arrays of doubles."""
    return df.withColumn(column, vector_to_array(col(column)))


def widen_vector(
    df: DataFrame,
    column: str,
    k: int,
    keep: Sequence[str] = ("path", "label"),
    prefix: str = vectors.COMPONENT_PREFIX,
) -> DataFrame:
    """Select ``keep`` and one double column for each of the first ``k`` values of a vector."""
    if not isinstance(df.schema[column].dataType, ArrayType):
        df = vector_column_to_array(df, column)
    source = vectors.quoted(column)
    exprs = [
        f"double({source}[{i}]) AS {vectors.quoted(f'{prefix}{i}')}" for i in range(k)
    ]
    return df.selectExpr(*map(vectors.quoted, keep), *exprs)


def components_to_array(scores: DataFrame, column: str = "scores") -> DataFrame:
    """Invert :func:`widen_vector`: replace the component columns with a single array column."""
    component_cols = vectors.component_columns(scores)
    other_cols = [name for name in scores.columns if name not in component_cols]
    return scores.select(*other_cols, vectors.as_array(component_cols).alias(column))


def scores_to_vectors(scores: DataFrame) -> DataFrame:
    """Assemble exported scores into a ``vector`` for search and ML, dropping non-finite rows."""
    return components_to_array(scores, "vector").filter(vectors.all_finite("vector"))
