"""Store fitted models as Parquet: one table row for each row of each named matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pixelfold.functions.matrices import to_matrix, to_vectors
from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.storage import is_committed
from pixelfold.sources.tables import scan_parquet

MATRICES_SCHEMA = "name string, position int, values array<double>"


def matrices_to_df(spark: SparkSession, **matrices: np.ndarray | float) -> DataFrame:
    """Convert named matrices to a DataFrame, treating vectors and scalars as one-row matrices."""
    matrices_2d = {
        name: np.atleast_2d(np.asarray(value, np.float64))
        for name, value in matrices.items()
    }
    return create_local_df(
        spark,
        MATRICES_SCHEMA,
        [name for name, matrix in matrices_2d.items() for _ in matrix],
        [
            position
            for matrix in matrices_2d.values()
            for position in range(len(matrix))
        ],
        pa.concat_arrays([to_vectors(matrix) for matrix in matrices_2d.values()]),
    ).coalesce(1)


def matrices_from_df(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect the named matrices from a DataFrame created by :func:`matrices_to_df`."""
    table = df.toArrow().sort_by("position")
    return {
        name: to_matrix(table.filter(pc.field("name") == name)["values"])
        for name in table["name"].unique().to_pylist()
    }


def save_matrices(
    spark: SparkSession, location: str, **matrices: np.ndarray | float
) -> None:
    """Overwrite ``location`` with the named matrices."""
    matrices_to_df(spark, **matrices).write.mode("overwrite").parquet(location)


def load_matrices(spark: SparkSession, location: str) -> dict[str, np.ndarray]:
    """Load a saved model's matrices, raising FileNotFoundError if it has no commit marker."""
    if not is_committed(spark, location):
        raise FileNotFoundError(f"No complete model at {location}")
    return matrices_from_df(scan_parquet(spark, location, schema=MATRICES_SCHEMA))
