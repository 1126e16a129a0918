"""Convert batches of vectors between Arrow and NumPy without iterating over rows."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pixelfold.runtime.session import limit_arrow_batch_size
from pixelfold.runtime.shipping import ship_package

# Maps a matrix with one vector per row to another with the same number of rows.
VectorMap = Callable[[np.ndarray], np.ndarray]

# Number of values cast to float64 at a time, regardless of the session's Arrow batch size.
SLICE_VALUES = 1 << 18


def iter_slices(
    vectors: pa.Array, max_values: int = SLICE_VALUES
) -> Iterator[pa.Array]:
    """Split a non-empty list column evenly into views of up to about ``max_values`` elements."""
    num_slices = max(1, math.ceil(len(vectors.flatten()) / max_values))
    rows_per_slice = math.ceil(len(vectors) / num_slices)
    return (
        vectors.slice(start, rows_per_slice)
        for start in range(0, len(vectors), rows_per_slice)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets)
    if vectors.null_count or lengths.min() != lengths.max():
        raise ValueError("Vectors must not be null and must all have the same length")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), lengths[0])


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix.ravel())
    )


def mapped_vectors(spark: SparkSession, column: str, transform: VectorMap) -> Column:
    """Apply ``transform`` to a column of valid vectors, one slice at a time.

    The column is evaluated lazily, so the Arrow batch size limit remains set on the session.
    """

    @arrow_udf("array<double>")
    def map_vectors(vectors: pa.Array) -> pa.Array:
        mapped = [transform(to_matrix(chunk)) for chunk in iter_slices(vectors)]
        return to_vectors(np.concatenate(mapped))

    ship_package(spark)
    limit_arrow_batch_size(spark)
    return map_vectors(column)
