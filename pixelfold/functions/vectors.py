"""Column expressions for vectors stored as one array column or as one column per component.

Wide expressions are passed to Spark as SQL strings, which takes one JVM call rather than
several per column.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_size,
    expr,
    from_json,
    isnan,
    lit,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

COMPONENT_PREFIX = "pca_"


def quoted(column: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def component_columns(df: DataFrame, prefix: str = COMPONENT_PREFIX) -> list[str]:
    """List the component columns of a score table in numeric order."""
    names = [
        name for name in df.columns if re.fullmatch(re.escape(prefix) + r"\d+", name)
    ]
    if not names:
        raise ValueError(f"No {prefix}<n> columns among {df.columns}")
    return sorted(names, key=lambda name: int(name.removeprefix(prefix)))


def as_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into one array column."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def double_array(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` column."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def all_finite(vector: Column | str) -> Column:
    """Check that a non-empty array contains no nulls, NaNs or infinities.

    ``forall`` is equivalent but is interpreted element by element. ``array_contains`` is
    false only if there is neither a match nor a null, and NaN sorts above infinity.
    """
    # With a double literal, Spark would first copy a float array to upcast it to doubles.
    infinity = lit(math.inf).cast("float")
    return array_contains(vector, -infinity).eqNullSafe(False) & (
        array_max(vector) < infinity
    )


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check that an array contains exactly ``dim`` finite values. Never returns null."""
    return array_size(vector).eqNullSafe(dim) & all_finite(vector)


def vector_digest(vector: Column | str) -> Column:
    """Hash an array to a 128-bit key that is much cheaper to sort and shuffle than the array."""
    return struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high"))


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm of an array, accumulating in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2.0)))


def l1_norm(columns: Sequence[str]) -> Column:
    """Sum the absolute values of the columns, propagating null, NaN and infinity."""
    return expr(_pairwise_sum_sql([f"abs({quoted(name)})" for name in columns]))


def is_near_zero(vector: Column | str, eps: float) -> Column:
    """Check that an array's L1 norm is at most ``eps``. Never returns null.

    Checking the maximum first skips the expensive sum for nearly every row.
    """
    abs_sum = aggregate(vector, lit(0.0), lambda acc, x: acc + F.abs(x))
    return when(array_max(vector) <= eps, abs_sum <= eps).eqNullSafe(True)


def nan_positions(vector: Column | str) -> Column:
    """Return the zero-based indices of an array's NaNs. Only rows with a NaN are transformed."""
    positions = array_compact(transform(vector, lambda x, i: when(isnan(x), i)))
    return when(array_contains(vector, math.nan), positions).otherwise(array())


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Build a pairwise SQL sum; a chain of 1000 additions would overflow the analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:middle])} + {_pairwise_sum_sql(terms[middle:])})"
    )
