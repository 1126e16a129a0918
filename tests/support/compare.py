"""Compare results, ignoring row order and floating-point rounding error."""

import math
import os

import duckdb
import pyarrow as pa

from pixelfold.sources.tables import SCHEMAS, get_table_location


def to_tuples(result):
    """Convert a DataFrame or Arrow table to row tuples, with timestamps as microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that ``result`` has exactly the ``expected`` rows in any order, counting duplicates."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float | list)]

    def values_match(left, right):
        if isinstance(left, list | tuple) and isinstance(right, list | tuple):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = sorted(to_tuples(result), key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(actual_row, expected_row), f"{actual_row} != {expected_row}"


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            location = get_table_location(data_dir, name)
            files = f"{location}/*.parquet" if os.path.isdir(location) else location
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the names of all columns shuffled in the physical plan of ``df``."""
    names = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName() == "Exchange":
            names.update(node.schema().fieldNames())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return names


def count_files_read(df):
    """Execute ``df`` and count the files read by Parquet scans that load image content."""
    df.collect()
    num_files = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName().startswith("Scan parquet")
            and "content" in node.schema().toDDL()
        ):
            num_files += node.metrics().apply("numFiles").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return num_files
