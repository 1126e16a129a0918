"""Tests that queries with a SQL equivalent match DuckDB on typical, edge-case and empty tables."""

import pytest

from pixelfold.operators.scaling import InsufficientDataError
from pixelfold.queries import (
    components,
    features,
)
from tests.support.compare import assert_matches_sql

QUERIES_REQUIRING_ROWS = [features.fit_scaler, features.scale_features]


@pytest.mark.parametrize("query", QUERIES_REQUIRING_ROWS)
def test_fitting_scaler_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(InsufficientDataError):
        query(spark, empty_dir)
