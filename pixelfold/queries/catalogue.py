"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pixelfold.queries import (
    collection,
    components,
    exports,
    features,
    labels,
    neighbours,
    pictures,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    pictures,
    features,
    components,
    exports,
    updates,
    streams,
    neighbours,
    labels,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
