"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorelake.plans import (
    dashboard,
    ingestion,
    kpis,
    loads,
    models,
    operations,
    quality,
    questions,
    sessions,
    streams,
    students,
)

_QUERY_MODULES = (
    kpis,
    dashboard,
    sessions,
    questions,
    students,
    models,
    quality,
    operations,
    ingestion,
    loads,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
