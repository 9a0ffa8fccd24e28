"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from medalshift.queries import (
    basics,
    catalog,
    descriptive,
    estimates,
    growth,
    linking,
    loading,
    maintenance,
    panel,
    quality,
    statistics,
    storage,
    streams,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    storage,
    descriptive,
    teams,
    panel,
    growth,
    statistics,
    estimates,
    linking,
    quality,
    maintenance,
    streams,
    catalog,
    basics,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
