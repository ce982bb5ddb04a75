"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samplewatch.plans import (
    decoding,
    digests,
    estimates,
    history,
    loading,
    quality,
    reports,
    revisions,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    digests,
    loading,
    decoding,
    reports,
    history,
    revisions,
    quality,
    trends,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
