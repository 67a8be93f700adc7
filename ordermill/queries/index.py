"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    analyses,
    audits,
    catalog,
    dashboard,
    fulfilment,
    histories,
    predictions,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalog,
    fulfilment,
    histories,
    reports,
    dashboard,
    streams,
    analyses,
    audits,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Returns the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
