"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallybridge.queries import (
    accounts,
    breaks,
    fees,
    history,
    intake,
    models,
    reconciliation,
    reporting,
    screening,
    streams,
)

_QUERY_MODULES = (
    intake,
    reconciliation,
    breaks,
    fees,
    reporting,
    accounts,
    history,
    streams,
    screening,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
