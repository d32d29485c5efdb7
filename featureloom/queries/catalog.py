"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featureloom.queries import (
    audits,
    building,
    exports,
    flows,
    marketplace,
    models,
    raw_data,
    serving,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    raw_data,
    building,
    training,
    serving,
    exports,
    flows,
    streams,
    audits,
    marketplace,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
