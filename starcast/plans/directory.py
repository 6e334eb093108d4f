"""Discovery of the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from starcast.plans import (
    accuracy,
    alternatives,
    diagnosis,
    exploration,
    fitting,
    holdouts,
    ingestion,
    segments,
    serving,
    steps,
    streams,
    tuning,
)

Query = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    exploration,
    holdouts,
    fitting,
    accuracy,
    tuning,
    diagnosis,
    serving,
    alternatives,
    segments,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, grouped by module in workflow order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to a query with its default parameters, or None if there is none."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
