"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.queries import (
    checks,
    conversion,
    loading,
    maps,
    mesh,
    observations,
    ranges,
    streams,
    timings,
    wave_areas,
    wave_series,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    conversion,
    checks,
    loading,
    ranges,
    timings,
    mesh,
    maps,
    zones,
    observations,
    wave_series,
    wave_areas,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_equivalent_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
