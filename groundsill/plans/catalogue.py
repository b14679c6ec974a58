"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from groundsill.plans import (
    corrections,
    elevation,
    exports,
    footprints,
    ingest,
    models,
    regions,
    reports,
    streams,
    terrain,
    tiles,
    zones,
)

QUERY_MODULES = (
    exports,
    ingest,
    terrain,
    elevation,
    regions,
    zones,
    footprints,
    tiles,
    reports,
    corrections,
    streams,
    models,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_duckdb_sql(name: str) -> str:
    """Return a query's unoptimised reference implementation in DuckDB SQL. Only some queries have one."""
    return (resources.files(__package__) / f"{name}.sql").read_text()


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query writes files or tables in addition to returning its result."""
    return "output" in inspect.signature(query).parameters
