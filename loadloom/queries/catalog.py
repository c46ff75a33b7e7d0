"""Registry of the predefined queries and their reference SQL statements, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "jobs",
    "files",
    "steps",
    "quality",
    "analytics",
    "forecasts",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_sql_statements() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that has a SQL equivalent."""
    modules = [import_module(f"{__package__}.{name}_sql") for name in _QUERY_MODULES]
    constants = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in get_all_queries()
        if name.upper() in constants
    }
