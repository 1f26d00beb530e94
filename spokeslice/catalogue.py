"""Query discovery and lookup of each query's equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spokeslice.plans.bikes import queries as bike_queries
from spokeslice.plans.customers import queries as customer_queries
from spokeslice.plans.reviews import queries as review_queries
from spokeslice.plans.sales import queries as sales_queries
from spokeslice.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return all queries in the ``queries`` modules by name. Each takes a session and the data directory."""
    modules = (
        bike_queries,
        sales_queries,
        customer_queries,
        review_queries,
        stream_queries,
    )
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def plain_sql(query: Query) -> str | None:
    """Load a query's equivalent DuckDB SQL, or return ``None`` if it has none (e.g. for an ML model)."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
