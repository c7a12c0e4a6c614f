"""Registry of built-in queries, with reference SQL for those that return exact results.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. Its reference
SQL is stored under the query's name in that package's ``sql`` directory. The SQL targets DuckDB
over the tables in :mod:`reeltally.sources.tables` and is not optimized; the tests use it to
verify the query's results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reports",
    "ingest",
    "plans",
    "graph",
    "models",
    "streaming",
    "operators",
    "sources",
)


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (import_module(f"reeltally.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
