"""Registry of queries by name, and the reference SQL they are tested against."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    baskets,
    customers,
    estimates,
    layers,
    predictions,
    products,
    quality,
    reports,
    segments,
    streams,
    trends,
    updates,
    upkeep,
)

_MODULES = (
    layers,
    quality,
    segments,
    reports,
    updates,
    upkeep,
    customers,
    products,
    baskets,
    trends,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL = resources.files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and models don't, as they have no single correct result."""
    return (_SQL / f"{name}.sql").is_file()


def load_query_sql(name: str) -> str:
    """Return the DuckDB SQL for a query, which reads from views named after the input tables.

    A file may start with ``-- uses:`` lines listing the files it depends on. These dependencies are
    prepended as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
