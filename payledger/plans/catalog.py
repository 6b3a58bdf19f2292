"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from payledger.plans import (
    analytics,
    audits,
    databases,
    graph,
    jobs,
    models,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (jobs, databases, steps, reports, audits, analytics, graph, models, streams)

_SQL_FOLDER = files("payledger.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text()


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Build a DuckDB statement that computes a query's expected result from the input tables.

    A SQL file may reference other SQL files by name. These are prepended as CTEs.
    """
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(current))
        dependencies[current] = [table for table in referenced_tables if has_sql(table)]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
