"""Discover named queries and load their reference SQL.

A named query is a public function in a package's `queries` module. It takes a SparkSession and a
data directory and returns a DataFrame. If it can be expressed in SQL, the package's
`sql/<name>.sql` holds the DuckDB equivalent, as documentation and as an independent test oracle.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "plans",
    "reports",
    "quality",
    "analytics",
    "graph",
    "models",
    "streaming",
)

# Matches a directive that inlines another SQL file, such as the cleaning rules.
INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by package."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"ridemill.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql(name: str) -> str | None:
    """Return the text of `<name>.sql` with includes expanded, or None if it does not exist."""
    for package in PACKAGES:
        file = resources.files(f"ridemill.{package}") / "sql" / f"{name}.sql"
        if file.is_file():
            return INCLUDE.sub(
                lambda match: load_sql(match.group(1)), file.read_text("utf-8")
            )
    return None
