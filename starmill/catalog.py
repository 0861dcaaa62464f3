"""Discover the named queries and the reference SQL that independently defines their results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that have a ``queries`` module, in data flow order.
QUERY_PACKAGES = (
    "plans.feeds",
    "plans.star",
    "plans.refresh",
    "plans.audits",
    "plans.monitoring",
    "plans.deliveries",
    "streaming",
    "plans.reports",
    "plans.estimates",
    "plans.network",
    "plans.models",
    "plans.basics",
)

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)}}")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, keyed by name."""
    module = import_module(f"starmill.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }


def build_duckdb_sql(name: str) -> str | None:
    """Build the query's equivalent DuckDB statement over the input tables, or return None if it has none.

    The statement is ``sql/<name>.sql``, with the files listed in its ``-- uses:`` directive prepended as CTEs.
    A ``{{name}}`` placeholder expands to that query's full statement, which sees the tables in scope at that point.
    """
    if name not in _load_sql_files():
        return None
    *ctes, body = [
        (sql_name, _USES_DIRECTIVE_PATTERN.sub("", _load_sql_files()[sql_name]))
        for sql_name in _resolve_dependencies(name)
    ]
    statement = _PLACEHOLDER_PATTERN.sub(
        lambda match: build_duckdb_sql(match[1]), body[1]
    )
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{indent(cte_sql, '    ')})" for cte_name, cte_sql in ctes
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{indent(statement, '    ')})"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved_dep
                    for dep in direct_deps
                    for resolved_dep in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
