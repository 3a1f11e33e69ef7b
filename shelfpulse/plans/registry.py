"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

AREAS = (
    "report",
    "catalog",
    "cards",
    "traffic",
    "stock",
    "sales",
    "finance",
    "streams",
    "fitted",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    files = (
        file
        for area in AREAS
        for file in resources.files(f"{__package__}.{area}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def build_reference_sql(name: str) -> str:
    """Build the DuckDB query for ``<name>.sql``, including its ``-- uses:`` dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_reference_sql(name: str) -> bool:
    return name in _load_sql_statements()
