"""Predefined queries over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame with decimals cast to doubles.
Queries that load or publish data use a new warehouse in the shared directory, and never modify
``data_dir``. Where a query can be expressed in SQL, a file of the same name next to it holds the
DuckDB equivalent, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "responses",
    "loads",
    "readings",
    "marts",
    "serving",
    "quality",
    "stations",
    "trends",
    "streams",
    "upkeep",
    "predictions",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return each SQL file as a complete statement over the input tables, for a DuckDB connection in UTC.

    Some files are shared CTEs rather than queries. The files listed in a ``-- uses:`` line are prepended
    as CTEs, and ``-- swaps: a for b`` makes all of them read ``b`` wherever they reference ``a``.
    """
    files = (
        file
        for module_name in QUERY_MODULES
        for file in resources.files(f"{__name__}.{module_name}").iterdir()
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
    dependencies = {
        name: re.findall(r"\w+", " ".join(re.findall(r"-- uses: (.*)", sql)))
        for name, sql in sql_by_name.items()
    }
    overrides = {
        name: dict(re.findall(r"-- swaps: (\w+) for (\w+)", sql))
        for name, sql in sql_by_name.items()
    }

    def resolve_ctes(name: str) -> list[str]:
        return [
            *(
                cte
                for dependency in dependencies[name]
                for cte in resolve_ctes(dependency)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = {
            cte: (
                build_statement(cte)
                if overrides[cte] and cte != name
                else sql_by_name[cte]
            )
            for cte in resolve_ctes(name)
        }
        ctes |= {
            cte: build_statement(replacement)
            for cte, replacement in overrides[name].items()
        }
        return (
            "WITH "
            + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
            + f"\nSELECT * FROM {name}"
        )

    return {name: build_statement(name) for name in sql_by_name}
