"""Reference SQL definitions of the queries, in the DuckDB dialect.

They are written for clarity rather than scale, and the tests compare the Spark results against them. A definition
declares its dependencies on other definitions with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    statements = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def sql_definition(name: str) -> str:
    """Build the named definition's full query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
