"""Load the independent DuckDB SQL reference queries that the tests compare plan results against."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"
_USES_PREFIX = "-- uses:"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Recursively load the shared CTEs named in a statement's ``uses`` line, in dependency order."""
    ctes = {}
    for line in statement.splitlines():
        for name in (
            line.removeprefix(_USES_PREFIX).split()
            if line.startswith(_USES_PREFIX)
            else ()
        ):
            definition = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
            ctes |= _resolve_dependencies(definition) | {name: definition}
    return ctes


def with_shared_tables(statement: str) -> str:
    """Prepend the shared tables that a statement uses as CTEs."""
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})"
        for name, definition in _resolve_dependencies(statement).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement


def load_duckdb_sql(plan: Callable) -> str | None:
    """Return the plan's reference query over the data directory's tables, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return with_shared_tables(sql_path.read_text()) if sql_path.exists() else None
