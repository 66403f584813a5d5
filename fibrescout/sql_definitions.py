"""Plain SQL equivalents of the named queries, for documentation and for cross-checking in DuckDB.

Each statement is stored in the ``sql`` directory of its query's package, references source tables by name and uses
the default report date. A ``-- uses: a, b`` line declares other statements that it references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_statement(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_read_statement(dep)), dep]
        )
    )


def inline_dependencies(statement: str) -> str:
    """Return the statement with its dependencies inlined as CTEs in a ``WITH`` clause."""
    ctes = [
        f"{name} AS (\n{_read_statement(name)})"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def get_query_sql(name: str) -> str:
    """Return the self-contained SQL for a named query."""
    return inline_dependencies(_read_statement(name))
