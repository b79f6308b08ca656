"""Reference implementations of the jobs' results, in plain DuckDB SQL over the source tables.

Each ``<name>.sql`` sits next to the code it verifies and shares no logic with it. The statements
are written to be easy to verify, not to scale. Two comment directives declare their dependencies:

- ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as CTEs.
- ``-- reads: a as t`` overrides the table ``t`` with the statement ``a``, including in all ``uses`` dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _parse_directive(sql: str, keyword: str) -> list[str]:
    lines = re.findall(rf"^-- {keyword}: (.+)$", sql, re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive ``uses`` dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for name in _parse_directive(sql, "uses"):
        dependencies |= _resolve_dependencies(_load_sql_sources()[name]) | {
            name: _load_sql_sources()[name]
        }
    return dependencies


def _build_with_clause(ctes: dict[str, str]) -> str:
    return "WITH " + ",\n".join(
        f"{name} AS (\n{body}\n)" for name, body in ctes.items()
    )


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _load_sql_sources()


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``. It expects views named after the source tables."""
    return inline_dependencies(_load_sql_sources()[name])


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with the statements named in its directives inlined as CTEs."""
    query = f"{_build_with_clause(_resolve_dependencies(sql) | {'stated': sql})}\nSELECT * FROM stated"
    table_overrides = dict(
        item.split(" as ") for item in _parse_directive(sql, "reads")
    )
    if not table_overrides:
        return query
    input_ctes = {source: build_statement(source) for source in table_overrides}
    alias_ctes = {
        table: f"SELECT * FROM {source}" for source, table in table_overrides.items()
    }
    return f"{_build_with_clause(input_ctes)}\nSELECT * FROM ({_build_with_clause(alias_ctes)}\nSELECT * FROM ({query}))"
