"""Load the plain SQL (DuckDB) equivalents of the plans."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load ``NAME.sql``, ready to run against views of a data directory's five tables."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies named in a statement's ``-- uses:`` line as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_read_sql_file(name)), name]
    return list(dict.fromkeys(dependencies))


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
