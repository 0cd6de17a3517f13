"""Reference SQL definitions of each job's output.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They are written for clarity
rather than scale, and the tests compare every job with its reference query. A statement declares
the statements it depends on in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str) -> str:
    """Return statement ``name`` as a standalone query, with its dependencies inlined as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            if dependency not in statements:
                _collect_statements(dependency, statements)
    statements[name] = sql
