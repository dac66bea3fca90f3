"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

The statements favor obvious correctness over performance. Each file contains one SELECT. A line
``-- uses: a, b`` declares the other files that it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_PACKAGE_DIR = _SQL_DIR.parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a query, a shared subquery or a streaming table."""
    return prepend_ctes(_text(name))


def prepend_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for dependency in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if dependency not in dependencies:
                collect_dependencies(_text(dependency))
                dependencies[dependency] = _text(dependency)

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _text(name: str) -> str:
    return next(_PACKAGE_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
