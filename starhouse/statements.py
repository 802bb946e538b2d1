"""Reference SQL for the exact queries, used to validate their results with DuckDB.

Each statement is stored in the ``sql`` folder next to its query's code and can reference other
statements by name, like views. The library itself never runs them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named statement with its dependencies inlined, so it reads only the raw tables."""
    return inline_dependencies(_SQL_FILES[name].read_text())


def inline_dependencies(sql: str) -> str:
    """Make ``sql`` self-contained by prepending the statements it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text()
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql}\n)"
