"""Reference SQL statements that define each job's expected output, in DuckDB's dialect.

Each is stored in the ``sql`` directory next to its job, reads the input tables by name, and is
written for clarity rather than scale. The tests compare job output against their results.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        files("garrigue") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_statement_names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_sql_files()[dependency]}\n)"
        for dependency in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]}\n)"
        if dependencies
        else _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = (
        dep
        for source in sources
        if source in _load_sql_files()
        for dep in _resolve_dependencies(source)
    )
    return list(dict.fromkeys([*dependencies, name]))
