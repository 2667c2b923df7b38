"""Reference implementations of the jobs in DuckDB SQL, used by tests to verify job output.

Each statement is stored in the ``sql`` directory next to its job. It references input tables by name and declares
dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = [
    files("featureyard") / package / "sql" for package in ("jobs", "streaming")
]


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    )


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _read_sql(cte_name)
            for dependency in " ".join(
                re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
            ).split():
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _read_sql(name: str) -> str:
    for file in (sql_dir / f"{name}.sql" for sql_dir in _SQL_DIRS):
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"There is no statement named {name!r}")
