"""Reference SQL specifying each job's output under the default settings.

Each package stores its specs in its ``sql`` folder, one file per relation, in the DuckDB dialect.
They favour clarity over scalability, and the tests validate the Spark jobs against them.

A file may select from the raw sources and from other files by name. Its ``-- amounts:`` line
lists the decimal columns that the job returns as doubles. ``title_case(column)`` is a macro that
expands to the expression in ``functions/sql/title_case.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    files = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    title_case = files.pop("title_case").replace("$text", r"\1")
    return {
        name: re.sub(r"title_case\((\w+)\)", title_case, sql)
        for name, sql in files.items()
    }


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec exists for the job or relation ``name``."""
    return name in _files()


def build_standalone_query(query: str) -> str:
    """Return ``query`` with a CTE prepended for each SQL spec it depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_sql_spec(name) and name not in ctes:
                resolve_dependencies(_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_files()[name]})"

    resolve_dependencies(query)
    with_clause = "WITH " + ",\n".join(ctes.values()) if ctes else ""
    return f"{with_clause}\nSELECT * FROM (\n{query}\n)"


def get_job_sql(name: str) -> str:
    """Return a single query that computes the expected output of job ``name`` from the raw sources."""
    amounts = re.search(r"^-- amounts: (.+)$", _files()[name], re.MULTILINE)
    casts = (
        ", ".join(f"{column}::DOUBLE AS {column}" for column in amounts[1].split(", "))
        if amounts
        else ""
    )
    return build_standalone_query(
        f"SELECT * {f'REPLACE ({casts}) ' if casts else ''}FROM {name}"
    )
