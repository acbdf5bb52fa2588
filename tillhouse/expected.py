"""DuckDB reference queries that define the expected results over the raw tables.

Each package keeps its reference queries in its ``sql`` folder, one file per result. They favor
clarity over performance, share no code with the Spark jobs, and may select from each other.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def stated_results() -> dict[str, str]:
    """Load the SQL of every reference query, keyed by result name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_sql_dependencies(statement: str) -> str:
    """Prepend the reference queries that the statement transitively depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in stated_results() and name not in ctes:
                collect_dependencies(stated_results()[name])
                ctes[name] = stated_results()[name]

    collect_dependencies(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def expected_sql(name: str) -> str:
    """Return the named reference query, ready to run against views named after the raw tables."""
    return resolve_sql_dependencies(stated_results()[name])
