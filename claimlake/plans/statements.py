"""Reference SQL queries for DuckDB, used to verify each job's results independently.

Each ``sql/<name>.sql`` next to a job is one query over the raw inputs. It may use the macros in
``macros.sql`` and reference any other query file as a table. Sessions must run in UTC.
"""

import re
from functools import cache
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in sorted(_PLANS_DIR.glob("*/sql/*.sql"))
    }


def get_macro_sql() -> str:
    """Return the SQL that defines the macros. Run it once per connection."""
    return (_PLANS_DIR / "macros.sql").read_text()


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order, followed by its own name."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for table in referenced_tables
        if has_statement(table)
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build the named query with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
