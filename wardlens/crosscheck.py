"""Reference SQL for validating query results against DuckDB.

Each package stores its statements in a ``sql`` folder next to its ``queries`` module. A statement
references the input tables by name and can include another statement with ``${statement_name}``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the statement of that name."""
    template = Template(sql)
    return template.safe_substitute(
        {name: statement(name) for name in template.get_identifiers()}
    )
