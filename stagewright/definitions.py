"""Reference DuckDB SQL queries that define each job's expected output.

Each query is stored in a `sql` directory next to its job and reads the input tables by name. The
queries favour clarity over speed, and the tests compare job output against them. A `$name`
placeholder refers to the result of another query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load the named query, recursively expanding `$name` placeholders into subqueries."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
