"""Reference DuckDB queries over the landed tables that define the expected job output for tests.

The queries are stored in the ``sql`` directory next to each job and named after what they compute.
A query can include another as a subquery with a ``${name}`` placeholder. Jobs never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named query, recursively expanding ``${name}`` placeholders into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
