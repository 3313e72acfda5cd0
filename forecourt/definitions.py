"""Reference DuckDB SQL queries that define the expected job output.

The `.sql` file next to a job expresses its result as simply as possible, without optimizing
for scale. Tests compare each job against its query. `{{name}}` expands to the query in `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path


def read_sql_definition(name: str) -> str:
    """Read the query `name` and expand its placeholders. The query expects views named after the tables."""
    (sql_path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = sql_path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql_definition(match[1])})", sql
    )


def has_sql_definition(name: str) -> bool:
    return any(Path(__file__).parent.rglob(f"{name}.sql"))
