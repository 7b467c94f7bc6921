"""Named queries over a snapshot directory. Each is a function of ``(spark, data_dir)``.

Queries that exercise a job run it against a new lake in the session's shared directory and read
back the output. ``sql/NAME.sql`` is an unoptimized DuckDB reference implementation of query
``NAME``, which tests use to verify the Spark version.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Load ``sql/NAME.sql``, recursively expanding ``{{other}}`` placeholders into subqueries."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", template)
