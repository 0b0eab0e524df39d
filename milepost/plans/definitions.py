"""Reference DuckDB SQL for the queries, stored in ``sql/``. Tests compare Spark results against it.

SQL files reference raw tables by name and the results of other SQL files as ``$name``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_query_sql(name: str) -> str:
    """Load a query's SQL, recursively inlining ``$name`` references as subqueries."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_query_sql(match[1])})", sql)


def list_sql_queries() -> list[str]:
    """Return the sorted names of queries that have a SQL definition."""
    return sorted(path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())
