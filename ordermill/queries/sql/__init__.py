"""Independent reference implementations of the queries in DuckDB SQL, over the same tables.

The statements favour readability over performance; for example, the stock ledger uses row-by-row recursion.
A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Returns whether a query has reference SQL. Approximate, model and file-parsing queries have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Returns the SQL for a query, with placeholders recursively expanded into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({duckdb_sql(match[1])})", template)
