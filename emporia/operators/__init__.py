"""DataFrame-in, DataFrame-out operators over the store's tables.

Some operators have a plain-SQL statement of their result beside their code
(``<query>.sql``), written for DuckDB over the raw tables registered under their own
names. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement of a query's result, or None when it has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def result_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
