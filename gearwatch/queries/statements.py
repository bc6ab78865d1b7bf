"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

``sql/<query>.sql`` defines a query's expected result, which the tests compare with its output. A
statement can reference another statement, or a shared one in ``sql/steps``, by name. The directive
``-- read first as second`` redirects all references to ``second`` to ``first``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query: str) -> str:
    """Return the SQL for ``query`` with its dependencies included as CTEs.

    The SQL expects views named after the fleet tables.
    """
    sql_paths = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def load_with_dependencies(name: str) -> str:
        sql = sql_paths[name].read_text(encoding="utf-8")
        for source, alias in re.findall(r"^-- read (\w+) as (\w+)$", sql, re.MULTILINE):
            sql_paths[alias] = sql_paths[source]
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in sql_paths and table not in ctes:
                ctes[table] = load_with_dependencies(table)
        return sql

    body = load_with_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body
