"""DuckDB reference SQL that specifies each exact query's result independently of the Spark code.

The statements are in the `sql` folder next to each query's module and expect one view per stored
table. Files whose names start with `_` contain shared common table expressions (CTEs).
The tests compare each query's output with that of its reference SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_specs() -> dict[str, str]:
    """Load the reference SQL statements, including their shared CTEs, keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}
    shared_ctes = [sql for name, sql in sql_by_name.items() if name.startswith("_")]
    return {
        name: _prepend_shared_sql(sql, shared_ctes)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }


def _prepend_shared_sql(statement: str, shared_ctes: list[str]) -> str:
    """Prepend the shared CTE files that `statement` needs. A file may depend on earlier ones."""
    required_ctes: list[str] = []
    for cte_sql in reversed(shared_ctes):
        cte_names = re.findall(r"^(\w+) AS \(", cte_sql, re.MULTILINE)
        if any(
            name in sql for name in cte_names for sql in (statement, *required_ctes)
        ):
            required_ctes.insert(0, cte_sql.rstrip())
    if not required_ctes:
        return statement
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
