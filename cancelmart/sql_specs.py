"""Reference SQL queries that the tests run in DuckDB to verify job output.

A job's query is in `<job>.sql` next to its code. A `-- uses: a, b` directive includes the queries
in `a.sql` and `b.sql` as CTEs with those names.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether a reference query exists for `name`. Estimates and models have none."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, inlining dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{build_statement(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
