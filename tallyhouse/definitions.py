"""Reference SQL definitions for the queries.

Each query whose result can be specified exactly has a ``sql/<name>.sql`` file next to it, in DuckDB's dialect.
These favor clarity over speed, and the tests compare each query against its reference SQL.
A ``{{name}}`` placeholder expands to the SQL of another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a SQL definition."""
    return name in _files()


def definition(name: str) -> str:
    """Return a query's SQL with all placeholders expanded. The SQL uses the standard table names."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: definition(match[1]), sql)
