"""Reference DuckDB SQL that defines each query's expected result over a dataset's tables.

A query's statement is ``sql/<query>.sql`` in its package. The statements are written for clarity
rather than speed, and the tests validate the Spark jobs against them. The files in this folder
define shared relations that statements reference by name. Timestamps in the results are in UTC.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def _resolve_shared_relations(sql: str) -> dict[str, str]:
    """Recursively resolve the shared relations a statement references, in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        sql_path = _SHARED_SQL_DIR / f"{name}.sql"
        if sql_path.exists():
            definition = sql_path.read_text(encoding="utf-8")
            dependencies |= _resolve_shared_relations(definition) | {name: definition}
    return dependencies


def build_statement(query: Callable) -> str | None:
    """Build a self-contained statement for a query function; None if it has no reference SQL."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    shared_relations = _resolve_shared_relations(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in shared_relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
