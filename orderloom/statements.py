"""DuckDB SQL reference implementations of the queries, used to independently verify the Spark code.

Each statement is a file in the ``sql`` folder next to its query and runs against views named after
the input tables of a data folder. The directive ``-- uses: a, b = c`` includes statement ``a`` under
its own name and statement ``c`` under the alias ``b``. An alias may shadow an input table.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def duckdb_sql(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions (CTEs)."""
    sql_files = list_statement_files()
    ctes: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> str:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for dependency in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            alias, _, source = dependency.partition(" = ")
            if alias not in ctes:
                ctes[alias] = load_with_dependencies(source or alias)
        return sql

    body = load_with_dependencies(name)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"
