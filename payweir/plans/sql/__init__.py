"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements favour clarity over speed: they use windows, self-joins and recursion that the jobs
avoid. The directive ``-- uses: a, b AS c`` exposes the files ``a.sql`` and ``b.sql`` as the CTEs
``a`` and ``c``, both to the statement and to any dependencies listed later. This lets the ledger
and the feed share one definition of the features and rules.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of the jobs and shared stages that have a SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load the SQL for a job or stage as a self-contained statement."""
    return expand_ctes(_read_sql_file(name))


def expand_ctes(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" AS ")
            if name not in ctes:
                _collect_dependencies(_read_sql_file(name), ctes)
                ctes[name] = _read_sql_file(name)
            if alias:
                ctes[alias] = f"SELECT * FROM {name}\n"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
