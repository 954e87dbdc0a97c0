"""DuckDB SQL reference implementations of the exact queries. Tests compare each query with its SQL statement.

Each result has its own file. A `-- uses: a, b` line declares the other results it reads as tables.
"""

import re
from importlib.resources import files


def list_statements() -> list[str]:
    """Return the sorted names of all results that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    upstream = [
        cte
        for dep in (header[1].split(", ") if header else [])
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*upstream, name]))
