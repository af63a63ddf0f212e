"""Reference implementations of the built-in queries in DuckDB SQL.

The statements share no code with the Spark jobs, so each is an independent check of its query. They
live in the `sql` directory next to the query, read the dataset's four tables by name, and return
timezone-naive UTC timestamps. Files whose names start with an underscore define shared CTEs.
"""

import re
from functools import cache
from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    return {
        name: prepend_shared_ctes(sql) for name, sql in _read_sql_files("[!_]*").items()
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references, directly or transitively."""
    shared_ctes = {name[1:]: sql for name, sql in _read_sql_files("_*").items()}

    def resolve_deps(sql: str) -> list[str]:
        referenced = [name for name in shared_ctes if re.search(rf"\b{name}\b", sql)]
        return [
            dep
            for name in referenced
            for dep in (*resolve_deps(shared_ctes[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_deps(statement))
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


@cache
def _read_sql_files(pattern: str) -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob(f"*/sql/{pattern}.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
