"""DuckDB reference queries over the input tables that independently cross-check job results.

`<job>.sql` defines a job's expected result, favouring simplicity over scalability. A first line
such as ``-- uses: customers, loans`` lists the files in `shared/` to include as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_cross_check_queries() -> dict[str, str]:
    """Return all cross-check queries with their dependencies resolved, keyed by job name."""
    sql_files = sorted(
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _build_query(name) for name in sql_files}


def _build_query(file_name: str) -> str:
    ctes: dict[str, str] = {}
    query = _read_with_dependencies(file_name, ctes)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _read_with_dependencies(file_name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL and add its transitive dependencies to `ctes` in topological order."""
    sql = files(__name__).joinpath(file_name).read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            ctes[name] = _read_with_dependencies(f"shared/{name}.sql", ctes)
    return sql
