"""Reference SQL definitions of the reports, written for single-node DuckDB.

The ``sql`` directories next to the jobs contain one file per result. Tests validate the distributed
jobs against these queries, which also serve as concise documentation of each result.

A file starting with ``-- builds on: a, b`` can query those results as tables. In that dependency
list, ``a_of_b`` means query ``a`` evaluated with result ``b`` substituted for ``readings``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIRS = ("plans/sql", "streaming/sql")
_DEPENDENCY_PREFIX = "-- builds on:"


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a reference SQL file."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Return a self-contained query for a result. It reads views named after the input tables."""
    return _build_query(_resolve_ctes(name), name)


def _build_query(ctes: dict[str, str], result_name: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {result_name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    """Return the CTEs for a result and its transitive dependencies, in dependency order."""
    result_name, _, source = name.partition("_of_")
    if source:
        nested_ctes = {"readings": f"SELECT * FROM {source}"} | _resolve_ctes(
            result_name
        )
        return _resolve_ctes(source) | {name: _build_query(nested_ctes, result_name)}
    sql, ctes = _read_sql(name), {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _resolve_ctes(dependency.strip())
    return ctes | {name: sql}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (files("wearcast") / sql_dir for sql_dir in _SQL_DIRS)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
