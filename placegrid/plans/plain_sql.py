"""Reference implementations of the jobs in plain DuckDB SQL, using no index and sharing no code with them.

``sql/<job>.sql`` reads the input tables by name. An optional first line ``-- uses: a, b`` declares its
dependencies: other jobs' queries, or shared queries in ``sql/terms``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    job_file = _SQL_DIR / f"{name}.sql"
    sql = (
        job_file if job_file.is_file() else _SQL_DIR / "terms" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), queries)
    queries.setdefault(name, sql)


def build_query(job_name: str) -> str:
    """Build a self-contained query for ``job_name``, with its dependencies as materialized CTEs."""
    queries: dict[str, str] = {}
    _collect_dependencies(job_name, queries)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {job_name}"
