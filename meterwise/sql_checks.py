"""Reference implementations of the jobs in plain DuckDB SQL.

Each job that can be expressed in SQL has a file of the same name in the adjacent ``sql`` directory. The SQL is
written for clarity rather than scale, and the tests compare its result with the job's.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDERS = (files("meterwise.plans") / "sql", files("meterwise.streaming") / "sql")
_SHARED_CTE_NAME = "featured_trips"


def list_sql_jobs() -> list[str]:
    """List the names of the jobs that have a reference query."""
    names = (
        file.name.removesuffix(".sql")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
    )
    return sorted(name for name in names if name != _SHARED_CTE_NAME)


def _read_sql(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (folder / f"{name}.sql").is_file():
            return (folder / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL for {name}")


def with_featured_trips(query: str) -> str:
    """Prefix a query with the CTEs shared by all the SQL files."""
    return f"{_read_sql(_SHARED_CTE_NAME)}SELECT * FROM (\n{query}\n)"


def get_job_sql(name: str) -> str:
    """Return a job's complete reference query. It expects views named after the tables in a data directory."""
    return with_featured_trips(_read_sql(name))
