"""Reference SQL definitions of the jobs' results, in DuckDB's dialect.

The queries favour clarity over scalability. The tests compare each job's output with its
reference query, and the same check can be run on a sample of any dataset.
"""

from importlib.resources import files

_PACKAGE = files("timebraid")
_SQL_DIRS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have an exact SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    )


def load_sql_definition(job_name: str) -> str:
    """Return the job's reference query as a single statement over the dataset's tables."""
    for sql_dir in _SQL_DIRS:
        sql_file = sql_dir / f"{job_name}.sql"
        if sql_file.is_file():
            views = (_PACKAGE / "sources" / "sql" / "shared_views.sql").read_text(
                "utf-8"
            )
            return f"{views}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
    raise KeyError(f"{job_name} has no SQL definition")
