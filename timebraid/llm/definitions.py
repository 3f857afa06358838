"""Reference DuckDB queries for the corpus reports that can be expressed in SQL."""

from importlib.resources import files


def sql_definition(report_name: str) -> str:
    """Load the SQL statement that reproduces a report from the corpus tables. It is not optimized for scale."""
    return (files("timebraid.llm") / "sql" / f"{report_name}.sql").read_text("utf-8")
