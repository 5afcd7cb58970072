"""Reference SQL queries that the tests run on DuckDB to cross-check job results.

Each query is stored as ``sql/<job>.sql`` in its job's package. It refers to the input tables by
name and may use the CTEs in ``plans/sql/common_tables.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def with_common_ctes(query: str) -> str:
    """Prepend the common CTE definitions to a query."""
    ctes = (files("waypost.plans") / "sql" / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return the full reference query for a job's default parameters, or None if the job has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        with_common_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
