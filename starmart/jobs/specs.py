"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over performance and share no code with the jobs. The tests compare the
results of the two. Each query expects one view per source file, named after that file.
"""

from importlib.resources import files

_SQL_DIR = files("starmart.jobs") / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def list_jobs_with_sql_spec() -> list[str]:
    """Return the sorted names of the jobs that have a SQL spec."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to ``query`` to make it self-contained."""
    return f"{_read_sql(_SHARED_VIEWS_NAME)}\nSELECT * FROM (\n{query}\n)"


def load_spec_sql(job_name: str) -> str:
    """Return a single SQL statement that computes the expected output of ``job_name``."""
    return with_shared_views(_read_sql(job_name))


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text("utf-8")
