"""Reference DuckDB SQL for the corpus queries, used by tests to compute expected results."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Return the SQL for the named query. It reads from a view named ``documents``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")
