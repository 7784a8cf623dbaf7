"""Reference DuckDB SQL that the tests use to verify the results of the named queries.

Each statement is stored in the ``sql`` directory of its query's package. A ``{fragment(table)}``
placeholder expands to a shared subquery from ``functions/sql``, applied to that table.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = ("analytics", "models", "plans", "streaming")


def _find_sql_files() -> dict[str, Path]:
    paths = (
        path
        for package in _QUERY_PACKAGES
        for path in (_PACKAGE_DIR / package / "sql").glob("*.sql")
    )
    return {path.stem: path for path in paths}


def _expand_fragments(sql: str) -> str:
    def render_fragment(match: re.Match) -> str:
        template = (_PACKAGE_DIR / "functions" / "sql" / f"{match[1]}.sql").read_text(
            "utf-8"
        )
        return f"(\n{_expand_fragments(template.replace('$source', match[2]))})"

    return re.sub(r"\{(\w+)\((\w+)\)\}", render_fragment, sql)


def names() -> list[str]:
    """List the queries that have reference SQL."""
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """Return a query's reference SQL, which expects views named after the input tables."""
    return _expand_fragments(_find_sql_files()[name].read_text("utf-8"))
